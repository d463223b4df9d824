"""Test that sketch-based approximations stay within their documented error bounds."""

import numpy as np

from brickyield.plans.addresses import approx_distinct_locations
from brickyield.plans.market import approx_market_quantiles
from tests.support import collect_sorted_rows, run_reference_query


def test_approx_distinct_counts_are_within_five_percent(cluster_like, market):
    exact_counts = (
        run_reference_query(market, "location_names").groupby("field").name.nunique()
    )
    estimates = dict(
        collect_sorted_rows(approx_distinct_locations(cluster_like, market))
    )
    assert list(estimates) == list(exact_counts.index)
    np.testing.assert_allclose(list(estimates.values()), exact_counts, rtol=0.05)


def test_approx_quantile_rank_error_is_within_one_percent(cluster_like, market):
    measures = ["value", "useful_area", "time_on_market"]
    long_df = run_reference_query(market, "matched_listings").melt(
        "neighborhood", measures, value_name="number"
    )
    groups = long_df.dropna().groupby(["neighborhood", "variable"]).number
    estimates = collect_sorted_rows(approx_market_quantiles(cluster_like, market))
    assert len(estimates) == groups.ngroups
    for neighborhood, column, count, *quantiles in estimates:
        values = np.sort(groups.get_group((neighborhood, column)))
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.25, 0.5, 0.75, 0.95), quantiles):
            ranks = np.flatnonzero(values == estimate) + 1
            assert abs(ranks - probability * count).min() <= 0.01 * count + 1
