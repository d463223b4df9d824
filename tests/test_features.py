"""Boundary tests for neighborhood grouping and feature encoding."""

import numpy as np
import pandas as pd
import pytest

from brickyield.operators import encoding
from brickyield.operators.cleaning import align_columns
from brickyield.operators.market import (
    build_location_profile,
    rank_groups,
    aggregate_by_location,
)
from brickyield.operators.neighborhoods import NeighborhoodLookup, leave_one_out_means
from brickyield.plans.addresses import attach_address
from brickyield.plans.features import neighborhood_encoding, one_hot_columns
from brickyield.session import create_small_df
from brickyield.sources.outputs import OutputFolder
from tests.support import collect_sorted_rows, write_tables


def located(spark, rows):
    """Create a listings DataFrame from (unit_id, neighborhood, value, sold) tuples."""
    df = create_small_df(
        spark,
        [(place_id, *row) for place_id, row in enumerate(rows)],
        "place_id bigint, unit_id bigint, neighborhood string, value double, sold int",
    )
    return df.selectExpr(
        "*",
        "9 AS rooms",
        "1 AS garages",
        "50D AS useful_area",
        "value AS time_on_market",
    )


def test_group_requires_more_than_fifty_listings_with_known_status(spark):
    rows = [(0, "A", 1.0, 0)] * 50 + [(0, "A", 1.0, None)] + [(0, "B", 3.0, 1)] * 51
    lookup = NeighborhoodLookup.fit(located(spark, rows))
    assert collect_sorted_rows(lookup.mapping()) == [
        ("A", 51, 50, "outros"),
        ("B", 51, 51, "B"),
    ]

    targets = located(spark, [(1, "B", 7.0, 0), (2, "New", 7.0, 0), (3, None, 7.0, 0)])
    columns = ["unit_id", "neighborhood_group", "group_value", "rooms"]
    assert collect_sorted_rows(lookup.transform(targets), *columns) == [
        (1, "B", 3.0, 5)
    ]
    assert collect_sorted_rows(
        lookup.transform_with_fallback(targets), *columns, "fallback"
    ) == [
        (1, "B", 3.0, 5, False),
        (2, "outros", 1.0, 5, True),
        (3, "outros", 1.0, 5, True),
    ]


def test_fallback_means_are_null_without_catch_all_group(spark):
    lookup = NeighborhoodLookup.fit(located(spark, [(0, "A", 1.0, 1)]), threshold=0)
    result = lookup.transform_with_fallback(located(spark, [(1, "New", 7.0, 0)]))
    assert collect_sorted_rows(result, "neighborhood_group", "group_value") == [
        ("outros", None)
    ]


@pytest.mark.parametrize("own", [None, 0.1, 9e14, 1e200])
def test_leave_one_out_means_do_not_leak_own_label(spark, own):
    other_rows = [(2, "A", 0.25, 0), (3, "A", 0.5, 1), (4, "C", None, 1)]
    listings = located(spark, [(1, "A", own, 1), (1, "B", own, 1), *other_rows])
    means = leave_one_out_means(listings, NeighborhoodLookup.fit(listings)).where(
        "unit_id = 1"
    )
    assert (
        collect_sorted_rows(means, "others", "other_value", "other_days")
        == [(3, 0.375, 0.375)] * 2
    )


def test_profiles_with_equal_means_are_ranked_by_name(spark):
    prices = {"A": (0.1, 0.2, 0.3), "B": (0.3, 0.2, 0.1)}
    rows = [(0, name, price, 1) for name in prices for price in prices[name]]
    listings = located(spark, rows).selectExpr("*", "2 AS interior_quality").coalesce(1)
    profile = build_location_profile(
        aggregate_by_location(listings, ["neighborhood"]), "neighborhood", threshold=0
    )
    ranked = rank_groups(profile, "neighborhood_group", "mean_value", "rank")
    assert collect_sorted_rows(ranked, "neighborhood_group", "rank") == [
        ("A", 1),
        ("B", 2),
    ]


def test_neighborhood_with_exactly_one_percent_share_keeps_its_label(spark):
    counts = create_small_df(
        spark, zip("ABC", (1, 2, 197)), "neighborhood string, listings long"
    )
    assert collect_sorted_rows(encoding.label_by_share(counts), "share", "label") == [
        (0.005, "Other"),
        (0.01, "B"),
        (0.985, "C"),
    ]


@pytest.mark.parametrize(
    ("means", "tiers"),
    [
        (range(11), [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9]),
        (np.arange(25) ** 2, pd.qcut(np.arange(25) ** 2, 10, labels=False)),
        ([1, 1, 1, 1, 2, 2], [0, 0, 0, 0, 7, 7]),
        ([1, 2], [0, 9]),
        ([4], [0]),
    ],
)
def test_tier_boundaries_are_interpolated_deciles(spark, means, tiers):
    rows = [(str(index), float(mean)) for index, mean in enumerate(means)]
    df = create_small_df(spark, rows, "neighborhood string, mean_price_per_m2 double")
    actual = collect_sorted_rows(encoding.assign_tiers(df), "mean_price_per_m2", "tier")
    assert [tier for _, tier in actual] == list(tiers)


def test_attach_address_supports_untrimmed_names_and_null_safe_join(spark, tmp_path):
    inputs = write_tables(
        tmp_path,
        listings=[{"unit_id": 1}, {"unit_id": 2, "latitude": 5.0}],
        addresses=[
            {"place_id": 9, "address": "Rua A, 1 - Centro, C - X, 01000-000, P"}
        ],
    )
    assert attach_address(spark, inputs).isEmpty()
    result = attach_address(spark, inputs, trim=False, null_safe=True)
    assert collect_sorted_rows(result, "unit_id", "neighborhood") == [(1, " Centro")]


def test_align_columns_preserves_each_tables_column_order(spark):
    dfs = [spark.sql("SELECT 1, 2, 3").toDF(*columns) for columns in ("abc", "dca")]
    assert [df.columns for df in align_columns(*dfs)] == [["a", "c"], ["c", "a"]]


def test_one_hot_columns_disambiguate_similar_labels(spark, awkward_market, tmp_path):
    result = one_hot_columns(spark, awkward_market, str(tmp_path))
    version = OutputFolder(spark, str(tmp_path)).latest()
    wide_df = version.read("wide")
    names = version.read_json("indicator_names")
    assert wide_df.columns[3:] == list(names.values()) and {"Centro", "CENTRO"} <= set(
        names
    )
    assert [
        (*row[:3], list(row[3:])) for row in collect_sorted_rows(wide_df)
    ] == collect_sorted_rows(result)


def test_training_and_scoring_tables_have_same_columns(spark, awkward_market, tmp_path):
    num_indicators = len(
        neighborhood_encoding(spark, awkward_market, str(tmp_path)).first().indicators
    )
    training, scoring = map(
        OutputFolder(spark, str(tmp_path)).read, ["training", "scoring"]
    )
    assert training.columns == scoring.columns
    assert sum(name.startswith("in_") for name in training.columns) == num_indicators
