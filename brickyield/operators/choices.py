"""Exact purchase optimization where each unit has several versions (multiple-choice knapsack).

A unit's most cost-efficient versions form its upper convex hull (the ``ladder`` column). Gain per
cent decreases along the hull, so a greedy selection over all units' increments, as in ``knapsack``,
follows each hull in order (Sinha and Zoltners, 1979). A move then swaps a unit's version for
another, or deselects the unit.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, size, sort_array, struct

from brickyield.operators import knapsack
from brickyield.operators.budget_search import SearchConfig, find_best_flips
from brickyield.operators.joins import join_lookup
from brickyield.operators.ordering import with_running_totals
from brickyield.sources.scratch import materialize

# Repeatedly extend the hull with the version that has the highest marginal gain per cent.
_CONVEX_HULL_SQL = """aggregate(
    versions,
    array(named_struct('density', double('inf'), 'version', -1, 'price', 0L, 'gain', 0D)),
    (ladder, unused) -> array_compact(array_append(ladder, array_max(transform(
        versions,
        (next, number) -> IF(next.gain > element_at(ladder, -1).gain, named_struct(
            'density', least(element_at(ladder, -1).density, try_divide(
                next.gain - element_at(ladder, -1).gain,
                greatest(next.price - element_at(ladder, -1).price, 0))),
            'version', number, 'price', next.price, 'gain', next.gain), NULL))))))"""


def select_best_versions(
    versions: DataFrame,
    budget: Decimal | float,
    *,
    version: str,
    unit: str = "unit_id",
    cost: str = "cost",
    gain: str = "profit_per_day",
    search: SearchConfig = SearchConfig(),
) -> knapsack.Selection:
    """Select rows like ``best_subset``, but choose at most one of each ``unit``'s few versions."""
    key = (unit, version)
    eligible = knapsack.get_eligible_items(versions, budget, key, cost, gain)
    versions_by_price = sort_array(collect_list(struct("price", "gain", "item")))
    units = (
        eligible.filter("price <= funds")
        .groupBy("problem", "funds", col("item")[unit].alias("unit"))
        .agg(versions_by_price.alias("versions"))
    )
    units = materialize(units.withColumn("ladder", expr(_CONVEX_HULL_SQL)), "units")
    increments = units.selectExpr(
        "*", "explode(sequence(1, size(ladder) - 1)) AS step"
    ).selectExpr(
        *(
            "problem",
            "funds",
            "unit AS item",
            "step",
            "ladder[step].density AS density",
        ),
        *(
            f"ladder[step].{name} - ladder[step - 1].{name} AS {name}"
            for name in ("price", "gain")
        ),
    )
    greedy, ranked = knapsack.choose_greedily(increments, search.tolerance)
    hull_positions = ranked.groupBy(col("item").alias("unit")).agg(
        expr("int(count_if(position <= taken)) AS height"),
        F.min("position").alias("position"),
    )
    baseline = (
        units.join(hull_positions, "unit")
        .selectExpr("*", "ladder[height] AS held")
        .drop("ladder")
    )
    baseline = materialize(baseline, "held")

    max_versions = baseline.agg(F.max(size("versions"))).first()[0] or 1
    flips = find_best_flips(
        greedy, _build_candidate_moves(baseline, greedy), search, max_versions
    )
    swaps = flips.selectExpr("span[0] AS position", "span[1] AS new")
    with_swaps = baseline.join(swaps, "position", "left")
    choices = with_swaps.selectExpr(
        "problem", "get(versions, int(coalesce(new, held.version))) AS pick"
    )
    selected = choices.dropna(subset="pick").select("problem", "pick.*")
    return knapsack.Selection.of(key, selected, eligible, greedy, search)


def _build_candidate_moves(baseline: DataFrame, greedy: DataFrame) -> DataFrame:
    """Return the version swaps that could improve the greedy selection.

    All swaps for a unit share the ``turn`` of the one with the lowest loss.
    """
    swaps_sql = """array_append(
        transform(versions, (other, number) -> named_struct(
            'cents', other.price - held.price, 'gain', other.gain - held.gain,
            'units', bigint(held.version < 0), 'version', number)),
        named_struct('cents', -held.price, 'gain', -held.gain, 'units', -1L, 'version', -1))"""
    is_candidate_sql = (
        "t.version != held.version AND rate * t.cents - t.gain < rate * slack - margin"
    )
    candidates = (
        join_lookup(
            baseline, greedy, ["problem"], spread_by=["position"], weight="contenders"
        )
        .selectExpr(
            *(
                "problem",
                "position",
                "taken",
                "rate",
                "room",
                "versions[0].price AS cheapest",
            ),
            f"filter({swaps_sql}, t -> {is_candidate_sql}) AS trades",
        )
        .filter("size(trades) > 0")
    )
    # Limit each group of identical units to the number that the budget can buy.
    group_cols = ["problem", "cheapest", "trades"]
    numbered = with_running_totals(
        candidates, ["position"], {"copy": lit(1)}, group_cols
    )
    loss_sql = (
        "IF(rate * t.cents - t.gain > abs(t.gain) * 1e-14, rate * t.cents - t.gain, 0D)"
    )
    return (
        numbered.filter("copy <= room div greatest(cheapest, 1) OR cheapest = 0")
        .selectExpr(
            "problem",
            f"""named_struct(
                'loss', array_min(transform(trades, t -> {loss_sql})),
                'place', abs(4 * (position - taken) - 1)) AS turn""",
            *("position", "inline(trades)"),
        )
        .selectExpr(
            "problem",
            "turn",
            "cents",
            "gain",
            "units",
            "array(position, version) AS span",
        )
    )
