"""Exact 0/1 knapsack solver that selects items within a budget, for many groups at once.

1. Prune items that are dominated by more cheaper, higher-gain items than the budget can cover.
2. Sort the rest by gain per cost with a distributed sort to get each group's greedy solution.
3. The break item (the first that does not fit) sets ``rate``, the marginal gain per cent. The
   optimality gap is at most that rate times the unspent ``slack`` (Dantzig, 1957).
4. Flipping the greedy decision on an item lowers the upper bound by ``|gain - rate * cost|``. Items
   whose ``loss`` exceeds the gap are fixed (Dembo and Hammer, 1980); the others are *moves*.
5. ``budget_search`` finds the best moves, and terminates only once optimality is proven.

The problem is NP-hard, so some inputs take very long to solve. Setting a ``tolerance`` helps.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    rint,
    struct,
    try_divide,
    when,
    xxhash64,
)

from brickyield.functions.numbers import CENTS_TYPE, budget_to_cents, sum_cents
from brickyield.operators.budget_search import (
    EXACT_TOLERANCE,
    SearchConfig,
    find_best_flips,
)
from brickyield.operators.joins import join_lookup
from brickyield.operators.ordering import with_running_totals
from brickyield.session import create_small_df
from brickyield.sources.scratch import materialize

OPTIMAL = "optimal"
WITHIN_TOLERANCE = "within_tolerance"
# Limit funds to this many bits so that adding a move to a search state cannot overflow.
_FUNDS_BITS = 61


@dataclass(frozen=True)
class Selection:
    """The selected items, and one summary row per group and budget.

    The summary has ``status``, the ``eligible`` and ``affordable`` item counts, ``best_total``,
    the fractional knapsack ``upper_bound``, and the selected ``units`` and their ``spend``.
    """

    key: Sequence[str]
    chosen: DataFrame
    summary: DataFrame

    @classmethod
    def of(
        cls,
        key: Sequence[str],
        chosen: DataFrame,
        eligible: DataFrame,
        greedy: DataFrame,
        search: SearchConfig,
    ) -> Selection:
        """Materialize and summarize the rows of ``eligible`` selected by a completed search."""
        chosen = materialize(chosen, "chosen")
        status = OPTIMAL if search.tolerance <= EXACT_TOLERANCE else WITHIN_TOLERANCE
        summary = _summarize_selection(eligible, greedy, chosen, status)
        return cls(key, chosen.select("problem.*", "item.*"), summary)

    def flag(self, items: DataFrame) -> DataFrame:
        """Add a ``selected`` flag (1 or 0) to every item."""
        flags = self.chosen.select(*self.key, lit(1).alias("selected"))
        return items.join(flags, list(self.key), "left").fillna({"selected": 0})

    def summary_of(self, budgets: Sequence[Decimal | float]) -> DataFrame:
        """Return the summary for each requested budget, including those with no eligible items."""
        budgets_df = create_small_df(
            self.summary.sparkSession, zip(map(float, budgets)), "budget double"
        )
        return budgets_df.join(self.summary, "budget", "left").fillna(OPTIMAL).fillna(0)


def best_subset(
    items: DataFrame,
    budget: Column | Decimal | float,
    *,
    key: Sequence[str] = ("unit_id",),
    cost: str = "cost",
    gain: str = "profit_per_day",
    by: Sequence[str] = (),
    search: SearchConfig = SearchConfig(),
) -> Selection:
    """Select the items that maximize total gain while their cost, in cents, fits the budget.

    Each combination of ``by`` and budget is solved independently. Items are eligible if their gain
    is positive and their cost is non-negative. ``items`` is read several times, so materialize it
    first if it is expensive to compute.
    """
    eligible = get_eligible_items(items, budget, key, cost, gain, by)
    density = coalesce(try_divide("gain", "price"), lit(float("inf")))
    candidates = _prune_dominated_items(eligible).withColumns(
        {"density": density, "step": lit(1)}
    )
    greedy, ranked = choose_greedily(candidates, search.tolerance)
    chosen = _apply_flips(ranked, find_best_flips(greedy, _build_moves(ranked), search))
    return Selection.of(key, chosen, eligible, greedy, search)


def get_eligible_items(
    items: DataFrame,
    budget: Column | Decimal | float,
    key: Sequence[str],
    cost: str,
    gain: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each eligible ``item`` with its ``problem``, and ``price`` and ``funds`` in cents."""
    # Wide decimals are slow to sort, so the key holds the budget as a double and prices are longs.
    amount = lit(budget).cast("double")
    scale = _cost_scale_factor(amount)
    funds = when(scale == 1, budget_to_cents(budget)).otherwise(
        floor(amount / scale * 100)
    )
    return items.filter((col(gain) > 0) & (col(cost) >= 0)).select(
        struct(*by, amount.alias("budget")).alias("problem"),
        struct(*key, cost, gain).alias("item"),
        funds.cast("long").alias("funds"),
        ceil(rint(col(cost) * 100.0) / scale).alias("price"),
        col(gain).cast("double").alias("gain"),
    )


def choose_greedily(
    candidates: DataFrame, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Return each problem's greedy solution, and the items joined to it with their ``position``.

    Items are sorted by descending ``density``, then by ``step``. Identical items stay adjacent.
    Other ties are broken by a hash of the price, so the search sees a variety of costs early.
    """
    order = [desc("density"), "step", xxhash64("price"), "price", "gain", "item"]
    totals = {"spent": col("price").cast(CENTS_TYPE), "position": lit(1)}
    ranked = with_running_totals(candidates, order, totals, ["problem"])
    greedy = materialize(_greedy_selections(ranked, tolerance), "greedy")
    ranked = join_lookup(
        ranked, greedy, ["problem"], spread_by=["position"], weight="contenders"
    )
    return greedy, ranked


def _cost_scale_factor(budget: Column) -> Column:
    """Return the cents per cost unit, which is 1 unless the budget is too large to store in cents.

    Scaled prices are rounded up, each by less than the budget's own rounding error as a double.
    """
    return F.pow(2, greatest(ceil(log2(budget) + log2(lit(100))) - _FUNDS_BITS, lit(0)))


def _prune_dominated_items(eligible: DataFrame) -> DataFrame:
    """Drop unaffordable and dominated items, comparing them by price and gain band.

    An item is dominated if the higher-gain items in the next lower price band together exceed the
    budget. Any selection omits one of them, and would improve by swapping it in for this item.
    """
    banded = eligible.filter("price <= funds").selectExpr(
        "*",
        "floor(log2(price + 1D)) AS price_band",
        "floor(4 * log2(gain)) AS gain_band",
    )
    band_keys = ["problem", "price_band"]
    band_totals = banded.groupBy(*band_keys, "gain_band", "funds").agg(
        sum_cents(col("price")).alias("price"), count("*").alias("items")
    )
    running_price = F.sum("price").over(
        Window.partitionBy(*band_keys).orderBy(desc("gain_band"))
    )
    gain_threshold = F.max(when(col("price") > col("funds"), col("gain_band")))
    bands = band_totals.withColumn("price", running_price).groupBy(*band_keys)
    bands = bands.agg(gain_threshold.alias("hurdle"), F.sum("items").alias("items"))
    prev_band = Window.partitionBy("problem").orderBy("price_band").rangeBetween(-1, -1)
    thresholds = materialize(
        bands.withColumn("hurdle", F.max("hurdle").over(prev_band)), "hurdles"
    )
    joined = join_lookup(
        banded, thresholds, band_keys, spread_by=["item"], weight="items"
    )
    return joined.filter("hurdle IS NULL OR gain_band >= hurdle").select(
        eligible.columns
    )


def _greedy_selections(ranked: DataFrame, tolerance: float) -> DataFrame:
    """Compute each problem's greedy prefix length (``taken``) and the terms of its upper bound.

    ``room`` is the total budget in cents, and ``margin`` is the improvement the search may ignore.
    """
    budget = col("funds")
    fits_budget = col("spent") <= budget
    solutions = ranked.groupBy("problem").agg(
        F.max(budget).alias("funds"),
        count("*").alias("contenders"),
        count_if(fits_budget).alias("taken"),
        F.sum(when(fits_budget, col("gain")).otherwise(0.0)).alias("greedy_total"),
        F.max(when(fits_budget, col("spent")).otherwise(0)).alias("greedy_spend"),
        coalesce(F.max(when(~fits_budget, col("density"))), lit(0.0)).alias("rate"),
    )
    return solutions.select(
        *("problem", "contenders", "taken", "greedy_total", "rate"),
        (budget - col("greedy_spend")).cast("long").alias("slack"),
        budget.alias("room"),
        (col("greedy_total") * tolerance).alias("margin"),
    )


def _build_moves(ranked: DataFrame) -> DataFrame:
    """Return the change in cents and gain from flipping each decision the bound does not fix.

    Identical items are bundled into moves of 1, 2, 4, ... copies (binary splitting), which can sum
    to any count. A move's ``span`` is its first and last position. Moves with equal loss alternate
    between the two sides of the greedy cutoff.
    """
    core_items = ranked.withColumn("loss", expr("abs(gain - rate * price)")).filter(
        "price > 0 AND loss < rate * slack - margin"
    )
    sign = expr("IF(position <= taken, -1, 1) AS sign")
    item_groups = core_items.groupBy(
        "problem", "taken", "price", "gain", "loss", sign
    ).agg(
        expr("min(position) AS start"),
        expr("least(count(*), min(room div price)) AS copies"),
    )
    offset = expr("shiftleft(1L, bundle) - 1")
    bundles = (
        item_groups.withColumn(
            "bundle", expr("explode(sequence(0, length(bin(copies)) - 1))")
        )
        .withColumn("start", col("start") + offset)
        .withColumn("copies", least(offset + 1, col("copies") - offset))
    )
    return bundles.selectExpr(
        "problem",
        """named_struct(
            'loss', IF(loss > gain * 1e-14, loss * copies, 0D),
            'place', abs(4 * (start - taken) - 1)
        ) AS turn""",
        "sign * copies * price AS cents",
        "sign * copies * gain AS gain",
        "sign * copies AS units",
        "array(start, start + copies - 1) AS span",
    )


def _apply_flips(ranked: DataFrame, flips: DataFrame) -> DataFrame:
    flipped_positions = flips.selectExpr(
        "problem", "explode(sequence(span[0], span[1])) AS position", "true AS flipped"
    )
    joined = ranked.join(flipped_positions, ["problem", "position"], "left")
    is_chosen = (col("position") <= col("taken")) != isnotnull("flipped")
    return joined.filter(is_chosen).select("problem", "item", "price", "gain")


def _summarize_selection(
    eligible: DataFrame, greedy: DataFrame, chosen: DataFrame, status: str
) -> DataFrame:
    item_counts = eligible.groupBy("problem").agg(
        expr("count(*) AS eligible"), expr("count_if(price <= funds) AS affordable")
    )
    totals = chosen.groupBy("problem").agg(
        F.sum("gain").alias("best_total"),
        count("*").alias("units"),
        (sum_cents(col("price")) / 100).cast("double").alias("spend"),
    )
    return (
        item_counts.join(greedy, "problem", "left")
        .join(totals, "problem", "left")
        .fillna({"best_total": 0, "units": 0, "spend": 0})
        .withColumn("status", lit(status))
        .select(
            *("problem.*", "status", "eligible", "affordable", "best_total"),
            expr("greatest(greedy_total + rate * slack, best_total) AS upper_bound"),
            "units",
            (col("spend") * _cost_scale_factor(col("problem.budget"))).alias("spend"),
        )
    )
