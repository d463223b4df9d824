"""Jobs that select purchases from externally appraised targets.

A candidate costs its asking price and is expected to resell at the appraised price after the
appraised number of days. It is eligible if both its cost and its profit per day are positive.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit

from brickyield.functions.numbers import cap_column, cents, cents_overflow, sum_cents
from brickyield.operators.budget_search import SearchConfig
from brickyield.operators.knapsack import best_subset
from brickyield.operators.locations import deduplicate_addresses, join_addresses
from brickyield.operators.ordering import top_n_per_group
from brickyield.operators.returns import is_worth_buying, profit_columns
from brickyield.plans.market_data import MarketData
from brickyield.settings import BUDGET, TIME_CAPS
from brickyield.sources.outputs import OutputFolder
from brickyield.sources.scratch import materialize
from brickyield.sources.tables import Inputs

FRONTIER_BUDGETS = tuple(range(50_000_000, 300_000_001, 50_000_000))
NEIGHBORHOOD_BUDGET = 5_000_000
CANDIDATE_COLUMNS = ("unit_id", "cost", "profit_per_day")


def profit_per_day(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each appraised target's profit and profit per day at its asking and capped prices.

    The capped metrics match ``purchase_plan``, so negative day counts are still used as divisors.
    """
    capped_metrics = profit_columns(
        col("point_estimate"),
        cap_column("value", TIME_CAPS),
        col("estimated_days"),
        positive_days_only=False,
    )
    return _get_appraised_targets(MarketData(spark, inputs)).select(
        *("unit_id", "profit", "profit_per_day"),
        capped_metrics["profit"].alias("capped_profit"),
        capped_metrics["profit_per_day"].alias("capped_profit_per_day"),
    )


def select_within_budget(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    budget: float = BUDGET,
) -> DataFrame:
    """Flag the subset of candidates that maximizes total profit per day within the budget.

    Publishes a ``summary`` table with the best total and the solver status.
    """
    candidates_df = _materialize_candidates(MarketData(spark, inputs))
    selection = best_subset(candidates_df.filter(is_worth_buying()), budget)
    with OutputFolder(spark, output_dir).publish() as version:
        version.report("summary", selection.summary_of([budget]))
    return selection.flag(candidates_df)


def select_within_budget_approx(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    budget_percent: int = 10,
    tolerance: float = 0.01,
) -> DataFrame:
    """Flag purchases for a very large budget, guaranteed to be within ``tolerance`` of the optimum.

    The budget is a percentage of the total cost of all eligible candidates. Publishes a
    ``summary`` table with the achieved total and an upper bound on the optimum.
    """
    candidates_df = _materialize_candidates(MarketData(spark, inputs))
    eligible_df = candidates_df.filter(is_worth_buying())
    cost = col("cost")
    total_cents, overflow = eligible_df.agg(
        sum_cents(cents(cost)), F.sum(cents_overflow(cost))
    ).first()
    budget = Decimal(int(total_cents or 0) * budget_percent // 100) / 100
    if overflow:
        budget = float(budget) + overflow / 100 * budget_percent
    selection = best_subset(eligible_df, budget, search=SearchConfig(tolerance))
    with OutputFolder(spark, output_dir).publish() as version:
        version.report("summary", selection.summary_of([budget]))
    return selection.flag(candidates_df)


def selection_summary(
    spark: SparkSession, inputs: Inputs, *, budget: int = BUDGET
) -> DataFrame:
    """Summarize the best selection: status, total, upper bound, unit count and spend."""
    return _summarize_budgets(MarketData(spark, inputs), [budget]).drop("eligible")


def budget_frontier(
    spark: SparkSession, inputs: Inputs, *, budgets: Sequence[int] = FRONTIER_BUDGETS
) -> DataFrame:
    """Return the best achievable total profit per day for each budget."""
    summary_df = _summarize_budgets(MarketData(spark, inputs), budgets)
    return summary_df.select("budget", "best_total", "units", "spend")


def select_per_neighborhood(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    budget: float = NEIGHBORHOOD_BUDGET,
) -> DataFrame:
    """Select the best purchases in each neighborhood, applying the budget to each separately.

    Returns one summary row per neighborhood, and publishes the ``chosen`` units.
    """
    candidates_df = materialize(
        _eligible_by_neighborhood(MarketData(spark, inputs)), "candidates"
    )
    selection = best_subset(candidates_df, budget, by=["neighborhood"])
    with OutputFolder(spark, output_dir).publish() as version:
        outputs = version.write_all(
            {"chosen": selection.chosen, "summary": selection.summary}
        )
    return outputs["summary"].select(
        "neighborhood", "eligible", "best_total", "units", "spend"
    )


def top_targets_per_neighborhood(
    spark: SparkSession, inputs: Inputs, *, count: int = 10
) -> DataFrame:
    """Return the top ``count`` eligible candidates in each neighborhood by profit per day."""
    candidates_df = _eligible_by_neighborhood(MarketData(spark, inputs))
    order_by = [desc("profit_per_day"), "unit_id"]
    shortlist_df = top_n_per_group(
        candidates_df, ["neighborhood"], order_by, count, "shortlist_rank"
    )
    return shortlist_df.select("neighborhood", "shortlist_rank", *CANDIDATE_COLUMNS)


def _get_appraised_targets(data: MarketData) -> DataFrame:
    metrics = profit_columns(col("point_estimate"), col("value"), col("estimated_days"))
    return data["targets"].join(data["appraisals"], "unit_id").withColumns(metrics)


def _materialize_candidates(data: MarketData) -> DataFrame:
    return materialize(
        _get_appraised_targets(data).select(*CANDIDATE_COLUMNS), "candidates"
    )


def _eligible_by_neighborhood(data: MarketData) -> DataFrame:
    eligible_df = _get_appraised_targets(data).filter(is_worth_buying())
    joined_df = join_addresses(
        eligible_df, deduplicate_addresses(data.book).dropna(subset="neighborhood")
    )
    return joined_df.select("neighborhood", *CANDIDATE_COLUMNS)


def _summarize_budgets(data: MarketData, budgets: Sequence[int]) -> DataFrame:
    budgets = sorted(set(budgets))
    eligible_df = _materialize_candidates(data).filter(is_worth_buying())
    per_budget_df = eligible_df.withColumn("budget", explode(lit(budgets)))
    summary_df = best_subset(per_budget_df, col("budget")).summary_of(budgets)
    return summary_df.withColumn("budget", col("budget").cast("long"))
