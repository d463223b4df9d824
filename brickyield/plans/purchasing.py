"""Jobs that build purchase plans from raw tables and report their expected returns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when, xxhash64
from pyspark.sql.types import StructType

from brickyield.functions.numbers import budget_to_cents, cap_column, cents, sum_cents
from brickyield.models.validation import validate_features_and_models
from brickyield.models.valuation import Valuation
from brickyield.operators import returns
from brickyield.operators.knapsack import Selection, best_subset
from brickyield.operators.locations import deduplicate_addresses, join_addresses
from brickyield.operators.neighborhoods import GROUP_COLUMN
from brickyield.operators.ordering import with_rank
from brickyield.plans.evaluation import write_time_residuals
from brickyield.plans.market_data import MarketData
from brickyield.session import run_concurrently
from brickyield.settings import (
    BUDGET,
    PRICE_CAPS,
    PRICE_MODEL,
    ROW_KEY,
    TIME_CAPS,
    TIME_MODEL,
    Caps,
    ModelSpec,
)
from brickyield.sources.csv_files import read_csv_by_name
from brickyield.sources.outputs import OutputFolder, Version
from brickyield.sources.schemas import SCHEMAS
from brickyield.sources.scratch import materialize
from brickyield.sources.tables import Inputs, read_table

PLAN_COLUMNS = (
    GROUP_COLUMN,
    "predicted_price",
    "predicted_days",
    "cost",
    "profit",
    "profit_per_day",
)
PURCHASE_LIST = "purchase_list"
# Sentinel for any non-null status other than sold or unsold.
OTHER_STATUS = 2


class InvalidPlanError(RuntimeError):
    """Raised when a plan fails validation, which prevents it from being published."""


def purchase_plan(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    budget: float = BUDGET,
    price_caps: Caps = PRICE_CAPS,
    time_caps: Caps = TIME_CAPS,
) -> DataFrame:
    """Select the targets that maximize predicted profit per day within the budget.

    Fits the price and time models on the listings and returns every scored target with its
    ``selected`` flag. Cost is the asking price capped by ``time_caps``, negative predicted days
    are used as divisors unchanged, and each matching address produces a separate candidate.
    ``purchase_plan_asking_cost`` is stricter in all three respects.

    Publishes the ``plan``, its ``summary`` and its ``purchase_list`` together with the model
    diagnostics: ``feature_errors``, ``model_scores`` and the time residuals.
    """
    data = MarketData(spark, inputs)
    listings, targets = data.reused_listings_and_targets()
    specs = (replace(PRICE_MODEL, caps=price_caps), replace(TIME_MODEL, caps=time_caps))
    valuation = Valuation.fit(listings, specs, price_caps)
    profit_cols = returns.profit_columns(
        col("predicted_price"),
        cap_column("value", time_caps),
        col("predicted_days"),
        positive_days_only=False,
    )

    def build_plan(version: Version) -> DataFrame:
        scored = valuation.with_resale(valuation.lookup.transform(targets)).withColumns(
            profit_cols
        )
        candidates = materialize(scored.select(*ROW_KEY, *PLAN_COLUMNS), "candidates")
        selection = best_subset(candidates, budget, key=ROW_KEY)
        return write_plan(version, candidates, selection, budget)

    with OutputFolder(spark, output_dir).publish() as version:
        plan, _ = run_concurrently(
            spark,
            lambda: build_plan(version),
            lambda: _write_models_and_metrics(version, valuation, listings, specs),
        )
    return plan


def purchase_plan_asking_cost(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    budget: float = BUDGET,
) -> DataFrame:
    """Build a plan using uncapped asking prices, deduplicated units and positive days only.

    Targets in unknown neighborhoods are scored with the fallback group. Publishes the ``plan``,
    its ``summary`` and its ``purchase_list`` only if the plan passes validation.
    """
    with OutputFolder(spark, output_dir).publish() as version:
        return build_plan_at_asking_cost(MarketData(spark, inputs), version, budget)


def plan_by_neighborhood(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    budget: float = BUDGET,
) -> DataFrame:
    """Aggregate the asking-price plan's spend and profit by neighborhood group."""
    with OutputFolder(spark, output_dir).publish() as version:
        purchases = _filter_selected(
            build_plan_at_asking_cost(MarketData(spark, inputs), version, budget)
        )
        group_totals = purchases.groupBy(GROUP_COLUMN).agg(
            count("*").alias("units"),
            F.sum("cost").alias("spend"),
            F.sum("profit").alias("profit"),
            F.sum("profit_per_day").alias("profit_per_day"),
        )
        spend_share = col("spend") / purchases.agg(F.sum("cost")).scalar()
        return version.write(
            "by_neighborhood", group_totals.withColumn("spend_share", spend_share)
        )


def plan_sell_through(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    budget: float = BUDGET,
) -> DataFrame:
    """Build the asking-price plan and report weekly sell-through for its saved purchase list."""
    with OutputFolder(spark, output_dir).publish() as version:
        build_plan_at_asking_cost(MarketData(spark, inputs), version, budget)
        return _write_sell_through(
            version, version.read_csv(PURCHASE_LIST, SCHEMAS["purchases"])
        )


def plan_appraisal_check(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    budget: float = BUDGET,
) -> DataFrame:
    """Compare each purchase in the asking-price plan with its external appraisal.

    Selection is biased toward the units the price model overestimates most, so review any whose
    ``appraised_profit`` is far below ``profit``. The column is null for units with no appraisal.
    """
    data = MarketData(spark, inputs)
    with OutputFolder(spark, output_dir).publish() as version:
        purchases = _filter_selected(build_plan_at_asking_cost(data, version, budget))
        comparison = purchases.join(data["appraisals"], "unit_id", "left").select(
            *("unit_id", "cost", "predicted_price", "point_estimate"),
            *("predicted_days", "estimated_days", "profit"),
            (col("point_estimate") - col("cost")).alias("appraised_profit"),
        )
        return version.write("appraisal_check", comparison)


def sell_through_report(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Report expected weekly sales, profit and cumulative profit over all saved purchase lists."""
    with OutputFolder(spark, output_dir).publish() as version:
        return _write_sell_through(version, read_table(spark, inputs, "purchases"))


def capital_recovery(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the expected return and payback week for each saved purchase list."""
    return returns.payback_per_list(read_table(spark, inputs, "purchases"))


def cash_flow_from_purchase_files(
    spark: SparkSession, inputs: str, output_dir: str | None = None
) -> DataFrame:
    """Compute weekly income and running balance per purchase list from a directory of CSV files.

    Columns are resolved by name. ``cost`` is an alias for ``value``, and ``round_id`` defaults to 0
    for files without it. Publishes ``cash_flow``, ``sell_through`` and ``capital_recovery``.
    """
    schema = StructType(
        [field for field in SCHEMAS["purchases"] if field.name != "unit_id"]
    )
    csv_df = read_csv_by_name(
        spark, inputs, schema, {"cost": "value"}, defaults={"round_id": 0}
    )
    purchases = materialize(csv_df, "purchases")
    with OutputFolder(spark, output_dir).publish() as version:
        return run_concurrently(
            spark,
            lambda: version.write("cash_flow", returns.weekly_cash_flow(purchases)),
            lambda: version.write(
                "capital_recovery", returns.payback_per_list(purchases)
            ),
            lambda: _write_sell_through(version, purchases),
        )[0]


def purchase_list_roundtrip(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write the purchase lists to CSV, read them back and rank by ascending predicted days."""
    with OutputFolder(spark, output_dir).publish() as version:
        version.write_csv(PURCHASE_LIST, read_table(spark, inputs, "purchases"))
    csv_df = version.read_csv(PURCHASE_LIST, SCHEMAS["purchases"])
    # Duplicate rows differ only in the file split they were read from.
    split_hash = xxhash64("_metadata.file_name", "_metadata.file_block_start").alias(
        "_part"
    )
    return with_rank(
        csv_df.select("*", split_hash),
        "predicted_days",
        "sale_rank",
        spread_by=["unit_id", "_part"],
    ).drop("_part")


def validate_plan(plan: DataFrame, budget: float) -> None:
    """Raise ``InvalidPlanError`` if the plan selects duplicate units or exceeds the budget."""
    duplicate_count, is_over_budget = (
        _filter_selected(plan)
        .agg(
            count("*") - count_distinct("unit_id"),
            sum_cents(cents("cost")) > budget_to_cents(budget),
        )
        .first()
    )
    if duplicate_count:
        raise InvalidPlanError(f"{duplicate_count} purchases repeat a unit")
    if is_over_budget:
        raise InvalidPlanError(f"The plan spends more than the budget of {budget:,}")


def build_plan_at_asking_cost(
    data: MarketData, version: Version, budget: float
) -> DataFrame:
    """Fit the models, select targets within the budget, then write and validate the plan."""
    valuation = Valuation.fit(data.located_listings)
    targets = data.reused(
        join_addresses(data["targets"], deduplicate_addresses(data.book))
    )
    scored = valuation.with_resale(
        valuation.lookup.transform_with_fallback(targets)
    ).withColumns(
        returns.profit_columns(
            col("predicted_price"), col("value"), col("predicted_days")
        )
    )
    candidates = materialize(scored.select("unit_id", *PLAN_COLUMNS), "candidates")
    selection = best_subset(candidates.filter(returns.is_worth_buying()), budget)
    plan = write_plan(version, candidates, selection, budget)
    validate_plan(plan, budget)
    return plan


def write_plan(
    version: Version,
    candidates: DataFrame,
    selection: Selection,
    budget: float,
    details: Sequence[str] = (),
) -> DataFrame:
    """Write the flagged candidates, the summary and the purchase list.

    The list has the ``purchases`` columns followed by the ``details`` columns. Its ``round_id``
    is the output version number.
    """
    plan, _ = run_concurrently(
        candidates.sparkSession,
        lambda: version.write("plan", selection.flag(candidates)),
        lambda: version.report("summary", selection.summary_of([budget])),
    )
    purchases = _filter_selected(plan).withColumns(
        {"round_id": lit(version.number), "value": col("cost")}
    )
    version.write_csv(
        PURCHASE_LIST, purchases.select(*SCHEMAS["purchases"].names, *details)
    )
    return plan


def _write_models_and_metrics(
    version: Version,
    valuation: Valuation,
    listings: DataFrame,
    specs: Sequence[ModelSpec],
) -> None:
    """Write the models with their feature errors, scores and time residuals on the listings."""
    # Partition by status so that each residuals table scans only its own rows.
    status = when(~col("sold").isin(0, 1), OTHER_STATUS).otherwise(col("sold"))
    features_df = valuation.lookup.featured(listings, "left").withColumn("sold", status)
    features_df = materialize(features_df, "featured", partition_by=["sold"])

    def write_metrics() -> None:
        tables = validate_features_and_models(features_df, specs, valuation.lookup.caps)
        reports = zip(("feature_errors", "model_scores"), tables, strict=True)
        run_concurrently(
            listings.sparkSession, *(partial(version.report, *args) for args in reports)
        )

    run_concurrently(
        listings.sparkSession,
        write_metrics,
        lambda: valuation.save(version),
        lambda: write_time_residuals(
            version, valuation, features_df.dropna(subset=GROUP_COLUMN)
        ),
    )


def _filter_selected(plan: DataFrame) -> DataFrame:
    return plan.filter(col("selected") == 1)


def _write_sell_through(version: Version, purchases: DataFrame) -> DataFrame:
    return version.write(
        "sell_through", returns.weekly_sell_through(purchases).orderBy("week_bin")
    )
