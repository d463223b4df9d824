"""Backtest and renovation scenarios for the asking-price purchase plan."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from brickyield.models.valuation import Valuation
from brickyield.operators.choices import select_best_versions
from brickyield.operators.locations import deduplicate_addresses, join_addresses
from brickyield.operators.renovation import with_upgrades
from brickyield.operators.returns import is_worth_buying, profit_columns
from brickyield.plans.market_data import MarketData
from brickyield.plans.purchasing import (
    validate_plan,
    build_plan_at_asking_cost,
    write_plan,
)
from brickyield.settings import BUDGET, PRICE_MODEL, TIME_MODEL
from brickyield.sources.outputs import OutputFolder
from brickyield.sources.scratch import materialize
from brickyield.sources.tables import Inputs

RENOVATION_COLUMNS = ("grade", "work_cost", "work_days")


def plan_backtest(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    cutoff: str = "2023-07-01",
    budget: float = BUDGET,
) -> DataFrame:
    """Backtest the plan as of a cutoff date, comparing expected and actual profit.

    Models are trained on listings advertised before the cutoff; those still on the market at the
    cutoff are treated as unsold. Later listings are the targets and are returned with their actual
    outcomes. Undated listings are excluded. Also publishes an ``outcome`` summary of the purchases.
    """
    data = MarketData(spark, inputs)
    age = datediff(lit(date.fromisoformat(cutoff)), "advertised_on")
    listings = data["listings"].join(
        data["listing_history"].dropna(subset="advertised_on"), "unit_id"
    )
    listings = materialize(listings, "dated")
    days = col("time_on_market")
    sold = col("sold")
    as_of_cols = {
        "time_on_market": when(days > age, age).otherwise(days),
        "sold": when(days > age, 0).otherwise(sold),
    }
    train_df = listings.filter(age > 0).withColumns(as_of_cols)
    test_df = listings.filter(age <= 0)
    backtest_data = MarketData(
        spark,
        {"listings": train_df, "targets": test_df, "addresses": data["addresses"]},
    )

    profit_cols = profit_columns(when(sold == 1, col("price_paid")), col("cost"), days)
    outcomes = test_df.select("unit_id", sold, days, "price_paid")
    with OutputFolder(spark, output_dir).publish() as version:
        comparison = build_plan_at_asking_cost(backtest_data, version, budget).join(
            outcomes, "unit_id"
        )
        actual_cols = {
            f"actual_{name}": profit_cols[name] for name in ("profit", "profit_per_day")
        }
        backtest = version.write("backtest", comparison.withColumns(actual_cols))
        version.report("outcome", _summarize_backtest(backtest.filter("selected = 1")))
        return backtest


def plan_with_renovation(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    budget: float = BUDGET,
) -> DataFrame:
    """Select the units to buy and the number of interior quality upgrades for each.

    Returns one row per unit and possible number of ``upgrades``; at most one is selected per unit.
    Renovation counts against the budget and delays the sale, and the price model adds the grade as
    a feature. Publishes the ``plan``, its ``summary`` and its ``purchase_list`` after validation.
    """
    data = MarketData(spark, inputs)
    price_spec = replace(
        PRICE_MODEL, features=(*PRICE_MODEL.features, "interior_quality")
    )
    valuation = Valuation.fit(data.located_listings, (price_spec, TIME_MODEL))
    targets = data.reused(
        join_addresses(data["targets"], deduplicate_addresses(data.book))
    )
    features_df = valuation.lookup.transform_with_fallback(
        targets.withColumn("uncapped_area", col("useful_area"))
    )
    upgrade_options = with_upgrades(
        features_df, data["renovation_rates"], area="uncapped_area"
    )
    scored = valuation.with_resale(
        upgrade_options.withColumn("interior_quality", col("grade"))
    )

    price = col("predicted_price")
    days = col("predicted_days")
    profit_cols = profit_columns(
        price, col("value") + col("work_cost"), when(days > 0, days + col("work_days"))
    )
    columns = ["unit_id", "upgrades", *RENOVATION_COLUMNS, price, days, *profit_cols]
    candidates = scored.withColumns(profit_cols).select(columns)
    candidates = materialize(candidates, "candidates")
    selection = select_best_versions(
        candidates.filter(is_worth_buying()), budget, version="upgrades"
    )
    with OutputFolder(spark, output_dir).publish() as version:
        plan = write_plan(
            version, candidates, selection, budget, details=RENOVATION_COLUMNS
        )
        validate_plan(plan, budget)
        return plan


def _summarize_backtest(purchases: DataFrame) -> DataFrame:
    """Sum expected and actual profit per day for purchases with actuals, and cost for the rest."""
    has_actual = isnotnull("actual_profit_per_day")
    sum_cols = {
        "expected_profit_per_day": when(has_actual, col("profit_per_day")),
        "actual_profit_per_day": col("actual_profit_per_day"),
        "cost_without_actual": when(~has_actual, col("cost")),
    }
    return purchases.agg(
        count_if(has_actual).alias("units_compared"),
        count_if(~has_actual).alias("units_without_actual"),
        *(zeroifnull(F.sum(amount)).alias(name) for name, amount in sum_cols.items()),
    )
