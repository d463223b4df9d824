"""Expected profit, cash flow and payback period of purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide, when, zeroifnull

from brickyield.functions.numbers import split_for_exact_sum, week_bin
from brickyield.operators.ordering import with_running_totals


def profit_columns(
    price: Column, cost: Column, days: Column, positive_days_only: bool = True
) -> dict[str, Column]:
    """Build the ``cost``, ``profit`` and ``profit_per_day`` columns for a resale at ``price``.

    If ``positive_days_only`` is false, negative days are used as is, so a loss can produce a
    positive ``profit_per_day``.
    """
    profit = price - cost
    divisor = when(days > 0, days) if positive_days_only else days
    return {
        "cost": cost,
        "profit": profit,
        "profit_per_day": try_divide(profit, divisor),
    }


def is_worth_buying() -> Column:
    """Check that ``cost`` and ``profit_per_day`` from ``profit_columns`` are both positive."""
    return (col("cost") > 0) & (col("profit_per_day") > 0)


def weekly_sell_through(purchases: DataFrame) -> DataFrame:
    """Compute expected sales, profit and cumulative profit per non-empty week since purchase."""
    weekly_totals = (
        purchases.dropna(subset="predicted_days")
        .groupBy(week_bin("predicted_days").alias("week_bin"))
        .agg(
            count("profit").alias("expected_sales"),
            zeroifnull(F.sum("profit")).alias("profit"),
        )
    )
    return with_running_totals(
        weekly_totals, ["week_bin"], {"cumulative_profit": "profit"}
    )


def weekly_cash_flow(purchases: DataFrame) -> DataFrame:
    """Compute weekly income and balance (cumulative income minus total spend) per purchase list.

    Amounts are rounded to cents and summed exactly. The windows run over weekly aggregates, not
    individual purchases.
    """
    value_parts, profit_parts = (
        split_for_exact_sum(F.round(name, 2)) for name in ("value", "profit")
    )
    weekly_totals = (
        purchases.dropna(subset=["value", "predicted_days", "profit"])
        .groupBy("round_id", week_bin("predicted_days").alias("week_bin"))
        .agg(
            count("*").alias("expected_sales"),
            *(F.sum(value_parts[i]).alias(f"spend_{i}") for i in (0, 1)),
            *(
                F.sum(value_parts[i] + profit_parts[i]).alias(f"income_{i}")
                for i in (0, 1)
            ),
        )
    )
    round_window = Window.partitionBy("round_id")
    exact_balance, overflow_balance = (
        F.sum(f"income_{i}").over(round_window.orderBy("week_bin"))
        - F.sum(f"spend_{i}").over(round_window)
        for i in (0, 1)
    )
    return weekly_totals.select(
        *("round_id", "week_bin", "expected_sales"),
        expr("double(income_0) + income_1 AS income"),
        (exact_balance.cast("double") + overflow_balance).alias("balance"),
    )


def payback_per_list(purchases: DataFrame) -> DataFrame:
    """Compute spend, profit, return rate and payback week per purchase list.

    The payback week is the first in which cumulative income covers total spend. The windows run
    over weekly aggregates, not individual purchases.
    """
    weekly_totals = (
        purchases.dropna(subset=["value", "predicted_days", "profit"])
        .groupBy("round_id", week_bin("predicted_days").alias("week_bin"))
        .agg(
            count("*").alias("units"),
            F.sum("value").alias("spend"),
            F.sum("profit").alias("profit"),
        )
    )
    round_window = Window.partitionBy("round_id")
    cumulative_income = F.sum(col("spend") + col("profit")).over(
        round_window.orderBy("week_bin")
    )
    is_paid_back = F.round(cumulative_income, 2) >= F.round(
        F.sum("spend").over(round_window), 2
    )
    return (
        weekly_totals.withColumn("payback_bin", when(is_paid_back, col("week_bin")))
        .groupBy("round_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("units", "spend", "profit")),
            try_divide(F.sum("profit"), F.sum("spend")).alias("return_rate"),
            F.min("payback_bin").alias("payback_bin"),
        )
    )
