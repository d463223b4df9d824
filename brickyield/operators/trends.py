"""Monthly trends in actual sale prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    floor,
    lit,
    trunc,
    try_divide,
)

from brickyield.operators.ordering import exact_medians
from brickyield.sources.scratch import materialize


def get_dated_sales(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Return sold listings with valid prices, area and dates, adding the sale's ``month_start``."""
    sold = listings.filter(
        "sold = 1 AND time_on_market >= 0 AND value > 0 AND useful_area > 0"
    )
    days = floor("time_on_market")
    advertised_on = col("advertised_on")
    return (
        sold.join(history.filter("price_paid > 0"), "unit_id")
        .filter(days <= datediff(lit(date.max), advertised_on))
        .withColumn(
            "month_start", trunc(date_add(advertised_on, days.cast("int")), "month")
        )
    )


def monthly_medians(sales: DataFrame, location_col: str = "neighborhood") -> DataFrame:
    """Compute median sale price metrics and the year-over-year ratio per location and month."""
    keys = [location_col, "month_start"]
    ratios = sales.selectExpr(
        *keys,
        "unit_id",
        "price_paid / useful_area AS per_m2",
        "price_paid / value AS to_asking",
    )
    ratios = materialize(ratios, "sales")
    unpivoted = ratios.unpivot(
        [*keys, "unit_id"], ["per_m2", "to_asking"], "measure", "ratio"
    )
    medians = (
        exact_medians(unpivoted, [*keys, "measure"], "ratio", "median", ["unit_id"])
        .groupBy(*keys)
        .pivot("measure", ["per_m2", "to_asking"])
        .max("median")
        .toDF(*keys, "paid_per_m2", "paid_to_asking")
    )
    counts = ratios.groupBy(*keys).agg(count("*").alias("sales"))
    monthly_stats = materialize(counts.join(medians, keys), "months")
    prior_year = monthly_stats.selectExpr(
        location_col,
        "add_months(month_start, 12) AS month_start",
        "paid_per_m2 AS paid_before",
    )
    return monthly_stats.join(prior_year, keys, "left").select(
        *monthly_stats.columns,
        try_divide("paid_per_m2", "paid_before").alias("year_ratio"),
    )
