"""Market analysis jobs: price and liquidity by area, quality and location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
)

from brickyield.operators import market, trends
from brickyield.operators.cleaning import union_tables
from brickyield.operators.locations import deduplicate_addresses, join_addresses
from brickyield.plans.market_data import MarketData
from brickyield.session import run_concurrently
from brickyield.settings import RARE_THRESHOLD
from brickyield.sources.outputs import OutputFolder
from brickyield.sources.tables import Inputs, read_table

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Chart spec per report: the bucket column and SQL expressions for each series (name, value, count).
CHARTS = {
    "price_by_area": ("area_bin", [("'value'", "mean_value", "listings")]),
    "days_by_area_and_status": (
        "area_bin",
        [
            ("'sold'", "sold_mean_days", "nullif(sold_listings, 0)"),
            ("'unsold'", "unsold_mean_days", "nullif(unsold_listings, 0)"),
        ],
    ),
    "days_by_price": ("price_bin", [("width", "mean_days", "listings")]),
    "days_by_price_and_quality": (
        "price_bin",
        [("interior_quality", "mean_days", "listings")],
    ),
    "neighborhood_profile": (
        "neighborhood_group",
        [("'value'", "mean_value", "listings"), ("'days'", "mean_days", "listings")],
    ),
    "street_profile": ("street_group", [("'value'", "mean_value", "listings")]),
    "quality_lift": (
        "interior_quality",
        [
            ("population || '_value'", "value_lift", "listings"),
            ("population || '_days'", "days_lift", "listings"),
        ],
    ),
}


def price_by_area(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the mean price and its spread per 50-square-metre area bin."""
    return market.price_by_area().of(read_table(spark, inputs, "listings"))


def days_by_area_and_status(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare time on market for sold and unsold listings per 25-square-metre area bin."""
    return market.days_by_area_and_status().of(read_table(spark, inputs, "listings"))


def days_by_price(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the liquidity curve (days to sell per price bin) at three bin widths."""
    return market.days_by_price().of(read_table(spark, inputs, "listings"))


def days_by_price_and_quality(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the liquidity curve for each interior quality grade."""
    return market.days_by_price_and_quality().of(read_table(spark, inputs, "listings"))


def liquidity_running_difference(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the change in days to sell between consecutive price bins."""
    return market.days_change_by_price(read_table(spark, inputs, "listings"))


def sale_survival_curve(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the survival curve (share unsold by day) per price bin, including unsold listings."""
    return market.survival_by_price(read_table(spark, inputs, "listings"))


def quality_lift(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each quality grade's price and time on market with the overall means."""
    return market.quality_lift().of(read_table(spark, inputs, "listings"))


def neighborhood_profile(
    spark: SparkSession, inputs: Inputs, *, threshold: int = RARE_THRESHOLD
) -> DataFrame:
    """Summarize price and days to sell per neighborhood, ranked by each metric."""
    location_stats = _aggregate_listings_by_location(
        MarketData(spark, inputs), "neighborhood"
    )
    return _neighborhood_profile(location_stats, threshold)


def street_profile(
    spark: SparkSession, inputs: Inputs, *, threshold: int = RARE_THRESHOLD
) -> DataFrame:
    """Summarize price and days to sell per street, ranked by price."""
    return _street_profile(
        _aggregate_listings_by_location(MarketData(spark, inputs), "street"), threshold
    )


def monthly_sales_trend(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate actual sale prices by neighborhood and calendar month of sale.

    Returns the exact median sale price per square metre, its year-over-year comparison, and the
    exact median ratio of sale price to asking price.
    """
    data = MarketData(spark, inputs)
    sales = trends.get_dated_sales(data["listings"], data["listing_history"])
    addresses = deduplicate_addresses(data.book).dropna(subset="neighborhood")
    return trends.monthly_medians(join_addresses(sales, addresses))


def approx_market_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the quartiles and 95th percentile of price, area and days per neighborhood.

    Tasks shuffle mergeable sketches, so large neighborhoods do not cause skew.
    """

    def build_summary(column: str) -> Column:
        estimates = percentile_approx(
            column, list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        quantiles = [
            estimates[index].alias(name) for index, name in enumerate(QUANTILES)
        ]
        listing_count = count(column).alias("listings")
        return struct(lit(column).alias("column_name"), listing_count, *quantiles)

    summaries = array(*map(build_summary, ("value", "useful_area", "time_on_market")))
    listings = MarketData(spark, inputs).located_listings.dropna(subset="neighborhood")
    return (
        listings.groupBy("neighborhood")
        .agg(summaries.alias("summaries"))
        .select("neighborhood", inline("summaries"))
        .filter(col("listings") > 0)
    )


def market_report(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    threshold: int = RARE_THRESHOLD,
) -> DataFrame:
    """Build all market analysis reports in one run.

    Publishes all seven reports in full and returns their chart points in one long-format table.
    """
    data = MarketData(spark, inputs)
    binned_specs = {
        "price_by_area": market.price_by_area(),
        "days_by_area_and_status": market.days_by_area_and_status(),
        "days_by_price": market.days_by_price(),
        "days_by_price_and_quality": market.days_by_price_and_quality(),
        "quality_lift": market.quality_lift(),
    }
    reports, location_stats = run_concurrently(
        spark,
        lambda: market.compute_binned_reports(data["listings"], binned_specs),
        lambda: _aggregate_listings_by_location(data, "neighborhood", "street"),
    )
    reports["neighborhood_profile"], reports["street_profile"] = run_concurrently(
        spark,
        lambda: _neighborhood_profile(location_stats, threshold),
        lambda: _street_profile(location_stats, threshold),
    )
    with OutputFolder(spark, output_dir).publish() as version:
        saved = version.write_all(reports)
    return union_tables(
        "report", {name: _to_chart_points(saved[name], *CHARTS[name]) for name in saved}
    )


def _to_chart_points(
    report: DataFrame, bucket_col: str, series: list[tuple[str, str, str]]
) -> DataFrame:
    """Unpivot a report to one point per row and series, dropping points with a null count."""
    point_exprs = [
        f"struct(string({name_expr}) AS series, string({bucket_col}) AS bucket,"
        f" {value_expr} AS figure, {count_expr} AS listings)"
        for name_expr, value_expr, count_expr in series
    ]
    return report.select(inline(array(*map(expr, point_exprs)))).dropna(
        subset="listings"
    )


def _aggregate_listings_by_location(data: MarketData, *fields: str) -> DataFrame:
    addresses = data.book.dropna(subset="neighborhood")
    return market.aggregate_by_location(
        join_addresses(data["listings"], addresses, fields), fields
    )


def _neighborhood_profile(location_stats: DataFrame, threshold: int) -> DataFrame:
    profile = market.build_location_profile(location_stats, "neighborhood", threshold)
    ranked_by_price = market.rank_groups(
        profile, "neighborhood_group", "mean_value", "price_rank"
    )
    return market.rank_groups(
        ranked_by_price, "neighborhood_group", "mean_days", "days_rank"
    )


def _street_profile(location_stats: DataFrame, threshold: int) -> DataFrame:
    profile = market.build_location_profile(location_stats, "street", threshold)
    return market.rank_groups(profile, "street_group", "mean_value", "price_rank")
