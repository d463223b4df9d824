"""Market analysis reports: how price and time on market vary with area, quality and location.

Values are not capped here, and duplicate listings are not removed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    inline,
    isnotnull,
    lit,
    log1p,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from brickyield.functions.numbers import (
    fixed_width_bin,
    relative_change,
    split_for_exact_sum,
)
from brickyield.operators.cleaning import QUALITY_GRADES
from brickyield.operators.neighborhoods import group_rare_names
from brickyield.operators.ordering import (
    add_row_numbers,
    with_lag_columns,
    with_running_totals,
)
from brickyield.settings import CATCH_ALL_GROUP, RARE_THRESHOLD
from brickyield.sources.scratch import materialize

COARSE_PRICE_BIN = 200_000
MEDIUM_PRICE_BIN = 30_000
FINE_PRICE_BIN = 1_000

# Maps each location profile measure to its source column in the listings.
PROFILE_MEASURES = {
    "rooms": "rooms",
    "garages": "garages",
    "area": "useful_area",
    "quality": "interior_quality",
    "value": "value",
    "days": "time_on_market",
}
PROFILE_STDDEV_MEASURES = ("value", "days")
_DAYS_METRICS = ("mean_days", "std_days", "listings")


@dataclass(frozen=True)
class BinnedReport:
    """A binned report on price and days on market that can share one scan with other reports.

    ``cells`` assigns each listing to its aggregation cells, which are (bin, series) pairs.
    ``finish`` builds the final report from the per-cell statistics.
    """

    cells: Sequence[Column]
    finish: Callable[[DataFrame], DataFrame]

    def of(self, listings: DataFrame) -> DataFrame:
        """Compute this report on its own."""
        return self.finish(_aggregate_cells(listings, {"": self}))


def compute_binned_reports(
    listings: DataFrame, reports: Mapping[str, BinnedReport]
) -> dict[str, DataFrame]:
    """Compute all reports in a single pass over the listings."""
    cell_stats = materialize(_aggregate_cells(listings, reports), "cells")
    return {
        name: reports[name].finish(cell_stats.filter(cell_stats.report == name))
        for name in reports
    }


def price_by_area(bin_width: int = 50) -> BinnedReport:
    """Report the mean and standard deviation of price per area bin.

    Undefined statistics are filled with 0. ``listings`` counts only listings with a known status.
    """

    def finalize(cell_stats: DataFrame) -> DataFrame:
        bins = cell_stats.selectExpr(
            "bin AS area_bin", "mean_value", "std_value", "known AS listings"
        )
        return bins.fillna(0.0, subset=["mean_value", "std_value"])

    cell = _cell_struct(
        isnotnull("useful_area"), fixed_width_bin("useful_area", bin_width)
    )
    return BinnedReport([cell], finalize)


def days_by_area_and_status(bin_width: int = 25) -> BinnedReport:
    """Report time on market per area bin, pivoted into sold and unsold columns.

    The mean and standard deviation are null for a status with no listings in the bin. Otherwise,
    undefined statistics are filled with 0.
    """

    def status_aggregates(status: str, sold_flag: int) -> list[Column]:
        mean, stddev, count = (
            F.max(when(col("series") == sold_flag, zeroifnull(name)))
            for name in _DAYS_METRICS
        )
        return [
            mean.alias(f"{status}_mean_days"),
            stddev.alias(f"{status}_std_days"),
            zeroifnull(count).alias(f"{status}_listings"),
        ]

    def finalize(cell_stats: DataFrame) -> DataFrame:
        return cell_stats.groupBy(col("bin").alias("area_bin")).agg(
            *status_aggregates("sold", 1),
            *status_aggregates("unsold", 0),
            F.sum("listings").alias("listings"),
        )

    is_included = col("sold").isin(0, 1) & isnotnull("useful_area")
    cell = _cell_struct(
        is_included, fixed_width_bin("useful_area", bin_width), col("sold")
    )
    return BinnedReport([cell], finalize)


def days_by_price(
    bin_widths: Sequence[int] = (COARSE_PRICE_BIN, MEDIUM_PRICE_BIN, FINE_PRICE_BIN),
    zero_fill_widths: Sequence[int] = (COARSE_PRICE_BIN, FINE_PRICE_BIN),
) -> BinnedReport:
    """Report days to sell per price bin, for each bin width.

    For ``zero_fill_widths``, which are meant for charts, undefined statistics are 0, not null.
    """

    def finalize(cell_stats: DataFrame) -> DataFrame:
        bins = cell_stats.selectExpr(
            "series AS width", "bin AS price_bin", *_DAYS_METRICS
        )
        fill_value = when(col("width").isin(*zero_fill_widths), 0.0)
        return bins.withColumns(
            {name: coalesce(name, fill_value) for name in ("mean_days", "std_days")}
        )

    return BinnedReport(
        [_cell_struct(_is_sale(), fixed_width_bin("value", w), w) for w in bin_widths],
        finalize,
    )


def days_by_price_and_quality(bin_width: int = COARSE_PRICE_BIN) -> BinnedReport:
    """Report days to sell per price bin and quality grade, for grades in ``QUALITY_GRADES``."""

    def finalize(cell_stats: DataFrame) -> DataFrame:
        keys = ["bin AS price_bin", "int(series) AS interior_quality"]
        return cell_stats.selectExpr(*keys, *_DAYS_METRICS)

    grade = col("interior_quality")
    is_included = _is_sale() & grade.isin(*QUALITY_GRADES)
    return BinnedReport(
        [_cell_struct(is_included, fixed_width_bin("value", bin_width), grade)],
        finalize,
    )


def quality_lift() -> BinnedReport:
    """Compare each grade's mean price and days to the overall means, for all and sold listings."""

    def finalize(cell_stats: DataFrame) -> DataFrame:
        population_window = Window.partitionBy("series")
        overall_means = []
        lifts = []
        for name in PROFILE_STDDEV_MEASURES:
            total, count = (
                F.sum(f"{stat}_{name}").over(population_window)
                for stat in ("sum", "count")
            )
            baseline = try_divide(total, count)
            overall_means.append(baseline.alias(f"overall_{name}"))
            lifts.append(
                relative_change(col(f"mean_{name}"), baseline).alias(f"{name}_lift")
            )
        lift_df = cell_stats.select(
            F.expr("IF(series = 1, 'sold', 'all') AS population"),
            F.expr("int(bin) AS interior_quality"),
            *("listings", "mean_value", "mean_days", *overall_means, *lifts),
        )
        return lift_df.dropna(subset="interior_quality")

    grade = col("interior_quality")
    return BinnedReport(
        [_cell_struct(lit(True), grade), _cell_struct(col("sold") == 1, grade, 1)],
        finalize,
    )


def days_change_by_price(
    listings: DataFrame, bin_width: int = MEDIUM_PRICE_BIN
) -> DataFrame:
    """Compute mean days to sell per price bin and its change from the previous non-empty bin."""
    bin_stats = (
        listings.filter(_is_sale())
        .dropna(subset="time_on_market")
        .groupBy(fixed_width_bin("value", bin_width).alias("price_bin"))
        .agg(F.count("*").alias("listings"), avg("time_on_market").alias("mean_days"))
    )
    lag_columns = {"previous_bin": "price_bin", "previous_days": "mean_days"}
    return (
        with_lag_columns(bin_stats, ["price_bin"], lag_columns)
        .withColumn("days_change", col("mean_days") - col("previous_days"))
        .drop("previous_days")
    )


def survival_by_price(
    listings: DataFrame, bin_width: int = COARSE_PRICE_BIN
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the unsold share per price bin, at each sale time."""
    days = col("time_on_market")
    sales = col("sold_listings")
    at_risk = col("at_risk")
    exit_counts = (
        listings.filter(col("sold").isin(0, 1) & isnotnull("value") & (days >= 0))
        .groupBy(fixed_width_bin("value", bin_width).alias("price_bin"), days)
        .agg(F.count("*").alias("exits"), F.sum("sold").alias("sold_listings"))
    )
    risk_table = with_running_totals(
        exit_counts, [days.desc()], {"at_risk": "exits"}, ["price_bin"]
    )
    # Compute the cumulative product as a sum of logs. Only a bin's last factor can be zero.
    has_survivors = sales < at_risk
    log_factor = when(has_survivors, log1p(-sales / at_risk)).otherwise(0.0)
    log_survival = with_running_totals(
        risk_table.filter(sales > 0), [days], {"log_share": log_factor}, ["price_bin"]
    )
    unsold_share = when(has_survivors, exp("log_share")).otherwise(0.0)
    return log_survival.select(
        "price_bin", days, at_risk, sales, unsold_share.alias("unsold_share")
    )


def aggregate_by_location(
    listings: DataFrame, location_columns: Sequence[str]
) -> DataFrame:
    """Aggregate by each value of each location column in one pass, for ``build_location_profile``."""
    measures = ["sold", *PROFILE_MEASURES.values()]
    unpivoted = listings.unpivot(
        measures, list(location_columns), "field", "name"
    ).dropna(subset="name")
    return materialize(
        unpivoted.groupBy("field", "name").agg(*_location_aggregates()), "places"
    )


def build_location_profile(
    aggregates: DataFrame, location_column: str, threshold: int = RARE_THRESHOLD
) -> DataFrame:
    """Compute means and standard deviations per ``<location_column>_group``.

    Rare locations are merged into the catch-all group, whose standard deviation combines the
    within-location and between-location variance.
    """
    group_column = f"{location_column}_group"
    locations = aggregates.filter(col("field") == location_column)
    locations = locations.withColumn(
        group_column, group_rare_names("name", "listings", threshold)
    )

    def mean_sql(name: str) -> str:
        exact_total = f"double(sum(exact_{name})) + sum(outsize_{name})"
        total = exact_total if name in PROFILE_STDDEV_MEASURES else f"sum(sum_{name})"
        return f"try_divide({total}, sum(count_{name}))"

    catch_all_means = (
        locations.filter(col(group_column) == CATCH_ALL_GROUP)
        .groupBy(group_column)
        .agg(
            *(
                F.expr(f"{mean_sql(name)} AS centre_{name}")
                for name in PROFILE_STDDEV_MEASURES
            )
        )
    )
    agg_exprs = ["sum(listings) AS listings"]
    for name in PROFILE_MEASURES:
        agg_exprs.append(f"{mean_sql(name)} AS mean_{name}")
        if name in PROFILE_STDDEV_MEASURES:
            squared_mean_diff = f"coalesce(pow(try_divide(sum_{name}, count_{name}) - centre_{name}, 2), 0)"
            sum_of_squares = (
                f"sum(count_{name} * (variance_{name} + {squared_mean_diff}))"
            )
            agg_exprs.append(
                f"sqrt(try_divide({sum_of_squares}, sum(count_{name}) - 1)) AS std_{name}"
            )
    return (
        locations.join(broadcast(catch_all_means), group_column, "left")
        .groupBy(group_column)
        .agg(*map(F.expr, agg_exprs))
    )


def rank_groups(
    profile: DataFrame, group_column: str, metric: str, output_column: str
) -> DataFrame:
    """Rank groups from 1 by ascending ``metric``, with nulls last and ties broken by group name."""
    return add_row_numbers(
        profile, [asc_nulls_last(metric), group_column], output_column, start=1
    ).rows


def _location_aggregates() -> list[Column]:
    """Build the per-location aggregates. Ranked measures also get exact sums so equal means tie."""
    agg_exprs = [F.count("sold").alias("listings")]
    for name, source in PROFILE_MEASURES.items():
        stats = {"count": F.count(source), "sum": F.sum(source)}
        if name in PROFILE_STDDEV_MEASURES:
            exact_sum, overflow_sum = map(F.sum, split_for_exact_sum(col(source)))
            stats |= {
                "exact": exact_sum,
                "outsize": overflow_sum,
                "variance": var_pop(source),
            }
        agg_exprs += [expr.alias(f"{stat}_{name}") for stat, expr in stats.items()]
    return agg_exprs


def _is_sale() -> Column:
    return (col("sold") == 1) & isnotnull("value")


def _cell_struct(is_included: Column, bin: Column, series: Column | int = 0) -> Column:
    fields = bin.cast("long").alias("bin"), lit(series).cast("long").alias("series")
    return struct(is_included.alias("counts"), *fields)


def _aggregate_cells(
    listings: DataFrame, reports: Mapping[str, BinnedReport]
) -> DataFrame:
    cells = [
        c.withField("report", lit(name))
        for name in reports
        for c in reports[name].cells
    ]
    agg_exprs = [F.count("*").alias("listings"), F.count("sold").alias("known")]
    agg_funcs = {"mean": avg, "std": stddev_samp, "sum": F.sum, "count": F.count}
    for name in PROFILE_STDDEV_MEASURES:
        source = PROFILE_MEASURES[name]
        agg_exprs += [
            func(source).alias(f"{stat}_{name}") for stat, func in agg_funcs.items()
        ]
    exploded = listings.select("sold", "value", "time_on_market", inline(array(*cells)))
    return exploded.filter("counts").groupBy("report", "bin", "series").agg(*agg_exprs)
