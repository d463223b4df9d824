"""Neighborhood grouping and mean encoding, used as the location features in the models.

Listings are reduced to one row of counts and sums per neighborhood. These aggregates are additive,
so groups and means can be refitted per fold, or updated incrementally, without rescanning the
listings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from brickyield.functions.numbers import split_for_exact_sum
from brickyield.operators.cleaning import apply_caps
from brickyield.operators.joins import join_lookup
from brickyield.settings import (
    CATCH_ALL_GROUP,
    GROUP_MEANS,
    PRICE_CAPS,
    RARE_THRESHOLD,
    ROW_KEY,
    Caps,
)
from brickyield.sources.outputs import Version
from brickyield.sources.scratch import materialize

GROUP_COLUMN = "neighborhood_group"


def group_rare_names(
    name_column: str, count_column: str, threshold: int = RARE_THRESHOLD
) -> Column:
    """Return the name if its count exceeds the threshold, otherwise the catch-all group."""
    return when(col(count_column) > threshold, col(name_column)).otherwise(
        CATCH_ALL_GROUP
    )


def neighborhood_aggregates() -> list[Column]:
    """Build the per-neighborhood count and sum expressions.

    ``neighborhood_count`` counts only listings with a known status.
    """
    agg_exprs = ["count(*) AS listings", "count(sold) AS neighborhood_count"]
    for name in GROUP_MEANS.values():
        agg_exprs += [
            f"sum(double({name})) AS {name}_sum",
            f"count({name}) AS {name}_count",
        ]
    return [expr(sql) for sql in agg_exprs]


def merge_aggregates(aggregates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the partial aggregates for each neighborhood."""
    keys = [*by, "neighborhood"]
    sums = [
        expr(f"sum({name}) AS {name}")
        for name in aggregates.columns
        if name not in keys
    ]
    return aggregates.groupBy(*keys).agg(*sums)


def with_group_means(
    aggregates: DataFrame, threshold: int = RARE_THRESHOLD, by: Sequence[str] = ()
) -> DataFrame:
    """Add each neighborhood's group and the group means to materialized aggregates.

    ``by`` lists additional low-cardinality grouping columns, such as the fold.
    """

    def means_struct(agg_func: str) -> Column:
        fields = [
            f"try_divide({agg_func}({name}_sum), {agg_func}({name}_count)) AS {feature}"
            for feature, name in GROUP_MEANS.items()
        ]
        return expr(f"struct({', '.join(fields)})")

    grouped = aggregates.withColumn(
        GROUP_COLUMN, group_rare_names("neighborhood", "neighborhood_count", threshold)
    )
    # Only the catch-all group spans multiple neighborhoods, so this has one row per `by` key.
    catch_all_means = (
        grouped.filter(col(GROUP_COLUMN) == CATCH_ALL_GROUP)
        .groupBy(*by, GROUP_COLUMN)
        .agg(means_struct("sum").alias("_means"))
    )
    joined = grouped.join(broadcast(catch_all_means), [*by, GROUP_COLUMN], "left")
    with_means = joined.withColumn("_means", coalesce("_means", means_struct("")))
    return materialize(with_means.select(*grouped.columns, "_means.*"), "neighborhoods")


@dataclass(frozen=True)
class NeighborhoodLookup:
    """A fitted lookup table of neighborhood groups and means, with the caps used to fit it."""

    table: DataFrame
    caps: Caps

    @classmethod
    def fit(
        cls,
        listings: DataFrame,
        caps: Caps = PRICE_CAPS,
        threshold: int = RARE_THRESHOLD,
    ) -> NeighborhoodLookup:
        """Fit groups and means in one pass over sold and unsold listings with a neighborhood."""
        valid_listings = apply_caps(listings, caps).dropna(subset="neighborhood")
        aggregates = materialize(
            valid_listings.groupBy("neighborhood").agg(*neighborhood_aggregates()),
            "tallies",
        )
        return cls(with_group_means(aggregates, threshold), caps)

    def mapping(self) -> DataFrame:
        """Return each neighborhood's listing counts and group."""
        return self.table.select(
            "neighborhood", "listings", "neighborhood_count", GROUP_COLUMN
        )

    def means(self) -> DataFrame:
        """Return each group's listing count and means."""
        means = [F.max(feature).alias(feature) for feature in GROUP_MEANS]
        return self.table.groupBy(GROUP_COLUMN).agg(
            F.sum("listings").alias("listings"), *means
        )

    def attach(
        self,
        units: DataFrame,
        columns: Sequence[str],
        how: str = "inner",
        *,
        own: bool = False,
    ) -> DataFrame:
        """Join the given lookup columns to ``units`` on neighborhood.

        Set ``own`` when ``units`` are the listings the lookup was fitted on. Its stored counts then
        identify the hot keys without an extra scan.
        """
        lookup_df = self.table.select("neighborhood", *columns)
        weight = None
        if own:
            lookup_df = self.table.select(*lookup_df.columns, "listings")
            weight = "listings"
        joined = join_lookup(units, lookup_df, ["neighborhood"], how, weight=weight)
        return joined.select(*units.columns, *columns)

    def transform(self, units: DataFrame, how: str = "inner") -> DataFrame:
        """Apply caps and add each unit's group and means. Drops unknown neighborhoods by default."""
        return self.attach(
            apply_caps(units, self.caps), [GROUP_COLUMN, *GROUP_MEANS], how
        )

    def featured(self, listings: DataFrame, how: str = "inner") -> DataFrame:
        """Like ``transform``, but for the listings the lookup was fitted on."""
        return self.attach(
            apply_caps(listings, self.caps), [GROUP_COLUMN, *GROUP_MEANS], how, own=True
        )

    def transform_with_fallback(self, units: DataFrame) -> DataFrame:
        """Like ``transform``, but map unknown neighborhoods to the catch-all and set ``fallback``."""
        catch_all = (
            self.table.filter(col(GROUP_COLUMN) == CATCH_ALL_GROUP)
            .select(*GROUP_MEANS)
            .first()
        )
        defaults = {
            GROUP_COLUMN: CATCH_ALL_GROUP,
            **(catch_all.asDict() if catch_all else {}),
        }
        is_unknown = isnull(GROUP_COLUMN)
        filled_columns = {
            name: when(is_unknown, default).otherwise(col(name))
            for name, default in defaults.items()
        }
        joined = self.attach(
            apply_caps(units, self.caps), [GROUP_COLUMN, *GROUP_MEANS], "left"
        )
        return joined.withColumns({**filled_columns, "fallback": is_unknown})

    def save(self, version: Version) -> None:
        """Save the mapping, means and caps for later scoring."""
        version.write(
            "neighborhoods", self.table.select(*self.mapping().columns, *GROUP_MEANS)
        )
        version.write_json("neighborhood_caps", dict(self.caps))

    @classmethod
    def load(cls, version: Version) -> NeighborhoodLookup:
        """Load a lookup written by ``save``."""
        version.require("neighborhoods.parquet", "neighborhood_caps.json")
        return cls(
            version.read("neighborhoods"), version.read_json("neighborhood_caps")
        )


def leave_one_out_means(listings: DataFrame, lookup: NeighborhoodLookup) -> DataFrame:
    """Compute each listing's group mean value and days, excluding all rows of the same unit.

    The unit's rows are subtracted from the group's exact sums, which avoids a pairwise self-join.
    """
    outputs = {"other_value": "value", "other_days": "time_on_market"}
    terms = {"rows": lit(1)}
    for name in outputs.values():
        terms[f"{name}_exact"], terms[f"{name}_outsize"] = split_for_exact_sum(
            col(name)
        )
        terms[f"{name}_count"] = isnotnull(name).cast("int")

    grouped = lookup.attach(listings, [GROUP_COLUMN], own=True).select(
        *ROW_KEY, GROUP_COLUMN, *outputs.values()
    )
    totals = grouped.groupBy(GROUP_COLUMN).agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    joined = join_lookup(
        grouped, materialize(totals, "totals"), [GROUP_COLUMN], weight="rows"
    )
    unit_window = Window.partitionBy("unit_id", GROUP_COLUMN)
    leave_one_out_totals = joined.withColumns(
        {
            name: col(name) - F.sum(term).over(unit_window)
            for name, term in terms.items()
        }
    )
    means = [
        f"try_divide(double({name}_exact) + {name}_outsize, {name}_count) AS {output}"
        for output, name in outputs.items()
    ]
    return leave_one_out_totals.selectExpr(
        *ROW_KEY, GROUP_COLUMN, "rows AS others", *means
    )
