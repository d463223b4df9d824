"""Encode neighborhoods for tree models as a price tier and a one-hot encoding of common names."""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_insert,
    array_position,
    array_repeat,
    coalesce,
    col,
    count,
    expr,
    lit,
    try_divide,
    when,
)

from brickyield.functions.numbers import exact_mean
from brickyield.operators.joins import join_lookup
from brickyield.operators.ordering import with_rank
from brickyield.session import fits_broadcast
from brickyield.settings import RARE_LABEL, RARE_SHARE
from brickyield.sources.outputs import Version
from brickyield.sources.scratch import materialize

TIERS = 10
# Default tier for scoring a unit whose neighborhood has none.
MIDDLE_TIER = 5
# Target number of appraisals per partition in the shuffle hash join.
APPRAISALS_PER_TASK = 1_000_000


def with_estimate(units: DataFrame, appraisals: DataFrame) -> DataFrame:
    """Add the appraised ``point_estimate``; null for a unit without one.

    If the appraisals exceed the broadcast limit, use a shuffle hash join with bounded partitions.
    The units are the streamed side, so they are neither sorted nor spilled.
    """
    estimates = appraisals.select("unit_id", "point_estimate")
    if not fits_broadcast(estimates):
        parallelism = units.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            math.ceil(estimates.count() / APPRAISALS_PER_TASK), parallelism
        )
        units = units.repartition(num_partitions, "unit_id")
        estimates = estimates.repartition(num_partitions, "unit_id").hint(
            "shuffle_hash"
        )
    return units.join(estimates, "unit_id", "left")


def with_price_per_m2(units: DataFrame, appraisals: DataFrame | None) -> DataFrame:
    """Add the appraised ``point_estimate`` and ``price_per_m2``; null where either is undefined.

    If ``appraisals`` is None, ``units`` must already have a ``point_estimate`` column.
    """
    appraised = units if appraisals is None else with_estimate(units, appraisals)
    return appraised.withColumn(
        "price_per_m2", try_divide("point_estimate", "useful_area")
    )


def label_by_share(counts: DataFrame, min_share: float = RARE_SHARE) -> DataFrame:
    """Add ``share`` and ``label`` to ``(neighborhood, listings)`` rows.

    Names below ``min_share`` get ``RARE_LABEL``, so there are at most ``1 / min_share + 1`` labels.
    """
    shares = counts.withColumn(
        "share", col("listings") / counts.agg(F.sum("listings")).scalar()
    )
    label = when(col("share") < min_share, RARE_LABEL).otherwise(col("neighborhood"))
    return shares.withColumn("label", label)


def assign_tiers(mean_prices: DataFrame, num_tiers: int = TIERS) -> DataFrame:
    """Add the quantile ``tier`` to the ``(neighborhood, mean_price_per_m2)`` rows with a mean.

    The tier is the number of interpolated quantile edges strictly below the mean. For ``n`` means,
    edge ``k`` is at position ``k * (n - 1) / num_tiers``, so it is below exactly those means whose
    zero-based rank exceeds that position. This uses integer arithmetic, and ties share a tier.
    """
    priced = mean_prices.select("neighborhood", "mean_price_per_m2").dropna()
    rank_range = max(priced.count() - 1, 1)
    ranked = with_rank(priced, "mean_price_per_m2", "_rank", spread_by=["neighborhood"])
    tier = expr(f"int(greatest({num_tiers} * (_rank - 1) - 1, 0) div {rank_range})")
    return ranked.withColumn("tier", tier).drop("_rank")


def neighborhood_prices(listings: DataFrame, appraisals: DataFrame | None) -> DataFrame:
    """Return each neighborhood's listing count and mean appraised price per square metre."""
    priced = with_price_per_m2(listings.dropna(subset="neighborhood"), appraisals)
    summary = priced.groupBy("neighborhood").agg(
        count("*").alias("listings"),
        exact_mean(col("price_per_m2")).alias("mean_price_per_m2"),
    )
    return materialize(summary, "prices")


def collect_vocabulary(labelled: DataFrame) -> tuple[str, ...]:
    """Collect the distinct labels, sorted by code point. ``label_by_share`` bounds their number."""
    labels = labelled.select("label").dropna().distinct().collect()
    return tuple(sorted(row["label"] for row in labels))


def indicators(vocabulary: Sequence[str]) -> Column:
    """One-hot encode ``label`` as an array; all zeros if it is not in the vocabulary."""
    position = array_position(lit(list(vocabulary)).cast("array<string>"), col("label"))
    zeros = array_repeat(lit(0), len(vocabulary))
    one_hot = F.slice(
        array_insert(zeros, position.cast("int"), lit(1)), 1, len(vocabulary)
    )
    return when(position > 0, one_hot).otherwise(zeros)


def indicator_names(vocabulary: Sequence[str]) -> dict[str, str]:
    """Map labels to sanitized column names, numbered because labels may differ only in case."""

    def slugify(label: str) -> str:
        unaccented = (
            unicodedata.normalize("NFKD", label).encode("ascii", "ignore").decode()
        )
        return "_".join(re.findall(r"[a-z0-9]+", unaccented.lower()))

    return {
        label: f"in_{index:02d}_{slugify(label)}"
        for index, label in enumerate(vocabulary)
    }


def with_indicator_columns(
    labelled: DataFrame, column_names: dict[str, str]
) -> DataFrame:
    """Add one 0/1 column per entry of ``indicator_names``."""
    label_col = col("label")
    return labelled.withColumns(
        {
            name: label_col.eqNullSafe(label).cast("int")
            for label, name in column_names.items()
        }
    )


@dataclass(frozen=True)
class NeighborhoodEncoding:
    """A lookup table of each neighborhood's ``tier`` and ``label``, plus the one-hot vocabulary."""

    table: DataFrame
    vocabulary: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        listings: DataFrame,
        appraisals: DataFrame | None,
        min_share: float = RARE_SHARE,
    ) -> NeighborhoodEncoding:
        """Fit tiers and labels in one pass over the listings that have a neighborhood.

        ``appraisals`` may be None if the listings already have a ``point_estimate`` column.
        """
        prices = neighborhood_prices(listings, appraisals)
        tiers = assign_tiers(prices).select("neighborhood", "tier")
        table = label_by_share(prices, min_share).join(tiers, "neighborhood", "left")
        table = materialize(table.select("neighborhood", "tier", "label"), "encoding")
        return cls(table, collect_vocabulary(table))

    def shared_with(self, labels: Sequence[str]) -> NeighborhoodEncoding:
        """Return a copy of this encoding with its vocabulary restricted to ``labels``."""
        return replace(
            self, vocabulary=tuple(name for name in self.vocabulary if name in labels)
        )

    def transform(self, units: DataFrame, default_tier: int | None = None) -> DataFrame:
        """Add ``tier``, ``label`` and ``indicators`` by neighborhood. No row is dropped."""
        encoded = join_lookup(units, self.table, ["neighborhood"], "left")
        return encoded.select(
            *units.columns,
            coalesce("tier", lit(default_tier)).alias("tier"),
            "label",
            indicators(self.vocabulary).alias("indicators"),
        )

    def save(self, version: Version) -> None:
        """Save the encoding for later scoring."""
        version.write("encoding", self.table)
        version.write_json("vocabulary", list(self.vocabulary))

    @classmethod
    def load(cls, version: Version) -> NeighborhoodEncoding:
        """Load an encoding written by ``save``."""
        return cls(version.read("encoding"), tuple(version.read_json("vocabulary")))
