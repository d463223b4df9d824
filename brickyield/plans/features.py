"""Location features for the models, fitted on listings only and never on targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brickyield.operators import encoding
from brickyield.operators.cleaning import align_columns, union_tables
from brickyield.operators.encoding import MIDDLE_TIER, NeighborhoodEncoding
from brickyield.operators.joins import join_lookup
from brickyield.operators.locations import count_location_names
from brickyield.operators.neighborhoods import (
    GROUP_COLUMN,
    NeighborhoodLookup,
    leave_one_out_means,
)
from brickyield.plans.market_data import MarketData
from brickyield.settings import (
    GROUP_MEANS,
    RARE_SHARE,
    RARE_THRESHOLD,
    ROW_KEY,
    SALE_OUTCOME,
    UNIT_FEATURES,
)
from brickyield.sources.outputs import OutputFolder
from brickyield.sources.scratch import materialize
from brickyield.sources.tables import Inputs


def group_rare_by_count(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    threshold: int = RARE_THRESHOLD,
) -> DataFrame:
    """Label each listing with its neighborhood, bucketing rare ones into the catch-all group.

    Publishes the ``mapping`` from neighborhood to count and group.
    """
    listings = MarketData(spark, inputs).reused_listings
    lookup = NeighborhoodLookup.fit(listings, threshold=threshold)
    with OutputFolder(spark, output_dir).publish() as version:
        version.write("mapping", lookup.mapping())
    listing_neighborhoods = listings.select(*ROW_KEY, "neighborhood")
    return lookup.attach(
        listing_neighborhoods, ["neighborhood_count", GROUP_COLUMN], own=True
    )


def neighborhood_means(
    spark: SparkSession, inputs: Inputs, *, threshold: int = RARE_THRESHOLD
) -> DataFrame:
    """Compute the five means per neighborhood group that the models use as location features."""
    listings = MarketData(spark, inputs).located_listings
    return NeighborhoodLookup.fit(listings, threshold=threshold).means()


def neighborhood_features(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    threshold: int = RARE_THRESHOLD,
) -> DataFrame:
    """Build the model inputs: capped listings and targets with their group and its means.

    Drops units in neighborhoods not seen in the listings. Publishes the lookup for later scoring.
    """
    data = MarketData(spark, inputs)
    lookup = NeighborhoodLookup.fit(data.reused_listings, threshold=threshold)
    with OutputFolder(spark, output_dir).publish() as version:
        lookup.save(version)
    units_by_source = {
        "listings": data.reused_listings,
        "targets": data.located_targets,
    }
    return lookup.transform(union_tables("source", units_by_source)).select(
        "source", *ROW_KEY, GROUP_COLUMN, *UNIT_FEATURES, *SALE_OUTCOME, *GROUP_MEANS
    )


def target_features_with_fallback(
    spark: SparkSession, inputs: Inputs, *, threshold: int = RARE_THRESHOLD
) -> DataFrame:
    """Build features for targets, falling back to the catch-all group for unknown neighborhoods."""
    data = MarketData(spark, inputs)
    lookup = NeighborhoodLookup.fit(data.located_listings, threshold=threshold)
    return lookup.transform_with_fallback(data.located_targets).select(
        *ROW_KEY, GROUP_COLUMN, "fallback", *UNIT_FEATURES, *GROUP_MEANS
    )


def leave_one_out_features(
    spark: SparkSession, inputs: Inputs, *, threshold: int = RARE_THRESHOLD
) -> DataFrame:
    """Compute leave-one-out group means of price and days per listing to avoid label leakage."""
    listings = MarketData(spark, inputs).reused_listings
    return leave_one_out_means(
        listings, NeighborhoodLookup.fit(listings, threshold=threshold)
    )


def group_rare_by_share(
    spark: SparkSession, inputs: Inputs, *, min_share: float = RARE_SHARE
) -> DataFrame:
    """Compute each neighborhood's share of the listings, grouping rare ones under one label."""
    return _labels_by_share(MarketData(spark, inputs), min_share)


def price_per_m2(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each listing's appraised price per square metre; null if price or area is missing."""
    data = MarketData(spark, inputs)
    return encoding.with_price_per_m2(data["listings"], data["appraisals"]).select(
        "unit_id", "point_estimate", "useful_area", "price_per_m2"
    )


def price_tiers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Bin neighborhoods into ten tiers by their mean appraised price per square metre."""
    data = MarketData(spark, inputs)
    prices = encoding.neighborhood_prices(data.located_listings, data["appraisals"])
    return encoding.assign_tiers(prices)


def one_hot_columns(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    min_share: float = RARE_SHARE,
) -> DataFrame:
    """One-hot encode each listing's neighborhood label, with indicators in label sort order.

    Also publishes a ``wide`` table with one column per indicator, and the label-to-column mapping.
    """
    data = MarketData(spark, inputs)
    labels = materialize(_labels_by_share(data, min_share), "labels")
    vocabulary = encoding.collect_vocabulary(labels)
    column_names = encoding.indicator_names(vocabulary)
    joined = join_lookup(
        data.located_listings, labels, ["neighborhood"], "left", weight="listings"
    )
    labelled = joined.select(*ROW_KEY, "label")
    with OutputFolder(spark, output_dir).publish() as version:
        version.write_json("indicator_names", column_names)
        wide = version.write(
            "wide", encoding.with_indicator_columns(labelled, column_names)
        )
    return wide.select(
        *labelled.columns, encoding.indicators(vocabulary).alias("indicators")
    )


def neighborhood_encoding(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    default_tier: int | None = MIDDLE_TIER,
) -> DataFrame:
    """Encode the neighborhood of listings and targets as a price tier and one-hot indicators.

    Only labels present in both datasets get an indicator. Targets without a tier use
    ``default_tier``. Publishes ``training`` and ``scoring`` tables with matching columns.
    """
    data = MarketData(spark, inputs)
    encoder, listings, targets = encode_units(
        data.reused_listings, data.located_targets, data["appraisals"], default_tier
    )
    column_names = encoding.indicator_names(encoder.vocabulary)
    training, scoring = align_columns(
        *(
            encoding.with_indicator_columns(units, column_names)
            for units in (listings, targets)
        )
    )
    with OutputFolder(spark, output_dir).publish() as version:
        encoder.save(version)
        version.write_json("indicator_names", column_names)
        tables = version.write_all(
            {
                "training": training.drop("indicators"),
                "scoring": scoring.drop("indicators"),
            }
        )
    units = union_tables(
        "source", {"listings": tables["training"], "targets": tables["scoring"]}
    )
    indicators = encoding.indicators(encoder.vocabulary).alias("indicators")
    return units.select("source", *ROW_KEY, "tier", "label", indicators)


def encode_units(
    listings: DataFrame,
    targets: DataFrame,
    appraisals: DataFrame | None = None,
    default_tier: int | None = MIDDLE_TIER,
) -> tuple[NeighborhoodEncoding, DataFrame, DataFrame]:
    """Return a shared encoder for located listings and targets, and both encoded DataFrames.

    ``appraisals`` can be omitted if the listings already have a ``point_estimate`` column.
    """
    targets = materialize(targets, "targets")
    encoder = NeighborhoodEncoding.fit(listings, appraisals)
    shared = encoder.shared_with(
        encoding.collect_vocabulary(encoder.transform(targets))
    )
    return shared, shared.transform(listings), shared.transform(targets, default_tier)


def _labels_by_share(data: MarketData, min_share: float) -> DataFrame:
    names = count_location_names(data["listings"], data.book, ["neighborhood"]).dropna(
        subset="name"
    )
    counts = materialize(
        names.select(col("name").alias("neighborhood"), "listings"), "counts"
    )
    return encoding.label_by_share(counts, min_share)
