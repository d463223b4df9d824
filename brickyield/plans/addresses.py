"""Data quality checks on the address book and its join to the listings.

Names are compared exactly: case, accents and Unicode form matter, and an empty string is a valid
name. A listing is counted once for each address at its coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    struct,
    when,
    xxhash64,
)

from brickyield.functions import addresses as parts
from brickyield.operators import locations
from brickyield.operators.clusters import cluster_places
from brickyield.operators.locations import LOCATION_FIELDS
from brickyield.operators.ordering import add_row_numbers, with_rank
from brickyield.plans.market_data import MarketData
from brickyield.session import create_small_df
from brickyield.sources.outputs import OutputFolder
from brickyield.sources.scratch import materialize
from brickyield.sources.tables import Inputs, read_table

# A HyperLogLog sketch with 2 ** 14 registers has a standard error below 1%.
SKETCH_PRECISION = 14


def address_parts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Parse addresses into street, neighborhood and postcode, plus the last two untrimmed."""
    return MarketData(spark, inputs).book.select(
        *("place_id", "street", "neighborhood", "postcode"),
        parts.neighborhood("address", trim=False).alias("raw_neighborhood"),
        parts.postcode("address", trim=False).alias("raw_postcode"),
    )


def attach_address(
    spark: SparkSession, inputs: Inputs, *, trim: bool = True, null_safe: bool = False
) -> DataFrame:
    """Join each listing to the text and parsed fields of every address at its exact coordinates.

    ``trim`` strips spaces around the parsed fields. ``null_safe`` also matches null coordinates.
    """
    data = MarketData(spark, inputs)
    address_book = locations.with_address_parts(data["addresses"], trim)
    fields = ["address", "geocoded_neighborhood", *LOCATION_FIELDS]
    return locations.join_addresses(
        data["listings"], address_book, fields, null_safe=null_safe
    )


def address_audit(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Check how well the listings' addresses parse into postcodes, neighborhoods and streets.

    Returns the null count, distinct count and most frequent name per field. Also publishes the
    ``mismatches`` with the geocoder, the ``frequencies`` of each field and the ``postcodes``.
    """
    data = MarketData(spark, inputs)
    frequencies = _materialize_frequencies(data, *LOCATION_FIELDS)
    listing_count = col("listings")
    has_name = isnotnull("name")
    most_frequent = F.min(when(has_name, struct(-listing_count, "name", listing_count)))
    audit = frequencies.groupBy("field").agg(
        F.sum(listing_count).alias("matched_rows"),
        F.sum(when(~has_name, listing_count)).alias("missing"),
        count("name").alias("distinct_names"),
        most_frequent["name"].alias("top_name"),
        most_frequent["listings"].alias("top_rows"),
    )
    tables = {
        "audit": _fill_missing_fields(
            audit, zeros=["matched_rows", "missing", "distinct_names"]
        ),
        "mismatches": locations.find_mismatched_neighborhoods(
            data["listings"], data.book
        ),
        "postcodes": _sorted_postcodes(frequencies),
    }
    for field in LOCATION_FIELDS:
        counts = frequencies.filter((col("field") == field) & has_name).drop("field")
        tables[f"{field}_frequencies"] = counts.orderBy(listing_count.desc(), "name")
    with OutputFolder(spark, output_dir).publish() as version:
        return version.write_all(tables)["audit"]


def neighborhood_mismatches(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find listings whose parsed neighborhood is missing or differs from the geocoder's."""
    data = MarketData(spark, inputs)
    return locations.find_mismatched_neighborhoods(data["listings"], data.book)


def postcode_lookup(
    spark: SparkSession, inputs: Inputs, *, postcode: str = "00417-220"
) -> DataFrame:
    """Return all listings that match the postcode exactly, with their addresses."""
    data = MarketData(spark, inputs)
    matches = data.book.filter(col("postcode") == postcode)
    # Materialize so Spark knows the matches are small enough to broadcast, avoiding a shuffle.
    return locations.join_addresses(
        data["listings"], materialize(matches, "postcode"), ["address"]
    )


def location_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count listings per postcode, neighborhood and street, and rank the names in each field."""
    counts = _materialize_frequencies(
        MarketData(spark, inputs), *LOCATION_FIELDS
    ).dropna(subset="name")
    return with_rank(
        counts,
        "listings",
        "count_rank",
        by=["field"],
        descending=True,
        spread_by=["name"],
    )


def distinct_postcodes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the listings' distinct postcodes, numbered in ascending order with nulls last."""
    data = MarketData(spark, inputs)
    return _sorted_postcodes(
        locations.count_location_names(data["listings"], data.book, ["postcode"])
    )


def repeated_coordinates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find duplicate coordinates in the address book and the join fan-out they cause."""
    data = MarketData(spark, inputs)
    return locations.find_duplicate_coordinates(data["listings"], data.book)


def address_clusters(
    spark: SparkSession, inputs: Inputs, *, link_m: float = 50.0
) -> DataFrame:
    """Cluster addresses into connected components to get a location key without parsing text."""
    return cluster_places(read_table(spark, inputs, "addresses"), link_m)


def approx_distinct_locations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the number of distinct postcodes, neighborhoods and streets in the listings.

    Uses HyperLogLog sketches to avoid shuffling the names.
    """
    data = MarketData(spark, inputs)
    names = locations.unpivot_location_fields(data["listings"], data.book).dropna(
        subset="name"
    )
    # Hash the names first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("name"), SKETCH_PRECISION)
    estimates = names.groupBy("field").agg(
        hll_sketch_estimate(sketch).alias("distinct_names")
    )
    return _fill_missing_fields(estimates, zeros=["distinct_names"])


def approx_frequent_streets(
    spark: SparkSession, inputs: Inputs, *, min_share: float = 0.0045
) -> DataFrame:
    """Find streets with a large share of the listings, such as the street of a default map pin.

    Listings are pre-aggregated per building, which makes exact counts as cheap as a sketch.
    """
    streets = _materialize_frequencies(MarketData(spark, inputs), "street").dropna(
        subset="name"
    )
    total = streets.agg(F.sum("listings")).scalar()
    frequent_streets = streets.filter(col("listings") >= total * min_share)
    return frequent_streets.select(col("name").alias("street"), "listings")


def _materialize_frequencies(data: MarketData, *fields: str) -> DataFrame:
    return materialize(
        locations.count_location_names(data["listings"], data.book, fields), "names"
    )


def _sorted_postcodes(frequencies: DataFrame) -> DataFrame:
    codes = frequencies.filter(col("field") == "postcode").select(
        col("name").alias("postcode")
    )
    numbered = add_row_numbers(
        codes, [asc_nulls_last("postcode")], "sort_order", start=1
    )
    return numbered.rows.select("sort_order", "postcode")


def _fill_missing_fields(metrics: DataFrame, zeros: list[str]) -> DataFrame:
    fields = create_small_df(metrics.sparkSession, zip(LOCATION_FIELDS), "field string")
    return fields.join(metrics, "field", "left").fillna(0, subset=zeros)
