"""Parse stored geocoder responses into addresses and upsert them into the address table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    get,
    isnull,
    min_by,
    struct,
    when,
)

from brickyield.functions.geo import format_dms
from brickyield.functions.geocoder import last_sublocality, parse_response
from brickyield.operators.ordering import get_last_per_key
from brickyield.settings import COORDINATES

UNUSABLE = "unusable"
RESPONSE_ORDER = ("fetched_at", "response_id")
GEOCODE_COLUMNS = ("address", "neighborhood", "matched_latitude", "matched_longitude")


def is_usable_response() -> Column:
    """Check that a ``parse_responses`` row is complete JSON with at least one address component."""
    return col("basis") != UNUSABLE


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's geocode fields, ``components`` count and neighborhood ``basis``.

    The neighborhood is the name of the last sublocality component, falling back to the name of the
    first component. Unusable responses get the basis ``unusable`` and null fields.
    """
    parsed_df = responses.withColumn("_parsed", parse_response("response"))
    has_components = array_size("_parsed.address_components") > 0
    validated_df = parsed_df.withColumn("_reply", when(has_components, col("_parsed")))

    components = col("_reply.address_components")
    sublocality = col("_sublocality")
    basis = (
        when(isnull("_reply"), UNUSABLE)
        .when(sublocality.isNull(), "first_component")
        .otherwise("sublocality")
    )
    output_columns = {
        "basis": basis,
        "components": array_size(components),
        "address": col("_reply.formatted_address"),
        "neighborhood": coalesce(sublocality, get(components, 0))["long_name"],
        "matched_latitude": col("_reply.geometry.location.lat"),
        "matched_longitude": col("_reply.geometry.location.lng"),
    }
    return (
        validated_df.withColumn("_sublocality", last_sublocality(components))
        .withColumns(output_columns)
        .drop("_parsed", "_reply", "_sublocality")
    )


def latest_usable_response() -> Column:
    """Aggregate to the latest usable response, so a later failure does not overwrite it."""
    return F.max(when(is_usable_response(), struct(*RESPONSE_ORDER, *GEOCODE_COLUMNS)))


def join_latest_responses(
    points: DataFrame, responses: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each point to its latest usable parsed response."""
    latest_df = responses.groupBy("point_id").agg(
        latest_usable_response().alias("answer")
    )
    return points.join(latest_df.select("point_id", "answer.*"), "point_id", how)


def to_address_table(geocoded_df: DataFrame) -> DataFrame:
    """Convert points that have a response to the ``addresses`` table schema."""
    point_location = format_dms(col("matched_latitude"), col("matched_longitude"))
    return geocoded_df.dropna(subset="response_id").select(
        col("point_id").alias("place_id"),
        *COORDINATES,
        "address",
        col("neighborhood").alias("geocoded_neighborhood"),
        point_location.alias("point_location"),
    )


def get_latest_per_coordinate_pair(geocoded_df: DataFrame) -> DataFrame:
    """Return the latest response for each non-null coordinate pair."""
    valid_df = geocoded_df.dropna(subset=[*COORDINATES, "response_id"])
    return get_last_per_key(valid_df, COORDINATES, RESPONSE_ORDER)


def upsert_addresses(addresses: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``get_latest_per_coordinate_pair`` rows, returning one address per coordinate pair.

    Pairs without an update keep their oldest existing address.
    """
    address_struct = struct("address", "geocoded_neighborhood")
    existing_df = (
        addresses.dropna(subset=COORDINATES)
        .groupBy(*COORDINATES)
        .agg(
            F.min("place_id").alias("place_id"),
            min_by(address_struct, "place_id").alias("old"),
        )
    )
    incoming_df = updates.withColumnRenamed(
        "neighborhood", "geocoded_neighborhood"
    ).select(*COORDINATES, address_struct.alias("new"))
    outcome = (
        when(isnull("new"), "kept").when(isnull("old"), "inserted").otherwise("updated")
    )
    return (
        existing_df.join(incoming_df, list(COORDINATES), "full")
        .withColumn("entry", coalesce("new", "old"))
        .select(*COORDINATES, "place_id", "entry.*", outcome.alias("outcome"))
    )
