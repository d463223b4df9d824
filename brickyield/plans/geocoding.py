"""Reverse geocoding jobs that use stored geocoder responses or known addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import StructType

from brickyield.operators import geocoding, ingest
from brickyield.operators.joins import join_lookup
from brickyield.operators.locations import (
    repair_coordinate_errors,
    find_unknown_coordinates,
    find_unmatched_units,
)
from brickyield.operators.nearest import nearest
from brickyield.plans.market_data import MarketData
from brickyield.settings import COORDINATES
from brickyield.sources.csv_files import read_csv_by_name
from brickyield.sources.outputs import OutputFolder
from brickyield.sources.schemas import SCHEMAS
from brickyield.sources.scratch import materialize
from brickyield.sources.tables import Inputs, read_table


def geocode_neighborhood(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract the neighborhood from each distinct stored response, with the rule that matched."""
    responses = geocoding.parse_responses(
        read_table(spark, inputs, "geocode_responses")
    )
    extracted = responses.select(
        "response_id", "point_id", "basis", "neighborhood", "components"
    )
    return extracted.distinct()


def geocode_points(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Add the address and neighborhood from each point's latest usable response, if any.

    Also publishes the geocoded points as ``addresses``, and the ``unusable_replies``.
    """
    data = MarketData(spark, inputs)
    responses = geocoding.parse_responses(data["geocode_responses"])
    raw_if_unusable = when(~geocoding.is_usable_response(), col("response"))
    responses = materialize(
        responses.withColumn("response", raw_if_unusable), "replies"
    )
    geocoded = geocoding.join_latest_responses(data["gps_points"], responses).drop(
        "fetched_at"
    )
    unusable = responses.filter(~geocoding.is_usable_response()).select(
        data["geocode_responses"].columns
    )
    with OutputFolder(spark, output_dir).publish() as version:
        points = version.write("points", geocoded)
        version.write_all(
            {
                "addresses": geocoding.to_address_table(points),
                "unusable_replies": unusable.distinct(),
            }
        )
        return points


def upsert_address_book(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly geocoded points into the address book, keeping one row per coordinate pair.

    Publishes the ``address_book`` and the cumulative geocoding results as ``answers``. The next
    run resumes from those, so duplicate or stale responses have no effect.
    """
    data = MarketData(spark, inputs)
    output = OutputFolder(spark, output_dir)
    responses = geocoding.parse_responses(data["geocode_responses"])
    geocoded = geocoding.join_latest_responses(data["gps_points"], responses, "inner")
    if (previous_version := output.latest()) is not None:
        geocoded = geocoded.unionByName(previous_version.read("answers"))
    with output.publish() as version:
        latest = version.write(
            "answers", geocoding.get_latest_per_coordinate_pair(geocoded)
        )
        return version.write(
            "address_book", geocoding.upsert_addresses(data["addresses"], latest)
        )


def pending_geocode_points(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """List the valid coordinates that still lack an address, with the units affected by each.

    Also publishes just the pairs as the ``geocoder_input`` CSV, to avoid duplicate paid requests.
    """
    data = MarketData(spark, inputs)
    unknown_coordinates = find_unknown_coordinates(
        data["listings"], data["targets"], data.book
    )
    with OutputFolder(spark, output_dir).publish() as version:
        pending = version.write("pending", unknown_coordinates)
        version.write_csv("geocoder_input", pending.select(*COORDINATES))
        return pending


def resolve_point_files(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    points_dir: str,
    radius_m: float = 200.0,
) -> DataFrame:
    """Reverse geocode CSV files of coordinates, such as those from ``pending_geocode_points``.

    Each distinct pair's ``basis`` is, in priority order: ``reply`` (latest stored response with an
    address at that exact pair), ``nearest`` (nearest known address in range) or ``unresolved``.
    Publishes ``addresses`` as CSV in the source file layout, and the ``unresolved`` points as CSV.
    """
    data = MarketData(spark, inputs)
    fields = [SCHEMAS["gps_points"][name] for name in COORDINATES]
    points = read_csv_by_name(spark, points_dir, StructType(fields)).distinct()
    responses = geocoding.parse_responses(data["geocode_responses"])
    geocoded = geocoding.join_latest_responses(data["gps_points"], responses, "inner")
    latest = geocoding.get_latest_per_coordinate_pair(
        geocoded.dropna(subset="address")
    ).selectExpr(
        *COORDINATES,
        "'reply' AS basis",
        "address",
        "neighborhood AS geocoded_neighborhood",
    )
    points = materialize(points.join(latest, list(COORDINATES), "left"), "points")

    pending = points.filter(isnull("basis")).select(*COORDINATES)
    addresses = data["addresses"].dropna(subset="address").drop("point_location")
    matches = nearest(pending, addresses, "place_id", radius_m).withColumn(
        "basis", lit("nearest")
    )
    fallback = pending.join(matches.drop("place_id"), list(COORDINATES), "left")
    resolved = points.dropna(subset="basis").unionByName(
        fallback, allowMissingColumns=True
    )
    with OutputFolder(spark, output_dir).publish() as version:
        points = version.write("points", resolved.fillna({"basis": "unresolved"}))
        address_export = ingest.to_address_file_layout(points.dropna(subset="address"))
        version.write_csv("addresses", address_export, emptyValue="")
        version.write_csv(
            "unresolved", points.filter(isnull("address")).select(*COORDINATES)
        )
        return points


def reverse_geocode(
    spark: SparkSession, inputs: Inputs, *, radius_m: float = 200.0
) -> DataFrame:
    """Match each point to the nearest known address in the radius, without an external service."""
    data = MarketData(spark, inputs)
    points = data["gps_points"]
    matches = nearest(
        points, data["addresses"].dropna(subset="address"), "place_id", radius_m
    )
    geocoded = join_lookup(points, matches, COORDINATES, "left", spread_by=["point_id"])
    return geocoded.select("point_id", *matches.columns)


def recover_unmatched_listings(
    spark: SparkSession, inputs: Inputs, *, radius_m: float = 100.0
) -> DataFrame:
    """Match listings missed by the exact join to the nearest address that has a neighborhood."""
    data = MarketData(spark, inputs)
    unmatched = _unmatched_listings(data)
    addresses = data.book.select("place_id", "neighborhood", *COORDINATES).dropna(
        subset="neighborhood"
    )
    recovered = join_lookup(
        unmatched,
        nearest(unmatched, addresses, "place_id", radius_m),
        COORDINATES,
        "left",
    )
    return recovered.select("unit_id", "place_id", "neighborhood", "distance_m")


def repair_coordinates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find addresses for listings whose coordinates are swapped or missing a decimal point.

    These listings appear far from any building, so a nearest-neighbor search cannot recover them.
    """
    data = MarketData(spark, inputs)
    return repair_coordinate_errors(_unmatched_listings(data), data.book)


def _unmatched_listings(data: MarketData) -> DataFrame:
    unmatched = find_unmatched_units(
        data["listings"].select("unit_id", *COORDINATES), data.book
    )
    return materialize(unmatched, "unmatched")
