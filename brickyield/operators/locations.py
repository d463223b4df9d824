"""Join units to the address table and count them by location.

Units and addresses are joined on exact coordinates. A single default map pin can account for a
large share of all units, so skew is handled by pre-aggregating units per coordinate pair or by
salting the join. Each address is parsed once, before the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from brickyield.functions import addresses as parts
from brickyield.functions.geo import has_valid_coordinates
from brickyield.operators.cleaning import union_tables
from brickyield.operators.joins import join_lookup
from brickyield.settings import COORDINATES

LOCATION_FIELDS = ("postcode", "neighborhood", "street")
# Number of decimal places in advert coordinates.
COORDINATE_DECIMALS = 6


def with_address_parts(addresses: DataFrame, trim: bool = True) -> DataFrame:
    """Add ``street``, ``neighborhood`` and ``postcode`` to build the address lookup table."""
    return addresses.withColumns(
        {
            "street": parts.street("address", trim),
            "neighborhood": parts.neighborhood("address", trim),
            "postcode": parts.postcode("address", trim),
        }
    )


def join_addresses(
    units: DataFrame,
    addresses: DataFrame,
    fields: Sequence[str] = ("neighborhood",),
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Replace each unit's coordinates with ``place_id`` and ``fields`` of every matching address.

    Unmatched units are dropped. With ``null_safe``, null coordinates match each other.
    """
    lookup = addresses.select(*COORDINATES, "place_id", *fields)
    matched_df = join_lookup(
        units, lookup, COORDINATES, null_safe=null_safe, repeated_keys=True, hashed=True
    )
    other_columns = [
        name for name in units.columns if name not in ("unit_id", *COORDINATES)
    ]
    return matched_df.select("unit_id", "place_id", *fields, *other_columns)


def find_unmatched_units(units: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the units with no matching address, which ``join_addresses`` drops."""
    return join_lookup(
        units, addresses.select(*COORDINATES).distinct(), COORDINATES, "left_anti"
    )


def repair_coordinate_errors(
    unmatched_df: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return the units that match an address exactly after correcting a coordinate error.

    ``slip`` holds the error type: ``swapped``, or ``lost_decimal_point`` in one or both values.
    If several corrections match, the address with the lowest id is used.
    """

    def build_correction(
        error_type: str, latitude: Column, longitude: Column
    ) -> Column:
        fields = zip(
            (lit(error_type), latitude, longitude), ("slip", *COORDINATES), strict=True
        )
        return struct(*(column.alias(name) for column, name in fields))

    lat, lon = map(col, COORDINATES)
    scale = 10**COORDINATE_DECIMALS
    corrections = array(
        build_correction("swapped", lon, lat),
        build_correction("lost_decimal_point", lat / scale, lon),
        build_correction("lost_decimal_point", lat, lon / scale),
        build_correction("lost_decimal_point", lat / scale, lon / scale),
    )
    candidates = unmatched_df.dropna(subset=COORDINATES).select(
        "unit_id", inline(corrections)
    )
    repair = F.min(struct("place_id", "slip", *COORDINATES, "neighborhood")).alias(
        "repair"
    )
    matched_df = join_lookup(candidates, deduplicate_addresses(addresses), COORDINATES)
    return matched_df.groupBy("unit_id").agg(repair).select("unit_id", "repair.*")


def deduplicate_addresses(addresses: DataFrame) -> DataFrame:
    """Return the lowest ``place_id`` and its neighborhood for each coordinate pair."""
    return (
        addresses.dropna(subset=COORDINATES)
        .groupBy(*COORDINATES)
        .agg(
            F.min("place_id").alias("place_id"),
            min_by("neighborhood", "place_id").alias("neighborhood"),
        )
    )


def count_units_per_coordinate_pair(units: DataFrame, count_col: str) -> DataFrame:
    """Count the units at each non-null coordinate pair."""
    return (
        units.dropna(subset=COORDINATES)
        .groupBy(*COORDINATES)
        .agg(count("*").alias(count_col))
    )


def unpivot_location_fields(
    listings: DataFrame, addresses: DataFrame, fields: Sequence[str] = LOCATION_FIELDS
) -> DataFrame:
    """Return one ``(field, name, listings)`` row per field of each address that has listings."""
    listing_counts = count_units_per_coordinate_pair(listings, "listings")
    matched_df = join_lookup(
        addresses, listing_counts, COORDINATES, spread_by=["place_id"]
    )
    return matched_df.unpivot("listings", list(fields), "field", "name")


def count_location_names(
    listings: DataFrame, addresses: DataFrame, fields: Sequence[str] = LOCATION_FIELDS
) -> DataFrame:
    """Count matched listing rows per field and name. Missing names are counted under null."""
    unpivoted_df = unpivot_location_fields(listings, addresses, fields)
    return unpivoted_df.groupBy("field", "name").agg(
        F.sum("listings").alias("listings")
    )


def find_mismatched_neighborhoods(
    listings: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return listing rows where the parsed and geocoded neighborhoods differ or either is null."""
    columns = ("neighborhood", "geocoded_neighborhood")
    mismatched_df = addresses.filter(parts.names_differ(*columns))
    return join_addresses(
        listings.select("unit_id", *COORDINATES), mismatched_df, columns
    )


def find_duplicate_coordinates(listings: DataFrame, addresses: DataFrame) -> DataFrame:
    """Find coordinate pairs with multiple addresses and count the rows added by join fan-out."""
    duplicates = (
        addresses.dropna(subset=COORDINATES)
        .groupBy(*COORDINATES)
        .agg(
            count("*").alias("address_rows"),
            count_distinct("neighborhood").alias("neighborhoods"),
        )
        .filter(col("address_rows") > 1)
    )
    return (
        duplicates.join(
            count_units_per_coordinate_pair(listings, "listings"),
            list(COORDINATES),
            "left",
        )
        .fillna({"listings": 0})
        .withColumn("extra_rows", col("listings") * (col("address_rows") - 1))
    )


def find_unknown_coordinates(
    listings: DataFrame, targets: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return valid coordinate pairs that have no address, with their listing and target counts."""
    sources = {"listings": listings, "targets": targets}
    counts = (
        union_tables("source", sources)
        .filter(has_valid_coordinates())
        .groupBy(*COORDINATES)
        .agg(*(count_if(col("source") == name).alias(name) for name in sources))
    )
    return counts.join(
        addresses.select(*COORDINATES).distinct(), list(COORDINATES), "left_anti"
    )


def find_unscorable_targets(
    listings: DataFrame, targets: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return the targets that are not in a neighborhood with listings, each with a ``reason``."""
    listing_counts = count_location_names(listings, addresses, ["neighborhood"]).select(
        col("name").alias("neighborhood"), "listings"
    )
    coordinate_stats = (
        join_lookup(
            addresses, listing_counts, ["neighborhood"], "left", spread_by=["place_id"]
        )
        .groupBy(*COORDINATES)
        .agg(count("neighborhood").alias("named"), count("listings").alias("seen"))
    )
    reason = (
        when(col("named").isNull(), "no_address")
        .when(col("named") == 0, "no_neighborhood")
        .when(col("seen") == 0, "unseen_neighborhood")
    )
    joined = join_lookup(targets, coordinate_stats, COORDINATES, "left")
    return joined.select("unit_id", reason.alias("reason"), "value").dropna(
        subset="reason"
    )
