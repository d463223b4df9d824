"""Jobs that ingest source files and prepare raw tables for analysis."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from brickyield.operators import ingest
from brickyield.operators.cleaning import (
    apply_caps,
    profile_numeric_columns,
    explode_sale_subsets,
    union_tables,
)
from brickyield.operators.joins import join_lookup
from brickyield.operators.locations import find_unscorable_targets
from brickyield.plans.market_data import MarketData
from brickyield.settings import COORDINATES, PRICE_CAPS, TIME_CAPS, Caps
from brickyield.sources.csv_files import read_text_lines
from brickyield.sources.outputs import ADDED, OutputFolder
from brickyield.sources.schemas import ADVERT_SCHEMA
from brickyield.sources.scratch import materialize
from brickyield.sources.tables import Inputs, read_table


def ingest_listing_files(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Ingest listing and target CSV files into typed tables and quarantine invalid lines.

    Each run appends only new files to ``listings``, ``targets`` and ``quarantine``.
    Returns every line ingested so far, with its status and typed fields.
    """

    def select_valid_units(parsed: DataFrame) -> dict[str, DataFrame]:
        return {
            name: ingest.select_valid_rows(parsed.filter(col("source") == name), name)
            for name in ("listings", "targets")
        }

    lines = read_table(spark, inputs, "listing_lines")
    return _load_new_files(
        lines, output_dir, ingest.parse_listing_lines, select_valid_units
    )


def ingest_address_files(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Ingest address CSV files into a typed table and quarantine invalid lines.

    Each run appends only new files to ``addresses`` and ``quarantine``. Returns
    every line ingested so far, with its status and typed fields.
    """

    def select_valid_addresses(parsed: DataFrame) -> dict[str, DataFrame]:
        return {"addresses": ingest.select_valid_rows(parsed, "addresses")}

    lines = read_table(spark, inputs, "address_lines")
    return _load_new_files(
        lines, output_dir, ingest.parse_address_lines, select_valid_addresses
    )


def _load_new_files(
    lines: DataFrame,
    output_dir: str | None,
    parse: Callable[[DataFrame], DataFrame],
    build_valid_tables: Callable[[DataFrame], dict[str, DataFrame]],
) -> DataFrame:
    """Load new files, publishing their names together with their rows so reruns are idempotent."""
    output = OutputFolder(lines.sparkSession, output_dir)
    loaded_files = output.read_appended("files", "file_name string")
    new_lines = join_lookup(
        lines, loaded_files, ["file_name"], "left_anti", spread_by=["line_id"]
    )
    with output.publish(ADDED) as version:
        parsed = version.write("lines", parse(new_lines))
        version.write_all(
            {
                **build_valid_tables(parsed),
                "quarantine": ingest.quarantine(parsed),
                "files": new_lines.select("file_name").distinct(),
            }
        )
    return output.read_appended("lines", parsed.schema).drop(*ingest.LINE_COLUMNS)


def import_csv_files(
    spark: SparkSession,
    inputs: str,
    output_dir: str | None = None,
    *,
    listings: str = "listings*.csv",
    targets: str = "targets*.csv",
    addresses: str = "addresses*.csv",
) -> DataFrame:
    """Import a directory of CSV files into the three core tables, assigning each row an id.

    The keyword parameters are file name glob patterns. The published version can be used as
    ``inputs`` for other jobs. Returns its ``quarantine`` table of lines that failed to parse.
    """
    sources = {
        "listings": (listings, ingest.parse_listing_lines),
        "targets": (targets, ingest.parse_listing_lines),
        "addresses": (addresses, partial(ingest.parse_address_lines, by_header=True)),
    }
    quarantined = {}
    with OutputFolder(spark, output_dir).publish() as version:
        for name, (pattern, parse) in sources.items():
            lines = ingest.add_line_numbers(
                read_text_lines(spark, f"{inputs}/{pattern}")
            )
            parsed = materialize(parse(lines), "lines")
            version.write(name, ingest.select_valid_rows(parsed, name))
            quarantined[name] = ingest.quarantine(parsed)
        return version.write("quarantine", union_tables("table", quarantined))


def prepare_inputs(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Add neighborhoods to listings and targets by joining addresses on exact coordinates.

    Produces one row per matching address and drops unmatched units. Publishes ``listings`` and
    ``targets``, and returns their union.
    """
    data = MarketData(spark, inputs)
    with OutputFolder(spark, output_dir).publish() as version:
        located = {"listings": data.located_listings, "targets": data.located_targets}
        return union_tables("source", version.write_all(located))


def filter_listings(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Split listings into the sold, unsold and sold-by-quality subsets used by models and reports.

    Publishes ``subsets`` partitioned by ``subset``, so each can be read independently.
    """
    subsets = explode_sale_subsets(read_table(spark, inputs, "listings")).drop(
        *COORDINATES, "sold"
    )
    with OutputFolder(spark, output_dir).publish() as version:
        return version.write("subsets", subsets, partition_by=["subset"])


def cap_columns(
    spark: SparkSession,
    inputs: Inputs,
    *,
    price_caps: Caps = PRICE_CAPS,
    time_caps: Caps = TIME_CAPS,
) -> DataFrame:
    """Return each listing's rooms, garages, area and price with each model's caps applied."""
    listings = read_table(spark, inputs, "listings").select(
        "unit_id", "rooms", "garages", "useful_area", "value"
    )
    capped = {
        "price": apply_caps(listings, price_caps),
        "time": apply_caps(listings, time_caps),
    }
    return union_tables("cap_set", capped).select(
        "unit_id", "cap_set", *listings.columns[1:]
    )


def input_quality_report(
    spark: SparkSession,
    inputs: Inputs,
    *,
    price_caps: Caps = PRICE_CAPS,
    time_caps: Caps = TIME_CAPS,
) -> DataFrame:
    """Profile each numeric input column: missing count, count above the caps, min and max."""
    cap_sets = {"price": price_caps, "time": time_caps}
    reports = {
        name: profile_numeric_columns(
            read_table(spark, inputs, name).drop("unit_id"), cap_sets
        )
        for name in ("listings", "targets")
    }
    return union_tables("source", reports)


def repeated_adverts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find duplicate listings reposted under a new id, which bias means and model fits.

    Returns one row per group of listings identical except for id, with its lowest id and row count.
    """
    return (
        read_table(spark, inputs, "listings")
        .groupBy(ADVERT_SCHEMA.names)
        .agg(F.min("unit_id").alias("first_unit_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .select("first_unit_id", "copies", *ADVERT_SCHEMA.names)
    )


def unscored_targets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the targets that ``purchase_plan`` cannot score, with a reason for each.

    The reasons are ``no_address`` (no matching address), ``no_neighborhood`` (its addresses have
    no neighborhood) and ``unseen_neighborhood`` (its neighborhood is absent from the listings).
    """
    data = MarketData(spark, inputs)
    return find_unscorable_targets(data["listings"], data["targets"], data.book)
