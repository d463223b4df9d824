"""Streaming ingestion of geocoder responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from brickyield.operators.geocoding import (
    parse_responses,
    is_usable_response,
    latest_usable_response,
)
from brickyield.sources.outputs import OutputFolder
from brickyield.sources.tables import Inputs, read_table, stream_table
from brickyield.streaming.repeats import deduplicate_stream
from brickyield.streaming.sinks import LiveTable, process_available_batches

POINTS_SCHEMA = """
    point_id bigint, latitude double, longitude double, attempts bigint, failures bigint,
    response_id bigint, address string, neighborhood string
"""


def stream_geocode_points(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Maintain each point's address as responses, failures and retries arrive.

    Each point uses its latest usable response, so a later failure never overwrites a result.
    Responses for unknown points are ignored.
    """
    table = LiveTable(
        OutputFolder(spark, output_dir), "addresses", ["point_id"], POINTS_SCHEMA
    )
    points = read_table(spark, inputs, "gps_points")
    # Parse first to avoid shuffling the large raw payloads.
    responses = parse_responses(stream_table(spark, inputs, "geocode_responses")).drop(
        "response"
    )
    results = (
        deduplicate_stream(responses, "response_id")
        .groupBy("point_id")
        .agg(
            count("*").alias("attempts"),
            count_if(~is_usable_response()).alias("failures"),
            latest_usable_response().alias("answer"),
        )
        .select(
            *("point_id", "attempts", "failures"),
            *("answer.response_id", "answer.address", "answer.neighborhood"),
        )
    )

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        table.upsert(points.join(changes, "point_id"), batch_id)

    process_available_batches(results, table.output, upsert_batch, "update")
    return table.read()
