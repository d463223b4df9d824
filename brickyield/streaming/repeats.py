"""Deduplication for streams with at-least-once delivery."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from brickyield.operators.kernels import drop_local_repeats


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, regardless of how often or how late duplicates arrive.

    Streaming deduplication shuffles every copy of a row to one task, so each task deduplicates
    locally first to limit skew.
    """
    return stream.mapInArrow(
        partial(drop_local_repeats, key), stream.schema
    ).dropDuplicates([key])
