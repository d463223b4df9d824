"""SparkSession setup and session-level utilities."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Streaming state retains every id seen, so it is too large for the JVM heap.
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Use a shuffled hash join to avoid the sort when every build-side partition fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A job runs more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": 2_000,
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": False,
}


def build_session(
    app_name: str = "brickyield",
    local_cores: int | None = None,
    settings: Mapping[str, Any] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Without ``local_cores``, spark-submit sets the master."""
    builder = SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.ui.enabled", False)
            .config("spark.ui.showConsoleProgress", False)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and it needs no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers so that partitioned writes skip the sort.

    Each task keeps one file open per output partition, so use this only with few partitions.
    """
    previous_max_writers = spark.conf.get(MAX_WRITERS_SETTING)
    spark.conf.set(MAX_WRITERS_SETTING, 2**31 - 1)
    try:
        yield
    finally:
        spark.conf.set(MAX_WRITERS_SETTING, previous_max_writers)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps in a thread pool, so that short stages do not leave executors idle."""
    with_local_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, with_local_properties(step))
            for step in steps
        ]
        return [future.result() for future in futures]
