"""Exactly-once sinks that write each micro-batch as an output version numbered by its batch id."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from brickyield.operators.ordering import get_last_per_key
from brickyield.session import SESSION_SETTINGS, STATE_STORE_SETTING, create_small_df
from brickyield.sources.outputs import ADDED, OutputFolder, Version
from brickyield.sources.scratch import materialize, scratch_scope

WHOLE, CHANGES = "whole", "changes"
_STREAM_START_LOCK = threading.Lock()


def process_available_batches(
    stream: DataFrame,
    output: OutputFolder,
    batch_handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Pass each available batch to ``batch_handler``, which must publish it under its batch id.

    Spark replays the last batch after a restart. If that batch is already published, it is only
    evaluated, which brings the streaming state up to date.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            materialized = materialize(batch, "batch")
            if batch_id >= output.next_number():
                batch_handler(materialized, batch_id)

    checkpoint = output.folder / "_checkpoint"
    if output.latest() is not None and not checkpoint.exists():
        raise FileNotFoundError(
            f"{checkpoint.path} is missing, so new batches would be taken for published ones"
        )
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(run_batch)
        .trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(output.spark):
        query = writer.start(checkpointLocation=checkpoint.path)
    query.awaitTermination()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the state store to RocksDB, unless the session already configures one."""
    with _STREAM_START_LOCK:
        is_unset = spark.conf.get(STATE_STORE_SETTING, None) is None
        if is_unset:
            spark.conf.set(STATE_STORE_SETTING, SESSION_SETTINGS[STATE_STORE_SETTING])
        try:
            yield
        finally:
            if is_unset:
                spark.conf.unset(STATE_STORE_SETTING)


def append_idempotently(
    output: OutputFolder, name: str, df: DataFrame, batch_id: int
) -> None:
    """Append a batch unless already published. ``OutputFolder.read`` returns the full table."""
    if batch_id >= output.next_number():
        with output.publish(ADDED, batch_id) as version:
            version.write(name, df)


@dataclass(frozen=True)
class LiveTable:
    """A keyed merge-on-read table for streaming upserts without a full rewrite per batch.

    Each batch publishes only its changed rows, and readers take the latest row per key. A full
    snapshot is published every ``rewrite_every`` batches to limit read amplification.
    """

    output: OutputFolder
    name: str
    key: Sequence[str]
    schema: str
    rewrite_every: int = 16

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys present in ``keys``."""
        version_dfs = [
            version.read(self.name, self.schema).withColumn(
                "_version", lit(version.number)
            )
            for version in self._versions_in_use()
        ]
        if not version_dfs:
            return create_small_df(self.output.spark, [], self.schema)
        df = reduce(DataFrame.unionByName, version_dfs)
        if keys is not None:
            df = df.join(keys.select(*self.key), list(self.key), "left_semi")
        current = (
            df
            if len(version_dfs) == 1
            else get_last_per_key(df, self.key, ["_version"])
        )
        return current.drop("_version")

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changes, which must contain one row per key."""
        active_versions = self._versions_in_use()
        if 0 < len(active_versions) < self.rewrite_every:
            with self.output.publish(CHANGES, batch_id) as version:
                version.write(self.name, changes)
            return
        unchanged = self.read().join(changes, list(self.key), "left_anti")
        with self.output.publish(WHOLE, batch_id) as version:
            version.write(self.name, unchanged.unionByName(changes))
        if active_versions:
            # Retain the versions just superseded, as concurrent readers may still need them.
            self.output.retire_own_versions(before=active_versions[-1].number)

    def _versions_in_use(self) -> list[Version]:
        active_versions = []
        for version in self.output.versions():
            active_versions.append(version)
            if version.label == WHOLE:
                break
        return active_versions
