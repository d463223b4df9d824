"""Atomic, versioned publishing of a job's output tables.

Each run writes a new numbered version, then commits it with a completion marker::

    <output_dir>/00000001-<label>-<random>/<table>.parquet/part-*
    <output_dir>/00000001-<label>-<random>/_COMPLETE

Readers use the latest committed version. A rerun therefore supersedes earlier outputs, an
interrupted run leaves them readable, and data from earlier runs is never deleted. A version has
the same layout as a folder of input tables, so it can be used as input to another job.

A version labelled ``added`` is incremental and holds only new rows. The full table is the union
of all versions.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, zeroifnull
from pyspark.sql.types import StructType

from brickyield.session import run_concurrently, create_small_df, unsorted_writes
from brickyield.sources.csv_files import read_csv, write_csv
from brickyield.sources.folders import Folder, OwnedFolder
from brickyield.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"
ADDED = "added"
MAX_LOGGED_ROWS = 20
# A page is the smallest unit that a Parquet reader can skip.
SORTED_PAGE_ROWS = 1_000
_MATCH_FLAG_COLUMN = "wanted"
_VERSION_NAME = re.compile(r"(?P<number>\d{8})-(?P<label>\w+)-[0-9a-f]{8}")


@dataclass(frozen=True)
class Version:
    """The output tables of one run or one streaming micro-batch."""

    folder: Folder
    number: int
    label: str

    def path(self, name: str) -> str:
        """Return the path of an entry in this version."""
        return f"{self.folder.path}/{name}"

    def require(self, *names: str) -> None:
        """Raise ``FileNotFoundError`` listing any required entries that are missing."""
        if missing := sorted(set(names) - set(self.folder.names())):
            raise FileNotFoundError(f"{self.folder.path} lacks {', '.join(missing)}")

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a Parquet table from this version."""
        reader = (
            self.folder.spark.read
            if schema is None
            else self.folder.spark.read.schema(schema)
        )
        return reader.parquet(self.path(f"{name}.parquet"))

    def write(
        self, name: str, table: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table as Parquet and return a DataFrame backed by the written files."""
        table.write.parquet(
            self.path(f"{name}.parquet"), partitionBy=list(partition_by) or None
        )
        return self.read(name, table.schema).to(table.schema.toNullable())

    def write_sorted(
        self,
        name: str,
        table: DataFrame,
        sort_cols: Sequence[str],
        wanted: DataFrame | None = None,
    ) -> None:
        """Write a sorted table to enable data skipping for filters on the first sort column.

        ``wanted`` holds distinct ``sort_cols`` keys. Matching rows are flagged in the same shuffle
        that sorts the table, and written to a separate partition for ``read_wanted``.
        """
        path = self.path(f"{name}.parquet")
        partitioned_df = (
            table.repartitionByRange(*sort_cols)
            if wanted is None
            else _flag_matching_rows(table, wanted, sort_cols)
        )
        sorted_df = partitioned_df.sortWithinPartitions(*sort_cols)
        writer = sorted_df.write.option(
            "parquet.page.row.count.limit", SORTED_PAGE_ROWS
        )
        if wanted is None:
            writer.parquet(path)
        else:
            with unsorted_writes(self.folder.spark):
                writer.parquet(path, partitionBy=_MATCH_FLAG_COLUMN)
            # Spark writes no file for an empty partition, but readers need one for the schema.
            if not (
                partition := self.folder / f"{name}.parquet/{_MATCH_FLAG_COLUMN}=1"
            ).exists():
                table.limit(0).write.parquet(partition.path)

    def read_wanted(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the partition of rows that matched the ``wanted`` keys in ``write_sorted``."""
        path = self.path(f"{name}.parquet/{_MATCH_FLAG_COLUMN}=1")
        return self.folder.spark.read.schema(schema).parquet(path)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        writes = [partial(self.write, name, table) for name, table in tables.items()]
        return dict(
            zip(tables, run_concurrently(self.folder.spark, *writes), strict=True)
        )

    def report(self, name: str, metrics_df: DataFrame) -> DataFrame:
        """Write a small metrics table and log up to ``MAX_LOGGED_ROWS`` of its rows."""
        written_df = self.write(name, metrics_df)
        if log.isEnabledFor(logging.INFO):
            for row in sorted(written_df.take(MAX_LOGGED_ROWS), key=str):
                log.info("%s: %s", name, row.asDict())
        return written_df

    def write_csv(self, name: str, table: DataFrame, **options: str) -> None:
        """Write a table as CSV with headers."""
        write_csv(table, self.path(f"{name}.csv"), **options)

    def read_csv(self, name: str, schema: StructType) -> DataFrame:
        """Read a CSV table from this version."""
        return read_csv(self.folder.spark, self.path(f"{name}.csv"), schema)

    def write_json(self, name: str, settings: Any) -> None:
        """Write settings to a JSON file alongside the tables."""
        self.folder.write_text(f"{name}.json", json.dumps(settings, indent=2))

    def read_json(self, name: str) -> Any:
        """Read settings written by ``write_json``."""
        return json.loads(self.folder.read_text(f"{name}.json"))


class OutputFolder:
    """All versions of a job's outputs. Supports a single writer and any number of readers.

    Without a ``path``, outputs go to a scratch folder for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = (
            create_scratch_folder(spark, "outputs")
            if path is None
            else Folder(spark, path)
        )
        self._published: list[tuple[int, OwnedFolder]] = []

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in reversed(self.folder.names()):
            match = _VERSION_NAME.fullmatch(name)
            if match and (self.folder / f"{name}/{COMPLETE_MARKER}").exists():
                yield Version(self.folder / name, int(match["number"]), match["label"])

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if no run has finished."""
        return next(self.versions(), None)

    def next_number(self) -> int:
        """Return the next version number, starting at 0."""
        latest = self.latest()
        return 0 if latest is None else latest.number + 1

    def finished(self) -> Version:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"No run has finished in {self.folder.path}")
        return latest

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest version, or from all versions if that one is incremental."""
        latest = self.finished()
        df = latest.read(name)
        return self.read_appended(name, df.schema) if latest.label == ADDED else df

    def read_appended(self, name: str, schema: StructType | str) -> DataFrame:
        """Read an append-only table as the union of all committed versions."""
        paths = [version.path(f"{name}.parquet") for version in self.versions()]
        if not paths:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    @contextmanager
    def publish(
        self, label: str = "run", number: int | None = None
    ) -> Iterator[Version]:
        """Yield a new version to write to, committing it only if the block exits without error."""
        number = self.next_number() if number is None else number
        folder = self.folder.create(f"{number:08d}-{label}-{uuid.uuid4().hex[:8]}")
        try:
            yield Version(folder, number, label)
        except Exception:
            folder.remove()
            raise
        folder.write_text(COMPLETE_MARKER)
        self._published.append((number, folder))
        log.info("Published %s", folder.path)

    def retire_own_versions(self, before: int) -> None:
        """Delete versions numbered below ``before``, but only those published by this instance."""
        while self._published and self._published[0][0] < before:
            self._published.pop(0)[1].remove()


def _flag_matching_rows(
    table: DataFrame, keys_df: DataFrame, sort_cols: Sequence[str]
) -> DataFrame:
    """Range-partition by ``sort_cols`` and set ``wanted`` to 1 on rows matching a key, else 0."""
    combined_df = table.unionByName(
        keys_df.withColumn("_key", lit(1)), allowMissingColumns=True
    )
    match_flag = zeroifnull(F.max("_key").over(Window.partitionBy(*sort_cols)))
    flagged_df = combined_df.repartitionByRange(*sort_cols).withColumn(
        _MATCH_FLAG_COLUMN, match_flag
    )
    return flagged_df.filter(isnull("_key")).drop("_key")
