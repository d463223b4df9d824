"""Change the number or sizes of a corpus's shards while minimizing data movement.

A min-cost flow determines how many bytes each source shard sends to each target shard. Source
shards are hash-partitioned into blocks, which are assigned to those transfers. Only shards that
lose or gain rows are rewritten; the others keep their files. A row's size is the UTF-8 byte length
of its text plus 1.

A *file transfer* is the set of rows that one file sends to one target shard. Large ones are written
directly by the tasks that read them. Only small ones are shuffled, so that they share output files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    lit,
    lpad,
    max_by,
    octet_length,
    pmod,
    replace,
    sort_array,
    struct,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import StructType

from brickyield.llm.documents import text_digest
from brickyield.llm.flows import plan_min_cost_transfers
from brickyield.operators.columns import unique_column_name, with_fields
from brickyield.operators.joins import join_lookup
from brickyield.session import create_small_df, unsorted_writes
from brickyield.sources.outputs import OutputFolder, Version
from brickyield.sources.scratch import materialize

BLOCKS_PER_SHARD = 4_096
# Consecutive rows of a file per run. A run's target shards are packed into one array.
RUN_ROWS = 1_024
# Split a block if it would overflow every transfer by more than this fraction of a shard.
OVERFLOW_TOLERANCE = 0.01
# Minimum bytes and fraction of the source file for a file transfer to justify its own output files.
DIRECT_BYTES, DIRECT_SHARE = 4 * 1024**2, 1 / 32
# Maximum rows per batch of files. Each batch's runs are broadcast, at 8 bytes per row.
BATCH_ROWS = 4 * 1024**2
_FILES_SCHEMA = "file string, shard int, rows long"
_IS_DIRECT = "section % 2 = 1"


def row_size() -> Column:
    """Return a row's contribution to the size of its shard, in bytes."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


@dataclass(frozen=True)
class Shards:
    """A sharded Parquet table, with a manifest of each ``file``, its ``shard`` and its ``rows``."""

    files: DataFrame
    schema: StructType

    @classmethod
    def of_files(cls, spark: SparkSession, path: str) -> Shards:
        """Create one shard per non-empty Parquet file, numbered in file name order."""
        table = spark.read.parquet(path)
        manifest = [
            (file, shard, num_rows)
            for shard, (file, num_rows) in enumerate(_count_rows_per_file(table))
        ]
        return cls(create_small_df(spark, manifest, _FILES_SCHEMA), table.schema)

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> Shards:
        """Load the latest shards that ``reshard`` published to ``output_dir``."""
        output = OutputFolder(spark, output_dir)
        return cls(
            output.read("files"),
            StructType.fromJson(output.latest().read_json("schema")),
        )

    def read(self) -> DataFrame:
        """Read all rows with their ``shard`` and ``slot`` (zero-based position in the shard)."""
        row_offset = F.sum("rows").over(
            Window.partitionBy("shard").orderBy("file")
        ) - col("rows")
        files = self.files.withColumn("first", row_offset)
        rows = join_lookup(
            self._rows(), files, ["file"], spread_by=["row"], weight="rows"
        )
        location = struct("shard", (col("first") + col("row")).alias("slot"))
        unpacked, location_col = _unpack(rows, location)
        return with_fields(unpacked, col(location_col)).drop(location_col)

    def reshard(
        self,
        capacities: int | Sequence[int],
        output_dir: str | None = None,
        *,
        unite_copies: bool = False,
        zones: Mapping[int, str] | None = None,
    ) -> Shards:
        """Publish new shards, given their capacities in bytes or a count of equal-sized shards.

        Sizes are accurate to about one block. With ``unite_copies``, duplicate texts are first
        co-located in the source shard that holds most of them, and are split only if they would
        overflow a shard. Null texts are treated as empty, and duplicate rows are kept. Existing
        files are never modified or deleted. Also publishes ``transfers``, the bytes sent from each
        source shard to each target shard.
        """
        group_key = col("digest") if unite_copies else xxhash64("old", "row")
        rows = self._rows().select("file", "row", "document.text")
        rows = rows.select(
            "file", "row", text_digest().alias("digest"), row_size().alias("bytes")
        )
        rows = join_lookup(rows, self.files, ["file"], spread_by=["row"], weight="rows")
        rows = rows.withColumnRenamed("shard", "old").select(
            "file", "row", "old", group_key.alias("group"), "bytes"
        )
        assignments = materialize(
            _assign_shards(materialize(rows, "sizes"), capacities, zones), "placed"
        )

        with OutputFolder(self.files.sparkSession, output_dir).publish() as version:
            transfers = assignments.groupBy("old", "shard").agg(
                F.sum("bytes").alias("bytes")
            )
            moves = version.write("transfers", transfers).filter("old != shard")
            affected_shards = moves.select(
                explode(array("old", "shard")).alias("shard")
            )
            stale_shards = Shards(
                self.files.join(affected_shards, "shard", "left_semi"), self.schema
            )
            unchanged_files = self.files.join(affected_shards, "shard", "left_anti")
            files = version.write(
                "files",
                stale_shards._rewrite(assignments, version).unionByName(
                    unchanged_files
                ),
            )
            version.write_json("schema", self.schema.jsonValue())
        return Shards(files, self.schema)

    def _rows(self) -> DataFrame:
        """Read each record as a ``document`` struct with its source ``file`` and ``row`` index."""
        paths = [row[0] for row in self.files.select(_uri_to_path("file")).collect()]
        table = self.files.sparkSession.read.schema(self.schema).parquet(*paths)
        metadata = table.metadataColumn("_metadata")
        return table.select(
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("row"),
            struct("*").alias("document"),
        )

    def _rewrite(self, assignments: DataFrame, version: Version) -> DataFrame:
        """Write these shards' rows to their target shards and return a manifest of new files."""
        spark = assignments.sparkSession
        path = version.path("shards.parquet")
        file_transfers = materialize(_plan_transfer_sections(assignments), "parcels")
        files, num_batches = _assign_file_batches(self.files, file_transfers)
        runs = _build_run_routes(assignments, file_transfers).join(
            files.select("file", "batch"), "file"
        )
        runs, join_keys = materialize(runs, "runs", partition_by=["batch"]), [
            "file",
            "run",
        ]

        def read_batch(batch_id: int) -> tuple[DataFrame, DataFrame]:
            in_batch = col("batch") == batch_id
            rows = Shards(files.filter(in_batch), self.schema)._rows()
            split_start = rows.metadataColumn("_metadata")["file_block_start"]
            return rows.select(
                "*", _run_index(), split_start.alias("split")
            ), runs.filter(in_batch)

        rows_to_shuffle = _route_rows(
            join_lookup(*read_batch(-1), join_keys, spread_by=["row"], weight="rows")
        )
        for rows, batch_runs in map(read_batch, range(num_batches)):
            rows = _route_rows(rows.join(broadcast(batch_runs), join_keys))
            _write_without_shuffle(rows.filter(_IS_DIRECT), path)
            rows_to_shuffle = rows_to_shuffle.unionByName(
                materialize(rows.filter(~expr(_IS_DIRECT)), "loose")
            )
        _write_shuffled(rows_to_shuffle, path)
        row_counts = _count_rows_per_file(spark.read.schema(self.schema).parquet(path))
        manifest = [
            (file, int(file.split("/")[-3].split("=")[1]), num_rows)
            for file, num_rows in row_counts
        ]
        return create_small_df(spark, manifest, _FILES_SCHEMA)


def _count_rows_per_file(table: DataFrame) -> list[tuple[str, int]]:
    return sorted(
        table.groupBy(table.metadataColumn("_metadata")["file_path"]).count().collect()
    )


def _uri_to_path(uri: str) -> Column:
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def _unpack(rows: DataFrame, extra: Column) -> tuple[DataFrame, str]:
    """Flatten ``document`` and add ``extra`` under a unique column name, which is also returned."""
    name = unique_column_name("_place", rows.select("document.*"))
    return rows.select("document.*", extra.alias(name)), name


def _plan_transfer_sections(assignments: DataFrame) -> DataFrame:
    """Assign each file transfer a ``section`` of its target shard.

    A shard's rows are ordered by source shard, file and row. Each direct transfer gets its own
    odd-numbered section. The transfers between two direct ones share an even-numbered section.
    """
    aggs = F.sum("bytes").alias("bytes"), count("*").alias("rows")
    file_transfers = assignments.groupBy("file", "old", "shard").agg(*aggs)
    file_window = Window.partitionBy("file")
    min_bytes = greatest(
        F.sum("bytes").over(file_window) * DIRECT_SHARE, lit(DIRECT_BYTES)
    )
    is_direct = (col("bytes") >= min_bytes) & (
        F.sum("rows").over(file_window) <= BATCH_ROWS
    )
    running_count = F.sum("direct").over(
        Window.partitionBy("shard").orderBy("old", "file")
    )
    return file_transfers.withColumn("direct", is_direct.cast("int")).select(
        "file",
        "shard",
        "rows",
        (2 * running_count - col("direct")).cast("int").alias("section"),
    )


def _assign_file_batches(
    files: DataFrame, file_transfers: DataFrame
) -> tuple[DataFrame, int]:
    """Return the files with their ``batch`` (-1 if no direct transfer) and the batch count."""
    direct_files = {
        file for (file,) in file_transfers.filter(_IS_DIRECT).select("file").collect()
    }
    batched_files = []
    num_batches = 0
    remaining_capacity = 0
    for file, shard, num_rows in sorted(
        files.select("file", "shard", "rows").collect()
    ):
        if file in direct_files:
            if num_rows > remaining_capacity:
                num_batches = num_batches + 1
                remaining_capacity = BATCH_ROWS
            remaining_capacity -= num_rows
        batched_files.append(
            (file, shard, num_rows, num_batches - 1 if file in direct_files else -1)
        )
    return (
        create_small_df(
            files.sparkSession, batched_files, f"{_FILES_SCHEMA}, batch int"
        ),
        num_batches,
    )


def _run_index() -> Column:
    return expr(f"row div {RUN_ROWS}").alias("run")


def _build_run_routes(assignments: DataFrame, file_transfers: DataFrame) -> DataFrame:
    """Collect each run's target ``shards`` and ``sections`` into arrays, in row order."""
    rows = join_lookup(
        assignments, file_transfers, ["file", "shard"], spread_by=["row"], weight="rows"
    )
    sorted_routes = sort_array(collect_list(struct("row", "shard", "section")))
    return rows.groupBy("file", "old", _run_index()).agg(
        sorted_routes["shard"].alias("shards"),
        sorted_routes["section"].alias("sections"),
        count("*").alias("rows"),
    )


def _route_rows(rows_with_runs: DataFrame) -> DataFrame:
    """Look up each row's target ``shard`` and ``section`` in the arrays of its joined run."""
    offset = (col("row") % RUN_ROWS).cast("int")
    route_cols = col("shards")[offset].alias("shard"), col("sections")[offset].alias(
        "section"
    )
    return rows_with_runs.select("document", "old", "file", "split", "row", *route_cols)


def _write_without_shuffle(rows: DataFrame, path: str) -> None:
    """Write one partition directory per file transfer and input split, with no shuffle or sort."""
    unpacked, location_col = _unpack(rows, struct("shard", "section", "split"))
    partition_cols = _partition_columns(
        unpacked, col(location_col), ["section", "split"]
    )
    writer = (
        unpacked.withColumns(partition_cols).drop(location_col).write.mode("append")
    )
    with unsorted_writes(rows.sparkSession):
        writer.parquet(path, partitionBy=list(partition_cols), compression="zstd")


def _write_shuffled(rows: DataFrame, path: str) -> None:
    """Write one partition directory per section, range-partitioning to balance task sizes."""
    unpacked, sort_key = _unpack(rows, struct("shard", "section", "old", "file", "row"))
    partition_cols = _partition_columns(unpacked, col(sort_key), ["section"])
    (
        unpacked.repartitionByRange(sort_key)
        .withColumns(partition_cols)
        .sortWithinPartitions(*partition_cols, sort_key)
        .drop(sort_key)
        .write.parquet(
            path, mode="append", partitionBy=list(partition_cols), compression="zstd"
        )
    )


def _partition_columns(
    df: DataFrame, location: Column, fields: Sequence[str]
) -> dict[str, Column]:
    """Build the partition columns. Numbers are zero-padded because slots follow file path order."""
    piece = concat_ws(
        "-", *(lpad(location[name].cast("string"), 16, "0") for name in fields)
    )
    return {
        unique_column_name("shard", df): location["shard"],
        unique_column_name("piece", df): piece,
    }


def _assign_shards(
    rows: DataFrame, capacities: int | Sequence[int], zones: Mapping[int, str] | None
) -> DataFrame:
    """Assign a target ``shard`` to each row, given its ``old`` shard, ``group`` and ``bytes``."""
    aggs = F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")
    group_shard_sizes = (
        rows.withColumn("rows", lit(1)).groupBy("group", "old").agg(*aggs)
    )
    home_shard = max_by("old", struct("bytes", xxhash64("group", "old"))).alias("home")
    groups = group_shard_sizes.groupBy("group").agg(home_shard, *aggs)
    groups = groups.withColumn("block", pmod(xxhash64("group"), BLOCKS_PER_SHARD))
    groups = materialize(groups, "groups")

    shard_sizes = dict(groups.groupBy("home").agg(F.sum("bytes")).collect())
    if isinstance(capacities, int):
        capacities = [-(-sum(shard_sizes.values()) // capacities)] * capacities
    quotas: dict[int, dict[int, int]] = {}
    for (source, target), num_bytes in sorted(
        plan_min_cost_transfers(shard_sizes, capacities, zones).items()
    ):
        quotas.setdefault(source, {})[target] = num_bytes
    tolerance = OVERFLOW_TOLERANCE * sum(shard_sizes.values()) / len(capacities)

    def assign_blocks(blocks: pa.Table) -> pa.Table:
        return _assign_blocks_to_transfers(
            blocks, quotas[blocks["home"][0].as_py()], tolerance
        )

    blocks = groups.groupBy("home", "block").agg(*aggs).groupBy("home")
    schema = (
        "home int, block long, rows long, shares array<struct<shard int, below double>>"
    )
    blocks = materialize(blocks.applyInArrow(assign_blocks, schema), "blocks")
    for lookup, join_keys in (
        (groups.drop("bytes"), ["group"]),
        (blocks, ["home", "block"]),
    ):
        rows = join_lookup(
            rows.drop("rows"),
            lookup,
            join_keys,
            spread_by=["old", "row"],
            weight="rows",
        )
    row_hash = pmod(xxhash64("row", "old"), 2**32) / 2**32
    shard = F.filter("shares", lambda share: row_hash < share["below"])[0]["shard"]
    return rows.select("file", "row", "old", "bytes", shard.alias("shard"))


def _assign_blocks_to_transfers(
    blocks: pa.Table, quotas: Mapping[int, int], tolerance: float
) -> pa.Table:
    """Assign a source shard's blocks, largest first, to the transfer with the most unused quota.

    A block's ``shares`` list its target shards with cumulative thresholds. Each row goes to the
    first shard whose ``below`` threshold exceeds the row's hash, scaled to [0, 1).
    """
    blocks = blocks.sort_by([("bytes", "descending"), ("block", "ascending")])
    shards = list(quotas)
    free_bytes = np.array(list(quotas.values()))
    all_shares = []
    for size, num_rows in zip(
        blocks["bytes"].to_pylist(), blocks["rows"].to_pylist(), strict=True
    ):
        shares, remaining = [], size
        while remaining:
            target_idx = free_bytes.argmax()
            needs_split = remaining - free_bytes[target_idx] > max(
                tolerance, size / num_rows
            )
            assigned = int(free_bytes[target_idx]) if needs_split else remaining
            free_bytes[target_idx], remaining = (
                free_bytes[target_idx] - assigned,
                remaining - assigned,
            )
            shares.append({"shard": shards[target_idx], "below": 1 - remaining / size})
        all_shares.append(shares)
    shares_type = pa.list_(pa.struct({"shard": pa.int32(), "below": pa.float64()}))
    return blocks.drop_columns("bytes").append_column(
        "shares", pa.array(all_shares, shares_type)
    )
