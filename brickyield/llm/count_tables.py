"""Join hashed keys to their corpus-wide counts, using partitions of bounded size.

Each *source*, such as a block of documents, emits its distinct keys with local counts. These rows
are partitioned by key and aggregated into the count table, and each of its partitions is joined
back to its input rows. A key occurs at most once per source, which avoids skew from hot keys.

The rows sent from one source to one partition are shuffled together as a compressed *cell*. To keep
cells large, each source writes to a limited number of partitions. If more are needed, buckets of
sources (*pools*) are pre-aggregated per coarse partition and become the sources of a finer level.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from brickyield.llm.arrays import lengths_to_offsets

KEY_BITS_IN_PARTITION = 48
# ``table`` identifies the count table. Only cells with ``asking`` set receive a response.
CELLS_SCHEMA = "table long, partition long, source long, asking boolean, keys binary, counts binary"
_RESPONSE_SCHEMA = "table long, partition long, source long, counts binary"
_ROUTING_KEYS = ["table", "partition", "source"]


@dataclass(frozen=True)
class Partitioning:
    """Range partitioning that splits every key range into ``fan_out`` equal ranges per level."""

    fan_out: int
    levels: int

    @classmethod
    def into(cls, partitions: int, max_fan_out: int) -> Partitioning:
        """Plan at least ``partitions`` partitions in as few levels as ``max_fan_out`` allows."""
        levels = max(math.ceil(math.log(max(partitions, 1), max_fan_out)), 1)
        return cls(math.ceil(max(partitions, 1) ** (1 / levels)), levels)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate 64-bit hashes to the leading bits that identify a partition, plus 48 more."""
        return hashes >> (64 - self._key_bits)

    def deal(
        self, keys: np.ndarray, counts: np.ndarray, level: int = 1, **origin
    ) -> pa.Table:
        """Partition sorted distinct keys and their counts into compressed cells.

        ``origin`` supplies the ``table``, ``source`` and ``asking`` columns.
        """
        leaf_range_size = -(-(2**self._key_bits) // self.fan_out**self.levels)
        partition_ids = (keys // (leaf_range_size * self._pools(level))).astype(
            np.int64
        )
        starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
        segments = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
        key_deltas = [
            pack(np.diff(keys[segment], prepend=np.uint64(0))) for segment in segments
        ]
        columns = {
            **{name: np.full(len(segments), value) for name, value in origin.items()},
            "partition": partition_ids[starts],
            "keys": pa.array(key_deltas, pa.binary()),
            "counts": pa.array(
                [pack(counts[segment]) for segment in segments], pa.binary()
            ),
        }
        return pa.table(columns).select([*_ROUTING_KEYS, "asking", "keys", "counts"])

    def join_to_counts(self, cells: DataFrame, level: int = 1) -> DataFrame:
        """Return the global ``counts`` for the keys of each cell that has ``asking`` set."""
        pool = pmod(xxhash64("source"), self._pools(level))
        grouped = cells.withColumn("pool", pool).groupBy("table", "partition", "pool")
        if level == self.levels:
            return grouped.applyInArrow(
                lambda group: _lookup_counts(group, None), _RESPONSE_SCHEMA
            )

        def preaggregate(group: pa.Table) -> pa.Table:
            keys, counts, _ = _sum_cells(group)
            table, source = (group[name][0].as_py() for name in ("table", "pool"))
            return self.deal(
                keys, counts, level + 1, table=table, source=source, asking=True
            )

        responses = self.join_to_counts(
            grouped.applyInArrow(preaggregate, CELLS_SCHEMA), level + 1
        )
        keyed_responses = responses.selectExpr(
            "*", f"partition div {self.fan_out} AS coarse"
        )
        cogrouped = grouped.cogroup(
            keyed_responses.groupBy("table", "coarse", "source")
        )
        return cogrouped.applyInArrow(_lookup_counts, _RESPONSE_SCHEMA)

    @property
    def _key_bits(self) -> int:
        return min(
            KEY_BITS_IN_PARTITION + (self.fan_out**self.levels - 1).bit_length(), 64
        )

    def _pools(self, level: int) -> int:
        """Return the number of pools per partition at this level.

        There is one pool per leaf partition, so each group is about as small as a leaf partition.
        """
        return self.fan_out ** (self.levels - level)


def unpack_response_counts(responses: pa.Table) -> np.ndarray:
    """Unpack the counts returned to one source from one count table, in key order."""
    cells = responses.sort_by("partition")["counts"]
    return np.concatenate([np.empty(0, np.int64), *map(unpack, cells)])


def pack(values: np.ndarray) -> bytes:
    """Byte-shuffle 64-bit integers (group bytes by significance) and compress with Zstandard."""
    byte_planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    """Decompress the output of ``pack`` into signed 64-bit integers."""
    byte_planes = np.frombuffer(
        zstandard.decompress(packed.as_buffer()), np.uint8
    ).reshape(8, -1)
    return np.frombuffer(byte_planes.T.tobytes(), "<i8")


def _sum_cells(cells: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each cell's indices into those keys."""
    cell_keys = [
        np.cumsum(unpack(key_deltas)).view(np.uint64) for key_deltas in cells["keys"]
    ]
    keys, indices = np.unique(np.concatenate(cell_keys), return_inverse=True)
    counts = np.bincount(
        indices, np.concatenate([unpack(cell) for cell in cells["counts"]])
    )
    return (
        keys,
        counts,
        np.split(
            indices, lengths_to_offsets(np.array(list(map(len, cell_keys))))[1:-1]
        ),
    )


def _lookup_counts(cells: pa.Table, finer_answers: pa.Table | None) -> pa.Table:
    """Join cells to their aggregated counts, or to the totals from a finer level if provided."""
    _, counts, indices = _sum_cells(cells)
    if finer_answers is not None:
        counts = unpack_response_counts(finer_answers)
    request_rows = np.flatnonzero(cells["asking"].to_numpy())
    packed_counts = pa.array(
        [pack(counts[indices[row]]) for row in request_rows], pa.binary()
    )
    return (
        cells.select(_ROUTING_KEYS)
        .take(request_rows)
        .append_column("counts", packed_counts)
    )
