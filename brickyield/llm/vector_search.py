"""Exact top-k inner product search using vector-approximation files (Weber et al., 1998).

The index is a table of *pages*. A page quantises each dimension into equal-frequency cells and stores
every vector's one-byte cell indices alongside the exact vector. A query scans the cells to bound
each score, then reads exact vectors in descending order of upper bound until no remaining vector can
enter its top k. Work is partitioned into tiles of bounded size, each pairing a block of queries with
a shard of pages (the ``shelf`` column).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from brickyield.llm.arrays import to_list_array
from brickyield.operators.ordering import top_n_per_group
from brickyield.session import get_shuffle_partitions
from brickyield.sources.scratch import materialize

_PAGE_SCHEMA = (
    "ids array<long>, marks array<long>, cells array<tinyint>, vectors array<long>"
)
_HITS_SCHEMA = "query long, query_id long, vec_id long, score long"
_QUERIES_PER_BATCH = 128
_LONG = np.iinfo(np.int64)
# Bounds are computed as doubles and widened by this fraction, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-9


def to_fixed_point(vector: Column | str, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(scale * x.cast("double"))))


@dataclass(frozen=True)
class ApproximationFile:
    """An index over rows of ``vec_id`` and an integer ``vector``.

    For both the index and the queries, rows with a null id, vector or component are ignored, and
    shorter vectors are zero-padded.
    """

    pages: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, *, bits: int = 6, page_rows: int = 4_096
    ) -> ApproximationFile:
        """Build the index with ``2 ** bits`` cells per dimension, without a shuffle."""
        if not 1 <= bits <= 7:
            raise ValueError("A cell number has from 1 to 7 bits")
        pages = _filter_valid_vectors(vectors).mapInArrow(
            partial(_write_pages, bits, page_rows), _PAGE_SCHEMA
        )
        return cls(
            materialize(
                pages.withColumn("page", monotonically_increasing_id()), "pages"
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        block_queries: int = 20_000,
        shelf_pages: int = 8,
    ) -> DataFrame:
        """Return each query's top ``k`` results as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Rows with the query's own id are excluded, and ties go to the lower id. Query rows are
        deduplicated, but duplicate indexed rows remain separate candidates. Scores that overflow
        64 bits saturate.
        """
        query_df = (
            _filter_valid_vectors(queries)
            .distinct()
            .withColumn("query", monotonically_increasing_id())
        )
        query_df = materialize(query_df, "queries")
        n_blocks = max(math.ceil(query_df.count() / block_queries), 1)
        n_pages = self.pages.count()
        min_shards = min(
            n_pages, get_shuffle_partitions(queries.sparkSession) // n_blocks
        )
        n_shards = max(math.ceil(n_pages / shelf_pages), min_shards, 1)

        def group_by_tile(df: DataFrame, block: Column, shard: Column):
            keyed_df = df.withColumn("block", block).withColumn("shelf", shard)
            return keyed_df.groupBy("block", "shelf")

        hits = (
            group_by_tile(
                query_df, pmod(xxhash64("query"), n_blocks), _explode_range(n_shards)
            )
            .cogroup(
                group_by_tile(
                    self.pages,
                    _explode_range(n_blocks),
                    pmod(xxhash64("page"), n_shards),
                )
            )
            .applyInArrow(
                lambda block, shard: _search_tile(block, shard, k), _HITS_SCHEMA
            )
        )
        top_k = top_n_per_group(hits, ["query"], [desc("score"), "vec_id"], k, "rank")
        return top_k.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class Page:
    """Vectors and their cell indices. Cell c of a dimension spans ``marks[c]`` to ``marks[c + 1]``."""

    ids: np.ndarray
    marks: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, bits: int) -> Page:
        """Build a page by quantising the vectors at their per-dimension quantiles."""
        cell_edges = np.sort(vectors, axis=0)[
            np.linspace(0, len(ids) - 1, 2**bits + 1).astype(int)
        ]
        cells = list(map(np.searchsorted, cell_edges[1:-1].T, vectors.T))
        return cls(ids, cell_edges, np.array(cells, np.int8).T, vectors)

    def bounds(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, yield lower and upper bounds on every vector's score, based on its cells."""
        low, high = (
            np.take_along_axis(edges.astype(np.float64), self.cells, axis=0).T
            for edges in (self.marks[:-1], self.marks[1:])
        )
        centres = (low + high) / 2
        radii = (high - low) / 2 + _ROUNDING_TOLERANCE * (abs(low) + abs(high))
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = queries[start : start + _QUERIES_PER_BATCH].astype(np.float64)
            estimate = batch @ centres
            margin = abs(batch) @ radii
            yield from zip(
                *np.clip([estimate - margin, estimate + margin], _LONG.min, _LONG.max)
            )

    def scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute exact inner products for the given rows, clipped to the int64 range."""
        vectors = self.vectors[rows]
        if (
            abs(vectors.astype(np.float64)) @ abs(query.astype(np.float64))
        ).max() < _LONG.max / 2:
            return vectors @ query
        bigint_scores = vectors.astype(object) @ query.astype(object)
        return bigint_scores.clip(_LONG.min, _LONG.max).astype(np.int64)

    def refine(
        self,
        query: np.ndarray,
        rows: np.ndarray,
        upper: np.ndarray,
        top_k: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Score rows by descending upper bound and merge them into ``top_k`` (``[ids, scores]``)."""
        rows = rows[np.argsort(-upper[rows])]
        batch_size = k
        while len(rows) and (top_k.shape[1] < k or upper[rows[0]] >= top_k[1, -1]):
            batch = rows[:batch_size]
            rows = rows[batch_size:]
            batch_size = 2 * batch_size
            ids, scores = top_k = np.hstack(
                [top_k, [self.ids[batch], self.scores(query, batch)]]
            )
            top_k = top_k[:, np.lexsort([ids, ~scores])[:k]]
        return top_k


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<long>) AS vector"
    )
    return typed_df.filter(isnotnull("vec_id") & forall("vector", isnotnull))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _as_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _write_pages(
    bits: int, page_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), page_rows):
            ids, vectors = batch.slice(start, page_rows).columns
            fields = vars(Page.of(ids.to_numpy(), _as_matrix(vectors), bits))
            yield pa.record_batch(
                {
                    name: to_list_array(array.ravel(), [0, array.size])
                    for name, array in fields.items()
                }
            )


def _read_pages(shard: pa.Table) -> Iterator[Page]:
    for row in zip(
        *shard.select(["ids", "marks", "cells", "vectors"]).columns, strict=True
    ):
        ids, *flat_arrays = (field.values.to_numpy() for field in row)
        yield Page(
            ids,
            *(
                array.reshape(-1, len(flat_arrays[-1]) // len(ids))
                for array in flat_arrays
            ),
        )


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    query_ids = block["vec_id"].to_numpy()
    queries = _as_matrix(block["vector"].combine_chunks())
    empty_hits = np.empty((2, 0), np.int64)
    top_k = [empty_hits] * len(block)
    for page in _read_pages(shard):
        n_dims = page.vectors.shape[1]
        resized_queries = np.pad(
            queries[:, :n_dims], [(0, 0), (0, max(n_dims - queries.shape[1], 0))]
        )
        for i, (lower, upper) in enumerate(page.bounds(resized_queries)):
            is_eligible = page.ids != query_ids[i]
            threshold = (
                np.partition(lower[is_eligible], -k)[-k]
                if is_eligible.sum() >= k
                else -np.inf
            )
            candidates = np.flatnonzero(is_eligible & (upper >= threshold))
            top_k[i] = page.refine(resized_queries[i], candidates, upper, top_k[i], k)
    query_indices = np.repeat(
        np.arange(len(block)), np.array([hits.shape[1] for hits in top_k], np.intp)
    )
    query_keys = block.select(["query", "vec_id"]).take(query_indices)
    names = ["query", "query_id", "vec_id", "score"]
    return pa.table([*query_keys.columns, *np.hstack([empty_hits, *top_k])], names)
