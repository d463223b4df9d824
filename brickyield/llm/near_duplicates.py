"""Group near-duplicates using SuperMinHash signatures, LSH banding, verification and union-find.

Identical texts form one *node*. Nodes that share a bucket must be compared on their full shingle
sets unless other edges already connect them. Candidate pairs are never materialized:

1. Each node is compared with one *hub*, the most frequent minimum node across its buckets. This
   alone connects most of a duplicate group in linear time, regardless of its size.
2. Buckets that still span several components are merged into a candidate group (``crowd``), keyed
   by their largest component. Nodes outside that component, the *probes*, are compared with the
   whole group in tiles of bounded size. Nodes with too many unique shingles to reach the threshold
   are pruned first.

Only unconnected nodes close to the threshold take time proportional to their candidate group size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    mode,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from brickyield.llm.arrays import to_list_array, lengths_to_offsets, iter_chunk_slices
from brickyield.llm.documents import (
    join_by_digest,
    map_texts,
    text_digest,
    sanitized_text,
)
from brickyield.llm.superminhash import (
    compute_band_keys,
    compute_intersection_sizes,
    build_shingle_sets,
    compute_signatures,
)
from brickyield.operators.columns import unique_column_name
from brickyield.operators.components import connected_components
from brickyield.operators.joins import join_lookup
from brickyield.operators.kernels import union_find
from brickyield.sources.scratch import materialize

SIGNATURE_SLOTS = 300
# Approximate maximum number of nodes per block of a tile, even for very short texts.
BLOCK_NODES = 1_000
_CHUNK_BYTES = 4 * 1024**2


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Texts are split into words on ASCII whitespace, with only A to Z lowercased. Two texts match if
    their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent``. Banding is chosen so that the false-negative rate at exactly that threshold is
    at most ``max_miss``. ``block_shingles`` limits memory per comparison without affecting results.
    """

    shingle_words: int = 5
    min_percent: int = 80
    max_miss: float = 5e-7
    block_shingles: int = 1_000_000

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, rows per band) that fits in a signature."""

        def required_bands(rows: int) -> int:
            collision_prob = min((self.min_percent / 100) ** rows, 1 - self.max_miss)
            return math.ceil(math.log(self.max_miss) / math.log1p(-collision_prob))

        rows = 1
        while (rows + 1) * required_bands(rows + 1) <= SIGNATURE_SLOTS:
            rows += 1
        return required_bands(rows), rows


def group_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the lowest id in the duplicate group) and ``kept``.

    ``kept`` is true for all rows with that id, so identical rows get the same result. Texts with no
    words match nothing. Rows are grouped by text only, never by id. A null id is never the lowest,
    so it is kept only if every id in its group is null.
    """
    groups = _find_duplicate_groups(docs, likeness).select(
        "digest", "n_shingles", "component_id"
    )
    component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    return join_by_digest(docs, groups).withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(col("doc_id"))}
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the lowest id per duplicate group. Identical rows are also deduplicated."""
    key_col = unique_column_name("_key", docs)
    leader_col = unique_column_name("_leader", docs)
    leader_rows = _find_duplicate_groups(docs, likeness).filter("is_leader")
    leader_keys = leader_rows.selectExpr(
        f"struct(digest, component_id AS doc_id) AS {leader_col}"
    )
    keyed = docs.withColumn(key_col, struct(text_digest().alias("digest"), "doc_id"))
    joined = keyed.dropDuplicates([key_col]).join(
        leader_keys, col(key_col) == col(leader_col), "left"
    )
    has_words = sanitized_text().rlike(r"\S")
    return joined.filter(col(leader_col).isNotNull() | ~has_words).drop(
        key_col, leader_col
    )


def _find_duplicate_groups(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return, per distinct text, its group's lowest id and whether it is the representative."""
    docs = docs.select(
        "doc_id", sanitized_text().alias("text"), text_digest().alias("digest")
    )
    nodes = _compute_node_signatures(docs, likeness)
    members = _find_shared_buckets(nodes)
    texts = _get_node_texts(nodes.join(members.select("node").distinct(), "node"), docs)

    star_edges = _confirmed_links(
        _with_block_counts(_build_star_candidates(members), texts, likeness),
        texts,
        likeness,
    )
    candidates = _with_block_counts(
        _build_candidate_groups(members, connected_components(star_edges)),
        texts,
        likeness,
    )
    remaining_edges = _confirmed_links(
        _prune_candidates(candidates, texts, likeness), texts, likeness
    )

    labelled = _with_components(
        nodes, connected_components(star_edges.unionByName(remaining_edges))
    )
    sort_key = struct(isnull("first_id"), "first_id", "digest")
    leaders = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id"),
        min_by("node", sort_key).alias("leader"),
        count("*").alias("nodes"),
    )
    leaders = materialize(leaders, "leaders")
    groups = join_lookup(
        labelled, leaders, ["component"], spread_by=["node"], weight="nodes"
    )
    return groups.selectExpr(
        "digest", "n_shingles", "component_id", "node = leader AS is_leader"
    )


def _compute_node_signatures(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    num_bands, rows_per_band = likeness.banding()

    def compute_buckets(texts: pa.Array) -> dict:
        shingle_sets = build_shingle_sets(texts, likeness.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(shingle_sets, num_bands * rows_per_band), num_bands
        )
        buckets = to_list_array(
            band_keys.ravel(), num_bands * np.arange(len(shingle_sets) + 1)
        )
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "buckets": buckets,
        }

    signature = map_texts(
        lambda: compute_buckets, "n_shingles long, buckets array<long>", _CHUNK_BYTES
    )
    nodes = (
        docs.select("digest", "doc_id", signature.alias("signature"))
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), first("signature").alias("signature"))
        .select(
            monotonically_increasing_id().alias("node"),
            "digest",
            "first_id",
            "signature.*",
        )
    )
    return materialize(nodes, "nodes")


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``hub`` for each member of a bucket with multiple nodes."""
    node_buckets = nodes.filter("n_shingles > 0").select(
        "node", explode("buckets").alias("bucket")
    )
    hubs = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("nodes")
    )
    hubs = materialize(hubs.filter("nodes > 1"), "hubs")
    members = join_lookup(
        node_buckets, hubs, ["bucket"], spread_by=["node"], weight="nodes"
    )
    return materialize(members.drop("nodes"), "members")


def _get_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Look up each node's text. Including the id in the join key avoids skew from duplicates."""
    node_keys = nodes.selectExpr("node", "n_shingles", "first_id", "digest AS wanted")
    matched = docs.join(node_keys, expr("digest = wanted AND doc_id <=> first_id"))
    return materialize(matched.select("node", "n_shingles", "text").distinct(), "texts")


def _build_star_candidates(members: DataFrame) -> DataFrame:
    spokes = (
        members.filter("node != hub")
        .groupBy("node")
        .agg(mode("hub", True).alias("crowd"))
    )
    endpoints = "inline(array(struct(node, false AS is_probe), struct(crowd AS node, true AS is_probe)))"
    return spokes.selectExpr("crowd", endpoints).distinct()


def _build_candidate_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    labelled = materialize(
        _with_components(members.drop("hub"), components), "labelled"
    )
    bucket_stats = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component", struct("count", -col("component"))).alias("crowd"),
            F.sum("count").alias("nodes"),
            count("*").alias("components"),
        )
    )
    unresolved_buckets = materialize(bucket_stats.filter("components > 1"), "divided")
    candidates = join_lookup(
        labelled, unresolved_buckets, ["bucket"], spread_by=["node"], weight="nodes"
    )
    return candidates.selectExpr(
        "crowd", "node", "component != crowd AS is_probe"
    ).distinct()


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(components, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _with_block_counts(
    crowds: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Add the number of ``blocks`` and ``probe_blocks`` required for each candidate group."""
    candidates = materialize(crowds.join(texts.drop("text"), "node"), "crowds")
    block_fraction = greatest(
        col("n_shingles") / likeness.block_shingles, lit(1 / BLOCK_NODES)
    )
    block_fraction = least(block_fraction, lit(1))
    group_sizes = candidates.groupBy("crowd").agg(
        ceil(F.sum(block_fraction)).alias("blocks"),
        ceil(F.sum(when(col("is_probe"), block_fraction))).alias("probe_blocks"),
        count("*").alias("nodes"),
    )
    group_sizes = materialize(
        group_sizes.filter("nodes > 1 AND probe_blocks > 0"), "sizes"
    )
    return join_lookup(
        candidates, group_sizes, ["crowd"], spread_by=["node"], weight="nodes"
    )


def _prune_candidates(
    crowds: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Prune candidate groups with many probes, such as pages that only share boilerplate.

    For threshold p, a node's *excess* is (100 + p) * unique shingles - (100 - p) * total shingles,
    where unique shingles occur in no other node. Two nodes can match only if their excesses sum
    to at most 0.
    """
    large_groups = crowds.filter("probe_blocks > 1")
    if large_groups.isEmpty():
        return crowds

    def extract_shingles(chunk: pa.Array) -> dict:
        shingle_sets = build_shingle_sets(chunk, likeness.shingle_words)
        offsets = lengths_to_offsets(
            np.array([len(shingles) for shingles in shingle_sets])
        )
        return {
            "shingles": to_list_array(
                np.concatenate(shingle_sets).view(np.int64), offsets
            )
        }

    shingle_array = map_texts(
        lambda: extract_shingles, "shingles array<long>", _CHUNK_BYTES
    )["shingles"]
    unique_counts = (
        texts.join(large_groups.select("node").distinct(), "node")
        .select("node", explode_outer(shingle_array).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    threshold = likeness.min_percent
    excess = (100 + threshold) * coalesce("own", lit(0)) - (100 - threshold) * col(
        "n_shingles"
    )
    scored = materialize(
        large_groups.join(unique_counts, "node", "left").withColumn("excess", excess),
        "judged",
    )
    min_excess = scored.groupBy("crowd").agg(
        F.min("excess").alias("least"), count("*").alias("size")
    )
    scored = join_lookup(
        scored, min_excess, ["crowd"], spread_by=["node"], weight="size"
    )
    remaining = (
        scored.filter("excess + least <= 0"),
        crowds.filter("probe_blocks = 1"),
    )
    pruned_groups, small_groups = (
        df.select("crowd", "node", "is_probe") for df in remaining
    )
    return _with_block_counts(pruned_groups.unionByName(small_groups), texts, likeness)


def _confirmed_links(
    crowds: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges that connect the probes with their verified matches.

    Each tile pairs one block of probes with one block of nodes.
    """
    assigned_block = pmod(xxhash64("node"), "blocks")
    assigned_probe_block = when(col("is_probe"), pmod(xxhash64("node"), "probe_blocks"))
    blocks = col("blocks")
    probe_blocks = col("probe_blocks")
    all_blocks = sequence(lit(0), blocks - 1)
    tiles = (
        crowds.drop("n_shingles")
        .join(texts, "node")
        .withColumn("probe_block", explode(sequence(lit(0), probe_blocks - 1)))
        .withColumn("is_probe", col("probe_block").eqNullSafe(assigned_probe_block))
        .withColumn(
            "block",
            explode(when(col("is_probe"), all_blocks).otherwise(array(assigned_block))),
        )
        .selectExpr(
            "crowd", "probe_block * blocks + block AS tile", "node", "is_probe", "text"
        )
        .repartition("crowd", "tile")
        .sortWithinPartitions("crowd", "tile", "node")
    )
    edges = tiles.mapInArrow(partial(_link_tiles, likeness), "left long, right long")
    return materialize(edges.withColumn("region", col("right")), "links")


def _link_tiles(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare full shingle sets per tile and link matched nodes to their component's minimum."""

    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                *columns, texts = batch[chunk_slice].columns
                shingle_sets = build_shingle_sets(texts, likeness.shingle_words)
                yield from zip(
                    *(column.to_pylist() for column in columns),
                    shingle_sets,
                    strict=True,
                )

    edges = [np.empty((2, 0), np.int64)]
    for _, tile in groupby(iter_rows(), itemgetter(0, 1)):
        _, _, nodes, is_probe, shingle_sets = zip(*tile, strict=True)
        probes = np.flatnonzero(is_probe)
        set_sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersection_sizes = compute_intersection_sizes(shingle_sets, probes)
        union_sizes = set_sizes[probes, None] + set_sizes - intersection_sizes
        probe_indices, match_indices = np.nonzero(
            100 * intersection_sizes >= likeness.min_percent * union_sizes
        )
        endpoints = np.array(
            [
                nodes,
                np.take(
                    nodes, union_find(probes[probe_indices], match_indices, len(nodes))
                ),
            ]
        )
        edges.append(endpoints[:, endpoints[0] != endpoints[1]])
    yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["left", "right"])
