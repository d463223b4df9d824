"""Stupid Backoff scoring (Brants et al., 2007), implemented by joining n-grams to count tables.

The model is never held in memory as a single object, so there is no limit on its size:

1. Documents are stored in blocks. Each block is exploded into its distinct n-grams with counts.
2. These rows are partitioned by n-gram hash, aggregated into one count table for each n, and
   joined to that table. See ``count_tables``.
3. The joined counts are cogrouped with their blocks, and word log scores are summed per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
)

from brickyield.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    sum_segments,
    iter_chunk_slices,
)
from brickyield.llm.count_tables import (
    CELLS_SCHEMA,
    Partitioning,
    unpack_response_counts,
    pack,
    unpack,
)
from brickyield.llm.documents import sanitized_text
from brickyield.llm.words import (
    hash_strings,
    ngram_hashes,
    tokenize_alphanumeric,
    positions_in_text,
)
from brickyield.sources.scratch import materialize

_WORDS_PER_BATCH = 100_000
_BLOCK_SCHEMA = (
    "doc_ids array<long>, words long, lengths binary, vocabulary binary, codes binary"
)
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backed_off long, n_unseen long, log10_score double"
)


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 12 * 1024**2,
    partition_words: int = 2_000_000,
    max_fan_out: int = 4_096,
) -> DataFrame:
    """Score every word in ``docs`` using n-gram counts from the whole of ``corpus``.

    Without a corpus, scoring is leave-one-out: each row is scored against all other rows, including
    its duplicates. Words are lowercased alphanumeric sequences. A word's score is its relative
    frequency given up to ``order - 1`` preceding words. If that is 0, the score is ``backoff``
    times its score with one less word of context. An unseen word gets a count of ``backoff``.

    Returns one row per input row with only ``doc_id``, ``n_words``, ``n_backed_off``, ``n_unseen``,
    ``log10_score`` and ``perplexity``. A text with no words gets zeros and a null perplexity.
    ``block_bytes``, ``partition_words`` and ``max_fan_out`` only bound task memory usage.
    """
    blocks = _materialize_blocks(docs, block_bytes, counted=corpus is None, scored=True)
    if corpus is not None:
        blocks = blocks.unionByName(
            _materialize_blocks(corpus, block_bytes, counted=True, scored=False)
        )
    blocks = materialize(
        blocks.withColumn("block", monotonically_increasing_id()), "blocks"
    )
    totals = blocks.agg(
        F.sum("words"), F.sum(when(col("counted"), col("words")))
    ).first()
    total_words, corpus_words = (total or 0 for total in totals)
    partitioning = Partitioning.into(
        math.ceil(total_words / partition_words), max_fan_out
    )
    scorer = _BackoffScorer(
        order, backoff, partitioning, corpus_words, leaves_own_out=corpus is None
    )

    joined = partitioning.join_to_counts(
        blocks.mapInArrow(scorer.explode, CELLS_SCHEMA)
    )
    grouped = blocks.filter("scored").groupBy("block").cogroup(joined.groupBy("source"))
    scores = grouped.applyInArrow(
        lambda block, counts: scorer.score(block, counts), _SCORES_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -try_divide("log10_score", "n_words"))
    )


@dataclass(frozen=True)
class _BackoffScorer:
    """Explodes blocks into n-grams and scores their documents using the joined counts."""

    order: int
    backoff: float
    partitioning: Partitioning
    corpus_words: int
    leaves_own_out: bool

    def explode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            block_id, counted, scored = (
                block[c][0].as_py() for c in ("block", "counted", "scored")
            )
            for n, _, ngrams in self._ngrams(*_unpack_word_hashes(block)):
                keys, counts = np.unique(ngrams, return_counts=True)
                origin = {"table": n, "source": block_id, "asking": scored}
                yield from self.partitioning.deal(
                    keys, counted * counts, **origin
                ).to_batches()

    def score(self, block: pa.Table, joined: pa.Table) -> pa.Table:
        words, offsets = _unpack_word_hashes(block)
        counts = np.zeros((self.order, len(words)))
        for n, has_ngram, ngrams in self._ngrams(words, offsets):
            responses = joined.filter(joined["table"].to_numpy() == n)
            counts[n - 1, has_ngram] = unpack_response_counts(responses)[
                _dense_ranks(ngrams)
            ]

        # Score the documents in small batches, which uses far less memory.
        boundaries = np.searchsorted(
            offsets, np.arange(0, len(words), _WORDS_PER_BATCH)
        )
        results = []
        for start, stop in pairwise(sorted({0, *boundaries, len(offsets) - 1})):
            bounds = offsets[start : stop + 1]
            span = slice(offsets[start], offsets[stop])
            results.append(
                self._score_texts(words[span], bounds - bounds[0], counts[:, span])
            )
        return pa.concat_tables(results).add_column(
            0, "doc_id", block["doc_ids"][0].values
        )

    def _score_texts(
        self, words: np.ndarray, offsets: np.ndarray, totals: np.ndarray
    ) -> pa.Table:
        """Score a batch of texts, given one row of counts in ``totals`` for each n.

        In leave-one-out mode, each text's own counts are subtracted from ``totals`` in place.
        """
        rows = offsets_to_row_indices(offsets)
        lengths = np.diff(offsets)
        backed_off = np.zeros(len(rows), bool)
        for (n, has_ngram, ngrams), counts in zip(
            self._ngrams(words, offsets), totals, strict=True
        ):
            if self.leaves_own_out:
                doc_ngram_ids = _dense_ranks(
                    rows[has_ngram] * len(ngrams) + _dense_ranks(ngrams)
                )
                counts[has_ngram] -= np.bincount(doc_ngram_ids)[doc_ngram_ids]
            if n == 1:
                is_unseen = counts == 0
                corpus_sizes = np.maximum(
                    self.corpus_words - self.leaves_own_out * lengths, 1
                )
                scores = np.where(is_unseen, self.backoff, counts) / corpus_sizes[rows]
            else:
                ctx_counts = np.roll(totals[n - 2], 1)
                backed_off |= has_ngram & (counts == 0)
                scores[has_ngram] *= self.backoff
                np.divide(
                    counts,
                    ctx_counts,
                    out=scores,
                    where=(counts > 0) & (ctx_counts > 0),
                )
        return pa.table(
            {
                "n_words": lengths,
                "n_backed_off": sum_segments(backed_off, offsets, np.int64),
                "n_unseen": sum_segments(is_unseen, offsets, np.int64),
                "log10_score": sum_segments(np.log10(scores), offsets),
            }
        )

    def _ngrams(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each n with a mask of the words that end an n-gram and those n-grams' keys."""
        history = np.minimum(positions_in_text(offsets), self.order).astype(np.uint8)
        for n, hashes in enumerate(ngram_hashes(words, offsets, self.order), 1):
            yield n, history >= n - 1, self.partitioning.keys(hashes[history >= n - 1])


def _materialize_blocks(
    docs: DataFrame, block_bytes: int, *, counted: bool, scored: bool
) -> DataFrame:
    sanitized_docs = docs.select(
        col("doc_id").cast("long"), sanitized_text().alias("text")
    )
    blocks = sanitized_docs.mapInArrow(
        partial(_pack_blocks, block_bytes), _BLOCK_SCHEMA
    )
    return blocks.withColumns({"counted": lit(counted), "scored": lit(scored)})


def _pack_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bounds in iter_chunk_slices(batch["text"], block_bytes):
            yield _pack_block(*batch[bounds].columns)
            pa.default_memory_pool().release_unused()


def _pack_block(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Dictionary-encode documents as a block. Frequent words get low codes, which compress best."""
    words = tokenize_alphanumeric(texts)
    frequency_order = np.argsort(-np.bincount(words.codes), kind="stable")
    return pa.record_batch(
        {
            "doc_ids": to_list_array(doc_ids, [0, len(doc_ids)]),
            "words": [len(words.codes)],
            "lengths": [pack(np.diff(words.offsets))],
            "vocabulary": [pack(hash_strings(words.vocabulary)[frequency_order])],
            "codes": [pack(np.argsort(frequency_order)[words.codes])],
        }
    )


def _unpack_word_hashes(
    block: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word in a block and the offsets that delimit its documents."""
    vocabulary, codes, lengths = (
        unpack(block[c][0]) for c in ("vocabulary", "codes", "lengths")
    )
    return vocabulary.view(np.uint64)[codes], lengths_to_offsets(lengths)


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based dense rank, using a third of the memory of ``np.unique``."""
    order = np.argsort(values)
    ranks = np.zeros(len(values), np.int32)
    sorted_values = values[order]
    ranks[order[1:]] = np.cumsum(
        sorted_values[1:] != sorted_values[:-1], dtype=np.int32
    )
    return ranks
