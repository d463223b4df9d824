"""Exact token counts for texts of any length, computed by aligning overlapping chunks.

A long text is split into overlapping chunks, which separate tasks encode with offsets. An encoding
may be wrong near a chunk edge, so adjacent chunks are merged at a *stable common boundary*: a
position in their overlap where both start a pre-token, far enough from either edge to be unaffected.
Pre-tokens are matched left to right and encoded independently, so the left chunk is correct up to
that position and the right chunk from there on. If an overlap has no such boundary, the text is
split again with a larger overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    every,
    isnull,
    length,
    map_keys,
    try_element_at,
    when,
)
from tokenizers import Encoding, Tokenizer

from brickyield.llm.arrays import to_byte_buffer, from_byte_buffer, sum_segments
from brickyield.llm.documents import (
    join_by_digest,
    map_texts,
    cache_per_worker,
    text_digest,
    sanitized_text,
)
from brickyield.session import get_shuffle_partitions
from brickyield.sources.scratch import materialize

CHUNK_GROWTH_FACTOR = 8
WORD_CACHE_SIZE = 600_000
_WORDS_PER_BATCH = 2_000
# A chunk edge can change the pre-token it splits and, through Unicode composition, the adjacent one.
_UNSTABLE_PRE_TOKENS = 2
# Pre-tokenizer lookahead in characters: the length of the contraction 'll.
_LOOKAHEAD = 3
_ASCII_WHITE_SPACE = b" \t\n\v\f\r"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PROBE_TEXT = "It's  12 345 km\n\n to\tZürich, isn't it ? 東京 … \n"
_CHUNK_SCHEMA = "digest binary, start long, is_last boolean, text string"
_ENCODED_SCHEMA = "digest binary, start long, n_tokens long, head map<long, long>, tail map<long, long>"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``n_tokens``, matching the tokenizers library's count without added special tokens.

    Truncation and padding are disabled, and a null text has 0 tokens. The chunk and overlap sizes
    do not affect the result. Texts of at most ``chunk_chars`` are counted as a single chunk, without
    a shuffle. Raises ``ValueError`` if the tokenizer does not split words on whitespace.
    """
    if not 0 < overlap_chars <= chunk_chars // 2:
        raise ValueError("The overlap must be positive and at most half a chunk")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if not ChunkEncoder(tokenizer_json).parts_words():
        raise ValueError(
            f"{tokenizer_path} does not encode the words of a text independently"
        )
    encoder = cache_per_worker(docs.sparkSession, ChunkEncoder, tokenizer_json)

    needs_chunking = length(sanitized_text()) > chunk_chars
    direct_counts = map_texts(lambda: encoder().count, "n_tokens long")
    short_docs = docs.filter(~needs_chunking)
    long_docs = docs.filter(needs_chunking)
    texts = long_docs.select(
        text_digest().alias("digest"), sanitized_text().alias("text")
    )
    chunked_counts = _count_tokens_chunked(texts, encoder, chunk_chars, overlap_chars)
    return short_docs.withColumn("n_tokens", direct_counts["n_tokens"]).unionByName(
        join_by_digest(long_docs, chunked_counts)
    )


class ChunkEncoder:
    """A per-worker tokenizer with a cache of token counts by word."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._reach = max(map(len, added_tokens), default=0) + _LOOKAHEAD
        unsafe_bytes = [
            *_ASCII_WHITE_SPACE,
            *_WHITE_SPACE_LEAD_BYTES,
            *(s.encode()[0] for s in added_tokens),
        ]
        self._begins_word = np.isin(np.arange(256), unsafe_bytes, invert=True)
        self._is_blank = np.isin(np.arange(256), list(_ASCII_WHITE_SPACE))
        self._known: dict[str, int] = {}

    def parts_words(self) -> bool:
        """Check on a probe text that the tokenizer encodes each word independently."""
        encoding = self._encode(_PROBE_TEXT)
        per_word_total = self.count(pa.array([_PROBE_TEXT]))["n_tokens"][0]
        return len(encoding) == per_word_total and len(set(encoding.word_ids)) >= len(
            _PROBE_TEXT.split()
        )

    def count(self, texts: pa.Array) -> dict:
        """Count tokens in single-chunk texts. No offsets are needed, so each word is encoded once."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: max(len(data) - 1, 0)] = (
            self._is_blank[data[:-1]] & self._begins_word[data[1:]]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, boundaries).dictionary_encode()
        tokens_per_word = self._sizes(
            words.dictionary.cast(pa.large_string()).to_numpy(False)
        )
        counts = sum_segments(
            tokens_per_word[words.indices.to_numpy()],
            np.searchsorted(boundaries, offsets),
        )
        return {"n_tokens": counts.astype(np.int64)}

    def stable_boundaries(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        """Return a chunk's token count, its stable boundary offsets, and the token index at each."""
        encoding = self._encode(text)
        starts, ends = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
        token_indices = (
            np.flatnonzero(
                (np.diff(encoding.word_ids) != 0) & (starts[1:] >= ends[:-1])
            )
            + 1
        )
        token_indices = token_indices[starts[token_indices] > starts[token_indices - 1]]
        token_indices = token_indices[_UNSTABLE_PRE_TOKENS:-_UNSTABLE_PRE_TOKENS]
        edge_distances = np.minimum(
            starts[token_indices], len(text) - 1 - starts[token_indices]
        )
        token_indices = token_indices[edge_distances >= self._reach]
        return len(encoding), starts[token_indices], token_indices

    def _encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _sizes(self, words: np.ndarray) -> np.ndarray:
        if len(self._known) > WORD_CACHE_SIZE:
            self._known.clear()
        uncached = [word for word in words if word not in self._known]
        for start in range(0, len(uncached), _WORDS_PER_BATCH):
            batch = uncached[start : start + _WORDS_PER_BATCH]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            tokens_per_word = np.bincount(
                np.array(encoding.word_ids, np.intp), minlength=len(batch)
            )
            self._known.update(zip(batch, tokens_per_word.tolist(), strict=True))
        return np.fromiter(map(self._known.get, words), np.int32, len(words))


def _count_tokens_chunked(
    texts: DataFrame, encoder: Callable[[], ChunkEncoder], size: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` for each ``digest``, retrying unaligned texts with a larger overlap.

    The loop always terminates: in the worst case, each text ends up in a single chunk.
    """
    aligned_counts = []
    while True:
        chunks = texts.mapInArrow(
            partial(_split_into_chunks, size, overlap), _CHUNK_SCHEMA
        ).distinct()
        repartitioned = chunks.repartition(
            get_shuffle_partitions(texts.sparkSession), "digest", "start"
        )
        encoded = repartitioned.mapInArrow(
            partial(_encode_chunks, encoder, overlap), _ENCODED_SCHEMA
        )
        counts = materialize(
            _merge_chunk_counts(materialize(encoded, "chunks"), size - overlap),
            "counts",
        )
        aligned_counts.append(counts.filter("aligned").drop("aligned"))
        unaligned = counts.filter("NOT aligned").select("digest")
        if unaligned.isEmpty():
            return reduce(DataFrame.unionByName, aligned_counts)
        texts = materialize(texts.distinct().join(unaligned, "digest"), "unaligned")
        overlap *= CHUNK_GROWTH_FACTOR
        size = max(size, 4 * overlap)


def _merge_chunk_counts(chunks: DataFrame, stride: int) -> DataFrame:
    """Sum chunk token counts per ``digest`` without double-counting the overlaps.

    Each chunk contributes its tokens before the common boundary, minus the next chunk's tokens
    before that boundary.
    """
    next_chunks = chunks.select(
        "digest", (col("start") - stride).alias("start"), "head"
    )
    chunk_pairs = chunks.drop("head").join(next_chunks, ["digest", "start"], "left")
    boundary = array_min(array_intersect(map_keys("tail"), map_keys("head")))
    net_tokens = try_element_at("tail", boundary) - try_element_at("head", boundary)
    contribution = when(isnull("tail"), col("n_tokens")).otherwise(net_tokens)
    return chunk_pairs.groupBy("digest").agg(
        F.sum(contribution).alias("n_tokens"),
        every(contribution.isNotNull()).alias("aligned"),
    )


def _split_into_chunks(
    size: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for digest, text_scalar in zip(
            batch["digest"].to_pylist(), batch["text"], strict=True
        ):
            text = text_scalar.as_py()
            starts = range(0, max(len(text) - overlap, 1), size - overlap)
            yield pa.record_batch(
                {
                    "digest": [digest] * len(starts),
                    "start": list(starts),
                    "is_last": [start == starts[-1] for start in starts],
                    "text": [text[start : start + size] for start in starts],
                }
            )


def _encode_chunks(
    encoder: Callable[[], ChunkEncoder], overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode chunks. ``head`` and ``tail`` map each overlap's stable boundaries to token indices."""
    for batch in batches:
        token_counts, heads, tails = [], [], []
        for row in range(len(batch)):
            _, start, is_last, text = (column[row].as_py() for column in batch.columns)
            n_tokens, offsets, token_indices = encoder().stable_boundaries(text)
            entries = np.column_stack([start + offsets, token_indices])
            head = entries[offsets < overlap]
            tail = entries[offsets >= len(text) - overlap]
            token_counts.append(n_tokens)
            heads.append(dict(head.tolist()))
            tails.append(None if is_last else dict(tail.tolist()))
        head, tail = (
            pa.array(maps, pa.map_(pa.int64(), pa.int64())) for maps in (heads, tails)
        )
        columns = {
            "n_tokens": pa.array(token_counts, pa.int64()),
            "head": head,
            "tail": tail,
        }
        yield pa.record_batch(
            {"digest": batch["digest"], "start": batch["start"], **columns}
        )
