"""Byte-level BPE encoding and decoding. The encoder traverses a trie of distinct words.

A token sequence is the encoding of its bytes if and only if every adjacent token pair is the
encoding of its own bytes. The encoding of a prefix is therefore determined by its *last token*: the
only token that ends there and can follow the last token of the preceding prefix. A depth-first
traversal of the trie computes this state once per node, for all words that share the prefix.

Each task builds its own tries over chunks of its texts, so no shuffle is needed.
"""

from __future__ import annotations

import json
import math
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from brickyield.llm.arrays import (
    to_list_array,
    to_byte_buffer,
    from_byte_buffer,
    lengths_to_offsets,
)
from brickyield.llm.documents import map_texts, cache_per_worker
from brickyield.llm.pretokens import PreTokenizer
from brickyield.operators.columns import with_fields

TRIE_TEXT_BYTES = 4 * 1024**2
PAIR_CACHE_SIZE = 200_000
# Bytes that a byte-level vocabulary maps to the code point of the same value. The remaining
# bytes are mapped, in order, to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids``, matching the ``tokenizers`` library with ``add_special_tokens=False``.

    A special token's string within a text is encoded as that token. Null text produces no tokens.
    """
    return _map_with_codec(docs, tokenizer_path, _encode_batch, "token_ids array<int>")


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in a single pass, adding ``token_ids`` and ``decoded`` columns."""
    schema = "token_ids array<int>, decoded string"
    return _map_with_codec(docs, tokenizer_path, _round_trip_batch, schema)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` column.

    Null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_codec = cache_per_worker(
        encoded.sparkSession, Codec, _read_definition(tokenizer_path)
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(get_codec().decode, batches)

    decoded = arrow_udf(decode_batches, "string")("token_ids")
    return encoded.withColumn("decoded", decoded)


class Codec:
    """Per-worker BPE encoder and decoder, built from a tokenizer's vocabulary and merges."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_map = dict(enumerate(unprintable, 256))
        byte_vocab = {
            text.translate(byte_map).encode("latin-1"): n for text, n in vocab.items()
        }
        self._specials = {
            item["content"].encode(): item["id"] for item in config["added_tokens"]
        }
        self._cutter = PreTokenizer(self._specials)

        by_id = {
            token: piece
            for piece, token in (*byte_vocab.items(), *self._specials.items())
        }
        # All unknown IDs map to the empty piece at the end.
        pieces = [by_id.get(token, b"") for token in range(max(by_id) + 2)]
        self._pieces = pa.array(pieces, pa.binary())
        self._lengths = list(map(len, pieces))

        ranks = {}
        origins = {
            token: (-1, token, token) for token in by_id if len(pieces[token]) == 1
        }
        is_valid_pair = partial(_is_valid_token_pair, ranks, origins)
        for rank, merge in enumerate(config["model"]["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (vocab[symbol] for symbol in pair)
            # If the two tokens can never be adjacent, the merged token is unreachable.
            if left in origins and right in origins and is_valid_pair(left, right):
                origins[vocab["".join(pair)]] = (rank, left, right)
            ranks[left, right] = rank
        self._tokens = {
            piece: token for piece, token in byte_vocab.items() if token in origins
        }
        self._may_follow = lru_cache(PAIR_CACHE_SIZE)(is_valid_pair)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        data, offsets = to_byte_buffer(texts)
        word_offsets = self._cutter.cut(data, offsets)
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        encodings = self._walk(
            iter_trie_branches(words.dictionary.take(order).to_numpy(False))
        )
        word_tokens = encodings.take(np.argsort(order)).take(words.indices)
        first_word_indices = np.searchsorted(word_offsets, offsets)
        return to_list_array(
            word_tokens.values, word_tokens.offsets.to_numpy()[first_word_indices]
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs into text."""
        unk_id = len(self._pieces) - 1
        ids = token_ids.flatten().fill_null(unk_id).to_numpy()
        data, ends = to_byte_buffer(
            self._pieces.take(np.where(ids < 0, unk_id, ids.clip(0, unk_id)))
        )
        encoded = from_byte_buffer(
            data, ends[lengths_to_offsets(token_ids.value_lengths().fill_null(0))]
        )
        texts = [text.decode(errors="replace") for text in encoded.to_numpy(False)]
        return pa.array(texts, pa.string())

    def _walk(self, branches: Iterable[tuple[int, bytes]]) -> pa.ListArray:
        """Encode each branch's word. ``states[depth]`` holds the last token of ``word[:depth]``."""
        get_token = self._tokens.get
        is_valid_pair = self._may_follow
        lengths = self._lengths
        specials = self._specials
        states = [None]
        tokens = array("i")
        offsets = array("i", [0])
        for prefix_len, word in branches:
            del states[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                for start in range(end - 1, -1, -1):
                    token = get_token(word[start:end])
                    if token is not None and (
                        not start or is_valid_pair(states[start], token)
                    ):
                        states.append(token)
                        break
            reversed_tokens, depth = (
                ([specials[word]], 0) if word in specials else ([], len(word))
            )
            while depth:
                reversed_tokens.append(token := states[depth])
                depth -= lengths[token]
            tokens.extend(reversed(reversed_tokens))
            offsets.append(len(tokens))
        return to_list_array(
            np.frombuffer(tokens, np.int32), np.frombuffer(offsets, np.int32)
        )


def iter_trie_branches(sorted_words: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Yield ``(depth, word)``, where depth is the common prefix length with the previous word.

    Inserting sorted words into a trie only extends its rightmost path, so the branches come in
    depth-first order and completed subtrees do not need to be kept in memory.
    """
    previous = b""
    for word in sorted_words:
        depth = min(len(previous), len(word))
        diff_bits = int.from_bytes(previous[:depth], "big") ^ int.from_bytes(
            word[:depth], "big"
        )
        yield depth - (diff_bits.bit_length() + 7) // 8, word
        previous = word


def _is_valid_token_pair(ranks: dict, origins: dict, left: int, right: int) -> bool:
    """Check whether the concatenated bytes of two tokens encode to the same two tokens.

    Their merges are undone in reverse order to see if a merge across the token boundary would have
    applied first. ``ranks`` maps each merge to its rank, and ``origins`` maps each token to the
    ``(rank, left, right)`` of the merge that produced it.
    """
    rank_limit = math.inf
    while ranks.get((left, right), math.inf) >= rank_limit:
        (left_rank, _, inner_left), (right_rank, inner_right, _) = (
            origins[left],
            origins[right],
        )
        if left_rank > right_rank:
            rank_limit, left = left_rank, inner_left
        elif right_rank >= 0:
            # Merges of equal rank are applied left to right.
            rank_limit, right = right_rank + 1, inner_right
        else:
            return True
    return False


def _read_definition(path: str) -> str:
    """Read a tokenizer file, raising ``ValueError`` unless it defines a plain byte-level BPE."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pretokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or (pretokenizer["add_prefix_space"], pretokenizer.get("use_regex", True))
        != (False, True)
        or any(map(model.get, model_options))
        or any(token[flag] for token in config["added_tokens"] for flag in token_flags)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


def _map_with_codec(
    docs: DataFrame,
    tokenizer_path: str,
    batch_fn: Callable[[Codec, pa.Array], dict],
    schema: str,
) -> DataFrame:
    get_codec = cache_per_worker(
        docs.sparkSession, Codec, _read_definition(tokenizer_path)
    )
    fields = map_texts(lambda: partial(batch_fn, get_codec()), schema, TRIE_TEXT_BYTES)
    return with_fields(docs, fields)


def _encode_batch(codec: Codec, texts: pa.Array) -> dict:
    return {"token_ids": codec.encode(texts)}


def _round_trip_batch(codec: Codec, texts: pa.Array) -> dict:
    token_ids = codec.encode(texts)
    return {"token_ids": token_ids, "decoded": codec.decode(token_ids)}
