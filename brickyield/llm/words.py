"""Word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from brickyield.llm.arrays import splitmix64, lengths_to_offsets


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: ``codes`` index the ``vocabulary``, ``offsets`` delimit the texts.

    Values that depend only on the word are computed once per distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word of each text."""
        return hash_strings(self.vocabulary)[self.codes]


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, keeping punctuation."""
    return _encode_nonempty_tokens(pc.ascii_split_whitespace(texts))


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase tokens of Unicode letters, marks and digits."""
    words = tokenize_on_whitespace(texts)
    subtokens = _encode_nonempty_tokens(
        pc.split_pattern_regex(pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+")
    )
    codes_per_word = pa.LargeListArray.from_arrays(
        subtokens.offsets, subtokens.codes
    ).take(words.codes)
    offsets = codes_per_word.offsets.to_numpy()[words.offsets]
    return TokenizedTexts(
        subtokens.vocabulary, codes_per_word.values.to_numpy(), offsets
    )


def _encode_nonempty_tokens(token_lists: pa.ListArray) -> TokenizedTexts:
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    offsets = lengths_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def ngram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, max_n: int
) -> Iterator[np.ndarray]:
    """Yield hashes of the n-gram ending at each word, for n from 1 to ``max_n``.

    Near the start of a text, n-grams are truncated to the available words.
    """
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    ngrams = word_hashes
    yield ngrams
    for _ in range(max_n - 1):
        ngrams = np.roll(splitmix64(ngrams), 1)
        ngrams[text_starts] = 0
        ngrams += word_hashes
        yield ngrams


def positions_in_text(offsets: np.ndarray) -> np.ndarray:
    """Return each word's zero-based position within its text."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
