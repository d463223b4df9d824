"""Pre-tokenization for byte-level BPE: split bytes into pre-tokens that are encoded independently.

A pre-token is an English contraction, a run of letters, numbers or other symbols with at most one
leading space, or a run of whitespace.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# One sample per character class: letter, number, other symbol. Anything else is whitespace.
_CHAR_CLASS_SAMPLES = "a1!"
_WHITE_SPACE_CLASS = len(_CHAR_CLASS_SAMPLES)


class PreTokenizer:
    """Vectorized pre-tokenizer. Each occurrence of a special token is a single pre-token."""

    def __init__(self, special_tokens: Iterable[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._kind_of = cache(_kind_of)
        self._ascii_kinds = np.array(
            [self._kind_of(code % 128) for code in range(256)], np.uint8
        )

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the pre-token boundary offsets for the texts delimited by ``offsets``."""
        special_spans = self._find_specials(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[np.array(special_spans, np.intp)] = True

        char_classes = self._kinds(data)
        is_start = is_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        # Split off the last character of a whitespace run. A space joins the next pre-token.
        is_whitespace = char_classes == _WHITE_SPACE_CLASS
        run_ends = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
        )
        is_start[run_ends[data[run_ends] == ord(" ")] + 1] = False
        for _ in range(2):
            run_ends -= data[run_ends] >> 6 == 0b10
        is_start[run_ends] = True

        for quote_pos in np.flatnonzero((data == ord("'")) & is_start[:-1]).tolist():
            match = _CONTRACTION.match(data, quote_pos)
            if match and not is_boundary[quote_pos + 1 : match.end()].any():
                is_start[quote_pos + 1], is_start[match.end()] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return np.flatnonzero(is_start)

    def _find_specials(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        spans = pairwise(offsets.tolist())
        return [
            match.span()
            for span in spans
            for match in self._special.finditer(data, *span)
        ]

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the UTF-8 character it belongs to."""
        char_classes = self._ascii_kinds[data]
        is_multibyte = data >= 128
        multibyte = data[is_multibyte]
        code_points = np.frombuffer(
            multibyte.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        unique_codes, inverse = np.unique(code_points, return_inverse=True)
        class_lookup = np.array(
            [self._kind_of(code) for code in unique_codes.tolist()], np.uint8
        )
        char_classes[is_multibyte] = class_lookup[inverse][
            np.cumsum(multibyte >> 6 == 0b11) - 1
        ]
        return char_classes


def _kind_of(code: int) -> int:
    """Classify a code point via the tokenizers library, so both use the same Unicode version."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        class_id
        for class_id, sample in enumerate(_CHAR_CLASS_SAMPLES)
        if len(split(sample + chr(code))) == 1
    )
    return next(matches, _WHITE_SPACE_CLASS)
