"""Shingling, SuperMinHash signatures (Ertl, 2017) and exact set intersection sizes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brickyield.llm.arrays import splitmix64, sorted_distinct
from brickyield.llm.words import ngram_hashes, tokenize_on_whitespace

ELEMENTS_PER_BATCH = 16_384
SHINGLES_PER_BATCH = 2_048
# A signature value packs a rank into its high bits and a random fraction into this many low bits.
_FRACTION_BITS = 40
_SWAP_BITS = 64 - _FRACTION_BITS


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
    """
    words = tokenize_on_whitespace(pc.ascii_lower(texts))
    *_, shingles = ngram_hashes(words.hashes(), words.offsets, shingle_words)
    return [
        sorted_distinct(shingles[max(start, min(start + shingle_words, end) - 1) : end])
        for start, end in pairwise(words.offsets.tolist())
    ]


def compute_signatures(sets: Sequence[np.ndarray], num_slots: int) -> np.ndarray:
    """Compute one signature per set. Slots match with probability equal to the Jaccard similarity.

    Each element generates its own random permutation of the slots, with a candidate value between
    j and j + 1 for the j-th slot. One element therefore rarely supplies the minimum of several
    slots, which reduces variance.
    """
    lengths = np.array([len(members) for members in sets])
    # Batch sets of similar size together, because they terminate at similar ranks.
    size_order = np.argsort(lengths)
    elements = np.concatenate([sets[index] for index in size_order])
    set_ids = np.repeat(np.arange(len(sets)), lengths[size_order])
    signatures = np.full((len(sets), num_slots), np.iinfo(np.uint64).max)
    for start in range(0, len(elements), ELEMENTS_PER_BATCH):
        batch = slice(start, start + ELEMENTS_PER_BATCH)
        first, last = set_ids[batch][[0, -1]]
        _update_signatures(
            signatures[first : last + 1], elements[batch], set_ids[batch] - first
        )
    return signatures[np.argsort(size_order)]


def _update_signatures(
    signatures: np.ndarray, seeds: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update signatures in place using a Fisher-Yates shuffle vectorized across elements.

    Stops early once no remaining rank can lower a slot's minimum.
    """
    num_slots = signatures.shape[1]
    num_elements = len(seeds)
    element_ids = np.arange(num_elements)
    permutations = np.tile(np.arange(num_slots, dtype=np.uint16), num_elements)
    for rank, salt in enumerate(
        splitmix64(np.arange(1, num_slots + 1, dtype=np.uint64))
    ):
        random_bits = splitmix64(seeds ^ salt)
        current_idx = element_ids * num_slots + rank
        swap_idx = current_idx + (
            (random_bits >> _FRACTION_BITS) * (num_slots - rank) >> _SWAP_BITS
        ).view(np.int64)
        slots = permutations[swap_idx]
        permutations[swap_idx] = permutations[current_idx]
        values = (random_bits & (2**_FRACTION_BITS - 1)) + (rank << _FRACTION_BITS)
        np.minimum.at(signatures.ravel(), set_ids * num_slots + slots, values)
        is_active = (signatures.max(axis=1) >> _FRACTION_BITS > rank)[set_ids]
        if not is_active.any():
            return
        if not is_active.all():
            seeds = seeds[is_active]
            set_ids = set_ids[is_active]
            element_ids = element_ids[is_active]


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute a signed 64-bit LSH bucket key for each band of each signature."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for values in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = splitmix64(keys) + values
    return splitmix64(keys).view(np.int64)


def compute_intersection_sizes(
    sets: Sequence[np.ndarray], probe_ids: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each set indexed by ``probe_ids`` with every other set."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[order]
    is_duplicate = np.diff(elements[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_prev | equals_next
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~equals_prev[is_shared]) - 1

    intersection_sizes = np.zeros((len(probe_ids), len(sets)))
    for start in range(0, columns.max(initial=-1) + 1, SHINGLES_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + SHINGLES_PER_BATCH]))
        membership = np.zeros((len(sets), columns[batch][-1] - start + 1), np.float32)
        membership[set_ids[batch], columns[batch] - start] = 1
        intersection_sizes += membership[probe_ids] @ membership.T
    return intersection_sizes
