"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from brickyield.llm import near_duplicates, queries, statements
from brickyield.llm.arrays import splitmix64
from brickyield.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from brickyield.llm.superminhash import compute_intersection_sizes, compute_signatures
from brickyield.session import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose, run_corpus_sql
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_groups(texts, width):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    component_ids = list(range(len(texts)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            a
            and component_ids[i] != component_ids[j]
            and 100 * len(a & b) >= 80 * len(a | b)
        ):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return [
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in range(len(texts))
    ]


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["", f"edit{rng.randrange(10**6)}"])
    return " ".join(words)


def collect_duplicate_groups(spark, texts, config):
    groups = group_near_duplicates(documents(spark, texts), config)
    return collect_sorted_rows(groups, "doc_id", "n_shingles", "component_id", "kept")


def test_early_stopping_does_not_change_signatures():
    def compute_reference_signature(elements, size):
        signature = [2**64 - 1] * size
        for element in elements:
            slots = list(range(size))
            hashes = splitmix64(
                element ^ splitmix64(np.arange(1, size + 1, dtype=np.uint64))
            )
            for rank, hash_value in enumerate(hashes.tolist()):
                swap_index = rank + ((hash_value >> 40) * (size - rank) >> 24)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                signature[slots[rank]] = min(
                    signature[slots[rank]], (rank << 40) + hash_value % 2**40
                )
        return signature

    rng = np.random.default_rng(0)
    sets = [
        rng.integers(2**64, size=size, dtype=np.uint64)
        for size in (40, 0, 1, 17_000, 3)
    ]
    assert compute_signatures(sets, 24).tolist() == [
        compute_reference_signature(members, 24) for members in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(2**64, size=(2_000, 30), dtype=np.uint64)
    estimates = (
        compute_signatures(unions[:, :20], 128)
        == compute_signatures(unions[:, 5:], 128)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


@pytest.mark.parametrize("percent", [10, 50, 80, 95, 100])
def test_lsh_banding_bounds_false_negative_rate_at_threshold(percent):
    bands, rows = SimilarityConfig(min_percent=percent).banding()
    assert (1 - (percent / 100) ** rows) ** bands <= 5e-7 and bands * rows <= 300


def test_intersection_sizes_of_large_sets():
    sets = [
        np.arange(start, start + 9_000, dtype=np.uint64) for start in (0, 1_000, 50_000)
    ]
    assert compute_intersection_sizes(sets, np.array([0]))[0, 1:].tolist() == [8_000, 0]


@pytest.mark.parametrize("width", [2, 5])
def test_handles_transitive_matches_threshold_boundaries_and_edge_cases(
    cluster_like, width
):
    chain_words = generate_prose("chain", 400).split()
    chain = [" ".join(chain_words[start : start + 100]) for start in range(300, -1, -6)]
    unique_words = [f"w{index}" for index in range(99 + width)]
    at_threshold = [
        " ".join(unique_words),
        " ".join(unique_words[:-20]),
        " ".join(unique_words[21:]),
    ]
    variants = [
        apply_random_edits(generate_prose("family", 120), seed % 9, seed)
        for seed in range(60)
    ]
    long_text = generate_prose("huge", 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *at_threshold,
        *variants,
        long_text,
        apply_random_edits(long_text, 50, 0),
    ]
    texts += ["Ab  cd", "aB\ncD", "Éa", "éa", "ab cd"]
    assert collect_duplicate_groups(
        cluster_like, texts, SimilarityConfig(width)
    ) == brute_force_groups(texts, width)


def test_multi_block_buckets_keep_all_matches_and_prune_template_pages(
    cluster_like, monkeypatch
):
    candidate_counts = []
    original_confirmed_links = near_duplicates._confirmed_links

    def confirmed_links_spy(buckets, *args):
        candidate_counts.append(buckets.select("node").distinct().count())
        return original_confirmed_links(buckets, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", confirmed_links_spy)
    variants = [
        apply_random_edits(generate_prose("family", 100), seed % 10, seed)
        for seed in range(250)
    ]
    pages = [
        f"{generate_prose('template', 85)} {generate_prose(page, 16, 'bb')}"
        for page in range(250)
    ]
    texts = [
        *variants,
        *pages,
        apply_random_edits(pages[7], 1, 0),
        *[variants[3]] * 250,
    ]
    config = SimilarityConfig(shingle_words=2, block_shingles=2_000)
    assert collect_duplicate_groups(cluster_like, texts, config) == brute_force_groups(
        texts, 2
    )
    assert candidate_counts[1] < len(variants) + len(pages)


def test_handles_duplicate_and_null_ids(spark):
    text_a, text_b, text_c = (generate_prose(seed, 50) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_a.upper()),
        (None, text_a),
        (5, text_b),
        (4, text_b),
    ]
    rows += [(None, text_c), (None, text_c), (8, None), (8, None), (9, "")]
    docs = create_small_df(spark, rows, "doc_id long, text string")
    assert collect_sorted_rows(
        group_near_duplicates(docs), "doc_id", "component_id", "kept"
    ) == [
        *[(None, None, True)] * 2,
        *[(None, 5, False), (4, 4, True), (5, 4, False)],
        *[(5, 5, True)] * 3,
        *[(8, 8, True), (8, 8, True), (9, 9, True)],
    ]
    assert collect_sorted_rows(drop_near_duplicates(docs), "doc_id") == [
        (None,),
        (4,),
        (5,),
        (8,),
        (9,),
    ]


def test_near_duplicates_query_matches_reference_sql(spark, medium_market):
    expected = run_corpus_sql(medium_market, statements.NEAR_DUPLICATES_SQL)
    assert_same_rows(queries.near_duplicates(spark, medium_market), expected)
