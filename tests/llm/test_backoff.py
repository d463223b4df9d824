"""Test Stupid Backoff scores against a naive n-gram counting implementation."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import regex

from brickyield.llm import queries, statements
from brickyield.llm.backoff import score_documents
from brickyield.llm.count_tables import Partitioning
from tests.llm.support import (
    documents,
    collect_in_id_order,
    generate_prose,
    run_corpus_sql,
)
from tests.support import assert_same_rows, collect_sorted_rows


def words_of(text):
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def reference_score(text, corpus, order):
    counts = Counter()
    for words in map(words_of, corpus):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(
                words[start : start + n] for start in range(len(words) - n + 1)
            )

    def score_ngram(ngram):
        if counts[ngram]:
            return counts[ngram] / counts[ngram[:-1]]
        return 0.4 * (
            score_ngram(ngram[1:]) if len(ngram) > 1 else 1 / max(counts[()], 1)
        )

    words = words_of(text)
    ngrams = (words[max(end - order, 0) : end] for end in range(1, len(words) + 1))
    return sum(math.log10(score_ngram(ngram)) for ngram in ngrams)


def test_score_matches_hand_computed_example(spark):
    corpus = documents(spark, ["a b c", "a b d", "x c d"])
    scores = score_documents(documents(spark, ["A b, c d e"]), corpus)
    ((_, *counts, score, perplexity),) = collect_sorted_rows(scores)
    expected = (2 / 9) * (2 / 2) * (1 / 2) * (0.4 * 1 / 2) * (0.4**2 * 0.4 / 9)
    assert counts == [5, 2, 1]
    assert (score, perplexity) == pytest.approx(
        (math.log10(expected), expected ** (-1 / 5))
    )


@pytest.mark.parametrize(("order", "fan_out"), [(1, 100), (3, 100), (3, 2), (5, 3)])
def test_skewed_corpus_matches_reference_across_blocks_and_partitions(
    cluster_like, order, fan_out
):
    rng = random.Random(order)
    texts = [" ".join(rng.choices(["the", "the", *"abcdé"], k=n)) for n in range(40)]
    texts += [None, "?!", texts[20], "solo " * 50, generate_prose(0, 3_000, "cc")]
    sizes = {"block_bytes": 300, "partition_words": 500, "max_fan_out": fan_out}
    scores = score_documents(documents(cluster_like, texts), order=order, **sizes)
    expected = [
        reference_score(t, texts[:n] + texts[n + 1 :], order)
        for n, t in enumerate(texts)
    ]
    assert collect_in_id_order(scores, "log10_score") == pytest.approx(expected)


def test_partitioning_preserves_order_across_64_bit_key_range():
    partitioning = Partitioning.into(10**7, 4_096)
    keys = partitioning.keys(np.array([0, 2**63, 2**64 - 1], np.uint64))
    origin = {"table": 1, "source": 0, "asking": True}
    coarse, fine = (
        partitioning.deal(keys, keys, level, **origin)["partition"] for level in (1, 2)
    )
    assert (
        coarse.to_pylist()
        == [n // 3_163 for n in fine.to_pylist()]
        == [0, 1_581, 3_162]
    )


def test_handles_null_text_and_empty_inputs(spark):
    assert collect_sorted_rows(score_documents(documents(spark, [None]))) == [
        (0, 0, 0, 0, 0.0, None)
    ]
    assert score_documents(documents(spark, []), documents(spark, ["a b"])).isEmpty()
    empty_corpus_scores = score_documents(
        documents(spark, ["a b"]), documents(spark, [])
    )
    assert collect_in_id_order(empty_corpus_scores, "n_unseen") == [2]


def test_query_matches_reference_sql(spark, medium_market):
    expected = run_corpus_sql(medium_market, statements.BACKOFF_SCORES_SQL)
    assert_same_rows(queries.backoff_scores(spark, medium_market), expected)
