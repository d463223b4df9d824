"""Tests that vector search matches brute force while reading few full-precision vectors."""

import math

import numpy as np
import pytest

from brickyield.llm import queries, statements
from brickyield.llm.vector_search import ApproximationFile, Page, to_fixed_point
from brickyield.session import create_small_df
from tests.llm.support import run_corpus_sql
from tests.support import assert_same_rows, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(rows, query_rows, k):
    results = []
    for query_id, query in query_rows:
        scores = (
            (sum(map(int.__mul__, query, vector)), vec_id) for vec_id, vector in rows
        )
        sort_keys = [
            (-min(max(s, -(2**63)), 2**63 - 1), n) for s, n in scores if n != query_id
        ]
        results += [
            (query_id, rank, n, -s)
            for rank, (s, n) in enumerate(sorted(sort_keys)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("bits", [1, 6])
def test_partitioned_search_matches_brute_force_with_duplicate_vectors(
    cluster_like, bits
):
    vectors = np.random.default_rng(0).integers(-50, 50, (900, 8))
    vectors[::3] = 40
    rows = list(enumerate(vectors.tolist()))
    df = create_small_df(cluster_like, rows, VECTORS_SCHEMA)
    index = ApproximationFile.build(df, bits=bits, page_rows=50)
    neighbors = index.search(
        df.filter("vec_id % 20 = 0"), 7, block_queries=10, shelf_pages=4
    )
    assert collect_sorted_rows(neighbors) == brute_force_search(rows, rows[::20], 7)


def test_handles_ragged_overflowing_duplicate_and_null_vectors(spark):
    rows = [
        (0, [1, 2, 3]),
        (1, [5]),
        (1, [5]),
        (2, []),
        (3, [2**62, -(2**62)]),
        (4, [-(2**63), 7]),
    ]
    invalid_rows = [(None, [9, 9, 9]), (5, None), (6, [1, None])]
    df = create_small_df(spark, rows + invalid_rows, VECTORS_SCHEMA).selectExpr(
        "*", "0 AS page", "0 AS score"
    )
    neighbors = ApproximationFile.build(df).search(df)
    assert collect_sorted_rows(neighbors) == brute_force_search(
        rows, rows[:1] + rows[2:], 10
    )


def test_empty_index_or_queries_return_no_results(spark):
    vectors_df, empty_df = (
        create_small_df(spark, rows, VECTORS_SCHEMA)
        for rows in ([(0, [1]), (1, [2])], [])
    )
    assert ApproximationFile.build(empty_df).search(vectors_df).isEmpty()
    assert ApproximationFile.build(vectors_df).search(empty_df).isEmpty()


def test_score_bounds_are_valid_and_prune_most_reads(monkeypatch):
    vectors = np.random.default_rng(1).normal(0, 128, (4_000, 32)).astype(np.int64)
    page = Page.of(np.arange(4_000), vectors, 6)
    reads = []
    score_fn = Page.scores
    monkeypatch.setattr(
        Page, "scores", lambda *args: reads.extend(args[-1]) or score_fn(*args)
    )
    ((lower, upper),) = page.bounds(vectors[:1])
    exact_scores = vectors @ vectors[0]
    assert (lower <= exact_scores).all() and (exact_scores <= upper).all()
    top_k = page.refine(vectors[0], page.ids, upper, np.empty((2, 0), np.int64), 10)
    assert (
        top_k[1].tolist() == sorted(exact_scores, reverse=True)[:10]
        and len(reads) < 400
    )


def test_fixed_point_rounds_down_and_returns_null_for_non_finite_values(spark):
    vectors = [[0.5, -0.0001], None, [None], [math.nan], [1.0, -math.inf]]
    df = create_small_df(spark, zip(vectors), "vector array<float>")
    rounded = df.select(to_fixed_point("vector")).collect()
    assert [row[0] for row in rounded] == [[512, -1], None, None, None, None]


def test_nearest_vectors_query_matches_reference_sql(spark, medium_market):
    expected = run_corpus_sql(medium_market, statements.NEAREST_VECTORS_SQL)
    assert_same_rows(queries.nearest_vectors(spark, medium_market), expected)
