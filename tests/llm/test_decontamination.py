"""Tests for detecting verbatim and value-substituted benchmark items. All items are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from brickyield.llm import queries
from brickyield.llm.decontamination import (
    MatchConfig,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from brickyield.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    generate_prose,
)
from tests.support import collect_sorted_rows

QUESTION = "{} walks {} {} to visit {} and then {} more {} back. How far has {} walked for {} in all?"
ITEM = QUESTION.format("Tom", 3, "miles", "Ann", 5, "miles", "Tom", "Ann")
SHORT_ITEM = "Why do owls hoot at dusk?"
BENCHMARK = [
    (1, ITEM),
    (1, ITEM),
    (None, SHORT_ITEM),
    (3, None),
    (4, ""),
    (5, "Add 2 and 3"),
]
CONTAMINATED_TEXTS = [
    f"{generate_prose(0, 40)} {ITEM} {generate_prose(1, 40)}",
    f"{generate_prose(2, 50_000)} {ITEM}",
    ITEM.upper(),
    ITEM.lower().replace(" ", ",\n "),
    QUESTION.format("Émile", "1,250.5", "km", "Zoe", "twelve", "km", "Émile", "Zoe"),
    QUESTION.format("Tom", 3, "miles", "Ann", 5, "miles", "Tom", "Anne"),
    f"{SHORT_ITEM} {ITEM}",
]
CLEAN_TEXTS = [
    QUESTION.format("Bob", 7, "km", "Zoe", 9, "km", "Kim", "Lee"),
    QUESTION.format("Bob", 7, "km", "Bob", 9, "km", "Bob", "Bob"),
    QUESTION.format("Bob", 7, "km", "Zoe", 9, "hours", "Bob", "Zoe"),
    QUESTION.format("Bob", "many", "km", "her", 9, "km", "he", "Zoe"),
    " ".join(ITEM.split()[:12]),
    "Add 4 and 5",
    *EDGE_CASE_TEXTS,
]


@pytest.fixture
def benchmark(spark):
    return create_small_df(spark, BENCHMARK, "item_id long, text string")


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(broadcast_windows=0)])
def test_flags_consistent_substitutions_and_ignores_inconsistent_ones(
    cluster_like, benchmark, matching
):
    docs = documents(cluster_like, CONTAMINATED_TEXTS + CLEAN_TEXTS)
    leak_counts = collect_in_id_order(
        flag_leaks(docs, benchmark, matching), "leaked_items"
    )
    assert leak_counts == [1] * (len(CONTAMINATED_TEXTS) - 1) + [2] + [0] * len(
        CLEAN_TEXTS
    )
    assert (
        collect_in_id_order(drop_leaks(docs, benchmark, matching), "text")
        == CLEAN_TEXTS
    )


def test_locates_leaks_without_python_udfs_or_cross_joins(spark, benchmark, capsys):
    leaks = find_leaks(
        documents(spark, [CONTAMINATED_TEXTS[0], CONTAMINATED_TEXTS[4]]), benchmark
    ).drop("digest")
    assert collect_sorted_rows(leaks) == [(1, 0, 21, 22, 0), (1, 40, 61, 22, 22)]
    leaks.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(broadcast_windows=0)])
def test_flags_verbatim_items_regardless_of_case(spark, matching):
    items = [
        "Find the median of the numbers 12, 15, 18, 21, 24, 27, 30, 33, 36, 39.",
        "Which city is the capital of France? Paris, London, Berlin, Madrid, Rome, Lisbon",
        "Did Albert Einstein meet Niels Bohr in Copenhagen in 1927?",
        "2, 3, 5, 7, 11, 13, 17, 19, 23?",
        "Add 2 and 3",
        ITEM,
    ]
    benchmark = create_small_df(spark, enumerate(items), "item_id long, text string")
    case_fns = (str, str.lower, str.upper, str.title)
    copies = [
        f"{generate_prose(0, 10)} {case_fn(item)} {generate_prose(1, 10)}"
        for item in items
        for case_fn in case_fns
    ]
    docs = documents(spark, [*copies, "1, 2, 3, 4, 5, 6, 7, 8, 9?", "Add 2 and 4"])
    leak_counts = collect_in_id_order(
        flag_leaks(docs, benchmark, matching), "leaked_items"
    )
    assert leak_counts == [1] * len(copies) + [0, 0]


def test_matches_substituted_values_with_different_word_counts(spark):
    cows_template = "A farmer has a field with some cows and buys {} more at the market. How many are there?"
    weights_template = "{} {} kg, {} {} kg, {} {} kg, {} {} kg: who is heaviest?"
    items = [
        cows_template.format(7),
        QUESTION.format(
            "Tom", "forty-two", "miles", "Mary Jane", 5, "miles", "Tom", "Mary Jane"
        ),
        weights_template.format("Tom", 70, "Ann", 60, "Bob", 80, "Kim", 50),
    ]
    benchmark = create_small_df(spark, enumerate(items), "item_id long, text string")
    question_variant = QUESTION.format(
        "Jo Lee", 3, "km", "Zoe", "sixty-six", "km", "Jo Lee", "Zoe"
    )
    expected_word_counts = {
        cows_template.format("twenty-five"): 19,
        cows_template.format("one hundred and twenty-one"): 19,
        question_variant: 25,
        f"Exercise: {question_variant} Answer: 69": 25,
        weights_template.format(
            "Jo Lee", 71, "Zoe", "sixty-two", "Max", 83, "Eva", 54
        ): 15,
        cows_template.format("a few"): 0,
        QUESTION.format("Bob", 3, "km", "Zoe", 9, "km", "Jo Lee", "Zoe"): 0,
        QUESTION.format("Jo Lee", 3, "km", "Jo Lee", 9, "km", "Jo Lee", "Jo Lee"): 0,
    }
    flagged = flag_leaks(documents(spark, expected_word_counts), benchmark)
    assert collect_in_id_order(flagged, "matched_words") == list(
        expected_word_counts.values()
    )
    repeated_item_df = documents(
        spark, [f"{cows_template.format('twenty-five')} {items[0]}"]
    )
    leaks = find_leaks(repeated_item_df, benchmark)
    assert collect_sorted_rows(leaks, "first_word", "last_word") == [(0, 19), (20, 38)]


def test_empty_benchmark_drops_no_documents(spark, benchmark):
    assert drop_leaks(
        documents(spark, CONTAMINATED_TEXTS), benchmark.limit(0)
    ).count() == len(CONTAMINATED_TEXTS)


def test_benchmark_leaks_query_flags_contaminated_documents(spark, medium_market):
    items = pq.read_table(f"{medium_market}/benchmark.parquet")["text"].to_pylist()
    docs = pq.read_table(f"{medium_market}/documents.parquet")
    texts = docs.sort_by("doc_id")["text"].to_pylist()
    expected = [any(item.lower() in text.lower() for item in items) for text in texts]
    assert (
        collect_in_id_order(
            queries.benchmark_leaks(spark, medium_market), "contaminated"
        )
        == expected
    )
    assert any(expected)
