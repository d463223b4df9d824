"""Tests that operators and stages handle nulls, duplicates, column collisions and empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from brickyield.llm import backoff, bpe, queries
from brickyield.llm.decontamination import flag_leaks
from brickyield.llm.documents import resolve_tokenizer_path
from brickyield.llm.language import LanguageModel
from brickyield.llm.near_duplicates import group_near_duplicates
from brickyield.llm.quality import QualityModel
from brickyield.llm.token_counts import count_tokens
from brickyield.llm.toxicity import ToxicityModel
from brickyield.session import create_small_df
from corpus_pipeline import STAGES
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose

INTERNAL_COLUMNS = (
    "digest _digest _fields _key _leader _salt _hot node words key label a.b".split()
)
RESULT_COLUMNS = (
    "SCORE n_tokens token_ids component_id kept matched_words lang_pred rating".split()
)


def make_labels(docs):
    return docs.selectExpr(
        "doc_id", "doc_id % 2 AS quality", "nullif(doc_id % 3, 2) AS toxic"
    )


OPERATORS = {
    "component_id": group_near_duplicates,
    "score": lambda docs: ToxicityModel.fit(docs, make_labels(docs)).score(docs),
    "rating": lambda docs: QualityModel.fit(docs, make_labels(docs)).score(docs),
    "lang_pred": lambda docs: LanguageModel.fit(docs, steps=5).identify(docs),
    "token_ids": lambda docs: bpe.round_trip(
        docs, resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    ),
    "n_tokens": lambda docs: count_tokens(
        docs, resolve_tokenizer_path(queries.WORD_TOKENIZER)
    ),
    "matched_words": lambda docs: flag_leaks(
        docs, docs.selectExpr("0 AS item_id", "left(text, 200) AS text")
    ),
}


@pytest.fixture(params=["odd", "empty"])
def docs(request, cluster_like):
    rows = [(n, text and text.encode(), "aa") for n, text in enumerate(EDGE_CASE_TEXTS)]
    # The second text is intentionally invalid UTF-8.
    rows += [
        (None, generate_prose(0, 30).encode(), None),
        (20, b"ka\xffti\xc3", None),
        (None, None, None),
    ]
    rows += [*rows, (21, generate_prose(1, 30_000).encode(), "aa")]
    df = create_small_df(cluster_like, rows, "doc_id long, text binary, lang string")
    df = df.withColumn("text", col("text").cast("string"))
    df = df.withColumns(
        {name: lit("mine") for name in INTERNAL_COLUMNS + RESULT_COLUMNS}
    )
    return df if request.param == "odd" else df.limit(0)


def count_doc_ids(rows):
    return Counter(row.doc_id for row in rows)


@pytest.mark.parametrize("result", OPERATORS)
def test_operators_preserve_all_rows_and_passthrough_columns(docs, result):
    output_df = OPERATORS[result](docs)
    rows = output_df.collect()
    assert len({name.lower() for name in output_df.columns}) == len(output_df.columns)
    assert count_doc_ids(rows) == count_doc_ids(docs.collect())
    assert all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMNS)
    assert all(
        row[result] not in ("mine", None) for row in rows if row.doc_id is not None
    )


def test_backoff_scoring_preserves_all_rows(docs):
    assert count_doc_ids(backoff.score_documents(docs).collect()) == count_doc_ids(
        docs.collect()
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stages_do_not_modify_retained_rows(docs, small_market, name, stage):
    output_df = stage(docs.sparkSession, docs, small_market)
    output_rows = output_df.collect()
    input_rows = docs.collect()
    if name == "bpe_encoding":
        assert count_doc_ids(output_rows) == count_doc_ids(input_rows) and all(
            row.lossless for row in output_rows
        )
    else:
        assert output_df.dtypes == docs.dtypes and Counter(output_rows) <= Counter(
            input_rows
        )
        assert count_doc_ids(output_rows)[21] == count_doc_ids(input_rows)[21]
