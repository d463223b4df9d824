"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

from brickyield.llm.documents import REQUIRED_COLUMNS
from brickyield.session import create_small_df

SYLLABLES = {
    "aa": "ka ti mo ru ne sa".split(),
    "bb": "schö pf ung ber eit zü".split(),
    "cc": "ло ни ва ст ра ме".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "12 345,6 !!",
    "It's   we'll they'RE 'tis\n\n\n  end  ",
    "<|endoftext|> a  <|endoftext|><|startoftext|>'s <|endoftext",
    "Zürich İstanbul ẹ́ ΟΔΟΣ 東京タワー 한국어 한 👩‍👩‍👧   　x\x00\x1c\x85",
    "a" * 3_000,
]
# Fragments whose boundaries are most likely to expose tokenizer bugs.
_TEXT_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "　",
        "\x1c",
        "'",
        "'s",
        "'ll",
        "r",
        "e",
        "the",
        "aaa",
    ),
    *("A", "é", "́", "̣", "İ", "東", "😀", "1", "٣", "²", "!", "<|", "<|endoftext|>"),
]
tricky_texts = st.lists(
    st.sampled_from(_TEXT_FRAGMENTS) | st.text(max_size=3), max_size=40
).map("".join)


def generate_prose(seed: object, n_words: int, language: str = "aa") -> str:
    """Generate sentences of random words that are unlikely to repeat."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 6)))
        for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential ids starting at 0."""
    return create_small_df(spark, enumerate(texts), "doc_id long, text string")


def collect_in_id_order(df: DataFrame, column: str) -> list:
    return [row[1] for row in sorted(df.select("doc_id", column).collect())]


def run_corpus_sql(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in REQUIRED_COLUMNS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(query))
