"""Tests that each pipeline stage removes only the bad records injected for it."""

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from brickyield.__main__ import main
from brickyield.llm.__main__ import QUERIES
from brickyield.llm.documents import resolve_tokenizer_path
from brickyield.llm.queries import BYTE_TOKENIZER
from brickyield.sources.outputs import OutputFolder
from tests.llm.support import generate_prose
from tests.support import collect_sorted_rows


def test_encodes_only_clean_documents(spark, tmp_path):
    clean = [
        (generate_prose(n, 100 + n, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    # Synthetic low-quality documents, duplicates and a benchmark item.
    low_quality = [
        (generate_prose(-n, 80).replace(" ", " ### "), "aa") for n in range(1, 21)
    ]
    duplicates = [clean[0], clean[0], (f"{clean[1][0]} Pfung.", "bb")]
    item = generate_prose("item", 25)
    other_rejects = [
        (f"{generate_prose('host', 90)} {item}", "aa"),
        ("1 2 3", "aa"),
        (None, None),
    ]
    texts, langs = zip(*clean, *low_quality, *duplicates, *other_rejects)
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts, "lang": langs},
        "labels": {"doc_id": range(30, 70), "quality": [1] * 30 + [0] * 10},
        "benchmark": {"item_id": [0], "text": [item]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")

    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    encodings = [reference_tokenizer.encode(text).ids for text, _ in clean]
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in enumerate(encodings)]
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == expected


def test_cli_writes_query_result(spark, small_market, tmp_path):
    main(
        ["token_counts", "--inputs", small_market, "--output-dir", str(tmp_path)],
        QUERIES,
    )
    assert (
        len(QUERIES) == 10
        and OutputFolder(spark, str(tmp_path)).read("result").count() == 200
    )
