"""Tests that encoding, decoding and token counts match the tokenizers library."""

import json
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from brickyield.llm import bpe, queries
from brickyield.llm.documents import resolve_tokenizer_path
from brickyield.llm.token_counts import ChunkEncoder, count_tokens
from brickyield.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    generate_prose,
    tricky_texts,
)
from tests.support import collect_sorted_rows

BYTES = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
WORDS = resolve_tokenizer_path(queries.WORD_TOKENIZER)
REFERENCE_TOKENIZERS = {path: Tokenizer.from_file(path) for path in (BYTES, WORDS)}


def reference_token_ids(path, text):
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


def read_corpus_texts(data_dir):
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(Path(BYTES).read_text(encoding="utf-8"))


@pytest.fixture(scope="module", params=[BYTES, WORDS], ids=["bytes", "words"])
def counting(request):
    return request.param, ChunkEncoder(Path(request.param).read_text(encoding="utf-8"))


def test_trie_branches_at_longest_common_prefix():
    words = [b"\0", b"\0\0", b"a", b"abc", b"abd", b"b"]
    assert [prefix_len for prefix_len, _ in bpe.iter_trie_branches(words)] == [
        0,
        1,
        0,
        1,
        2,
        0,
    ]


@settings(max_examples=600, deadline=None, derandomize=True)
@given(texts=st.lists(tricky_texts, min_size=1, max_size=4))
def test_encoding_matches_reference_and_round_trips(codec, texts):
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == [reference_token_ids(BYTES, text) for text in texts]
    assert codec.decode(encoded).to_pylist() == texts


def test_full_vocabulary_and_random_sequences_match_reference(codec):
    rng = random.Random(0)
    sequences = [[token] for token in range(50_257)]
    sequences += [
        rng.choices(range(limit), k=6) for limit in (256, 50_257) for _ in range(2_000)
    ]
    texts = codec.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert texts.to_pylist() == [
        REFERENCE_TOKENIZERS[BYTES].decode(ids, False) for ids in sequences
    ]
    assert codec.encode(texts).to_pylist() == [
        reference_token_ids(BYTES, t) for t in texts.to_pylist()
    ]


def test_edge_case_and_long_texts_round_trip_in_spark(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 100_000, "bb"), "ab" * 100_000]
    encoded = bpe.encode(documents(spark, texts), BYTES)
    assert collect_in_id_order(encoded, "token_ids") == [
        reference_token_ids(BYTES, text) for text in texts
    ]
    assert collect_in_id_order(bpe.decode(encoded, BYTES), "decoded") == [
        text or "" for text in texts
    ]


def test_decode_skips_null_and_unknown_token_ids(spark):
    rows = enumerate([None, [], [64, None, -1, 10**6, 65]])
    encoded = create_small_df(spark, rows, "doc_id long, token_ids array<int>")
    assert collect_in_id_order(bpe.decode(encoded, BYTES), "decoded") == ["", "", "ab"]


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), WORDS)
    no_regex_config = json.loads(Path(BYTES).read_text(encoding="utf-8"))
    no_regex_config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(no_regex_config))
    with pytest.raises(ValueError, match="independently"):
        count_tokens(documents(spark, []), str(tmp_path / "unsplit.json"))


@settings(max_examples=400, deadline=None, derandomize=True)
@given(texts=st.lists(tricky_texts, min_size=1, max_size=4))
def test_per_word_token_counting_matches_reference(counting, texts):
    path, encoder = counting
    counts = encoder.count(pa.array(texts))["n_tokens"]
    assert counts.tolist() == [len(reference_token_ids(path, text)) for text in texts]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(parts=st.lists(tricky_texts, min_size=6, max_size=6))
def test_merging_at_any_shared_stable_boundary_gives_exact_count(counting, parts):
    path, encoder = counting
    text = "".join(parts)
    start, end = len(text) // 5, len(text) * 4 // 5
    _, left_offsets, left_prefix_counts = encoder.stable_boundaries(text[:end])
    right_total, right_offsets, right_prefix_counts = encoder.stable_boundaries(
        text[start:]
    )
    suffix_counts = dict(zip(right_offsets + start, right_total - right_prefix_counts))
    totals = {
        count + suffix_counts[pos]
        for pos, count in zip(left_offsets, left_prefix_counts)
        if pos in suffix_counts
    }
    assert totals <= {len(reference_token_ids(path, text))}


def test_chunks_are_merged_and_extended_when_misaligned(cluster_like, counting):
    path, _ = counting
    unaligned = [
        f"{generate_prose(1, 90)} {gap} {generate_prose(2, 90)}"
        for gap in ("x" * 2_500, " " * 900)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(EDGE_CASE_TEXTS[2:-1]) * 40,
        *unaligned,
        *[generate_prose(3, 5_000)] * 2,
    ]
    texts += [generate_prose(4, 200)[:size] for size in (299, 300, 301, 500, 501)]
    counts_df = count_tokens(
        documents(cluster_like, texts), path, chunk_chars=300, overlap_chars=100
    )
    assert collect_in_id_order(counts_df, "n_tokens") == [
        len(reference_token_ids(path, text)) for text in texts
    ]


def test_bpe_round_trip_query_matches_reference(spark, small_market):
    expected = []
    for doc_id, text in enumerate(read_corpus_texts(small_market)):
        ids = reference_token_ids(BYTES, text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(queries.bpe_round_trip(spark, small_market)) == expected


def test_token_counts_query_matches_reference(spark, medium_market):
    sizes = [
        (len(t.encode()), len(reference_token_ids(WORDS, t)))
        for t in read_corpus_texts(medium_market)
    ]
    expected = [(doc_id, *size, size[1] > 2_048) for doc_id, size in enumerate(sizes)]
    assert collect_sorted_rows(queries.token_counts(spark, medium_market)) == expected
