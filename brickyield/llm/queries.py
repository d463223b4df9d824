"""Queries that run each operator on a full corpus table and return a compact result per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from brickyield.llm import backoff, bpe
from brickyield.llm.decontamination import flag_leaks
from brickyield.llm.documents import read_corpus_table, resolve_tokenizer_path
from brickyield.llm.language import LanguageModel
from brickyield.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from brickyield.llm.quality import SCORE_AT_THRESHOLD, QualityModel
from brickyield.llm.resharding import Shards, row_size
from brickyield.llm.token_counts import count_tokens
from brickyield.llm.toxicity import ToxicityModel
from brickyield.llm.vector_search import ApproximationFile, to_fixed_point

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.7
CONTEXT_TOKENS = 2_048
SHARD_COUNT = 16


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents at 80% word-bigram Jaccard similarity and flag one to keep per group."""
    groups = group_near_duplicates(
        _read_texts(spark, sf_dir), SimilarityConfig(shingle_words=2)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by fixed-point inner product."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select("vec_id", to_fixed_point("embedding").alias("vector"))
    return ApproximationFile.build(vectors).search(
        vectors.filter("vec_id % 100 = 0"), k=10
    )


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels from training."""
    docs = _read_texts(spark, sf_dir)
    held_out = _in_fold(1, of=3)
    model = ToxicityModel.fit(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return _apply_threshold(model.score(docs), held_out, TOXICITY_THRESHOLD)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded = bpe.round_trip(
        _read_texts(spark, sf_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for quality, holding out a fifth of the labels from training."""
    docs = _read_texts(spark, sf_dir)
    held_out = _in_fold(0, of=5)
    model = QualityModel.fit(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return _apply_threshold(model.score(docs), held_out, SCORE_AT_THRESHOLD)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    return count_tokens(
        _read_texts(spark, sf_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def even_shards(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reshard the documents into 16 shards of equal byte size and return the row assignments."""
    source_shards = Shards.of_files(spark, f"{sf_dir}/documents.parquet")
    return (
        source_shards.reshard(SHARD_COUNT, output_dir, unite_copies=True)
        .read()
        .select(
            "doc_id",
            row_size().alias("size"),
            crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
            lit("bytes").alias("law"),
            *("shard", "slot"),
            lit(None).cast("int").alias("grown_shard"),
        )
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different values."""
    flagged = flag_leaks(
        _read_texts(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "leaked_items", "matched_words")


def backoff_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a leave-one-out word trigram model of the corpus."""
    return backoff.score_documents(_read_texts(spark, sf_dir))


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _apply_threshold(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
