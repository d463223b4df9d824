"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing
``labels`` and ``benchmark``. All stages but the last filter rows and leave the columns unchanged.
Every stage accepts null values, duplicate rows, extra columns and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from brickyield.llm import bpe
from brickyield.llm.decontamination import drop_leaks
from brickyield.llm.documents import (
    read_corpus_table,
    resolve_tokenizer_path,
    sanitized_text,
)
from brickyield.llm.language import LanguageModel
from brickyield.llm.near_duplicates import drop_near_duplicates
from brickyield.llm.quality import QualityModel
from brickyield.llm.queries import BYTE_TOKENIZER
from brickyield.sources.scratch import materialize, scratch_iterations


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or are mostly in scripts absent from the corpus.

    A text in an unknown language is kept if its script appears in the labelled corpus.
    """
    model = LanguageModel.fit(read_corpus_table(spark, sf_dir, "documents"))
    return model.keep_identified(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lowest-scoring quantile. Keep all rows if either class has no labelled examples."""
    corpus, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return QualityModel.fit(corpus, labels, population=docs).keep_accepted(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the lowest id."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that contain a benchmark item. Null and empty texts are kept."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and flag lossless round trips. Null texts yield no tokens."""
    return bpe.round_trip(
        docs.select("doc_id", "text"), resolve_tokenizer_path(BYTE_TOKENIZER)
    ).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == sanitized_text()).alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for (name, stage), _ in zip(STAGES, scratch_iterations()):
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
