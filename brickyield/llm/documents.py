"""Corpus table readers and column expressions shared by all text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

from brickyield.llm.arrays import CHUNK_BYTES, iter_text_chunks
from brickyield.operators.columns import unique_column_name
from brickyield.operators.joins import join_lookup
from brickyield.sources.tables import require_columns

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id",),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
}

# Maps a chunk of texts to named arrays, each with one element per text.
TextTransform = Callable[[pa.Array], Mapping[str, Any]]
Built = TypeVar("Built")


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns, validating that the required ones are present."""
    table = spark.read.parquet(f"{corpus_dir}/{name}.parquet")
    require_columns(table, REQUIRED_COLUMNS[name], f"Table {name} in {corpus_dir}")
    return table


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_digest() -> Column:
    """Return a 128-bit content hash that identifies a text even if ids are duplicated or null."""
    return unhex(substring(sha2(sanitized_text(), 256), 1, 32))


def map_texts(
    make_transform: Callable[[], TextTransform],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a struct per text with an Arrow UDF. Each task calls ``make_transform`` once."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in iter_text_chunks(batches, chunk_bytes):
            yield pa.record_batch(dict(transform(texts))).to_struct_array()
        pa.default_memory_pool().release_unused()

    return arrow_udf(transform_batches, schema)(sanitized_text())


def cache_per_worker(
    spark: SparkSession, build: Callable[[str], Built], definition: str
) -> Callable[[], Built]:
    """Return a getter that caches ``build(definition)`` per Python worker, across its tasks."""
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["definition"])
        return broadcast.value["built"]

    return get_or_build


def join_by_digest(
    docs: DataFrame, lookup: DataFrame, how: str = "inner", weight: str | None = None
) -> DataFrame:
    """Join documents to a lookup table on ``digest``, salting keys of heavily duplicated texts."""
    join_key = unique_column_name("_digest", docs, lookup)
    keyed = docs.withColumn(join_key, text_digest())
    lookup = lookup.withColumnRenamed("digest", join_key)
    if how in ("inner", "left"):
        keyed = keyed.drop(*lookup.drop(join_key).columns)
    joined = join_lookup(
        keyed, lookup, [join_key], how, spread_by=["doc_id"], weight=weight
    )
    return joined.drop(join_key)
