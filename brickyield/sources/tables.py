"""Batch and streaming readers that validate input tables against their declared schemas."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from brickyield.sources.schemas import SCHEMAS

# Either a folder containing ``<table>.parquet`` for each table, or a mapping from table name to a
# path or a DataFrame from any source. NaN values in DataFrame inputs are treated as null.
Inputs = str | Mapping[str, str | DataFrame]

STREAM_BATCH_BYTES = 8 * 1024**3


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, required_cols: Iterable[str], description: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that are missing."""
    actual_cols = df.columns
    missing = [name for name in required_cols if name not in actual_cols]
    if missing:
        raise MissingColumnsError(
            f"{description} lacks {', '.join(missing)}; its columns are {', '.join(actual_cols)}"
        )


def read_table(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read an input table with exactly the columns of its declared schema."""
    source = _get_validated_source(spark, inputs, name)
    if isinstance(source, DataFrame):
        return source
    return spark.read.schema(SCHEMAS[name]).parquet(source)


def stream_table(
    spark: SparkSession,
    inputs: Inputs,
    name: str,
    batch_bytes: int = STREAM_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a file stream, oldest files first, in size-limited micro-batches."""
    source = _get_validated_source(spark, inputs, name)
    if isinstance(source, DataFrame):
        return source
    # The streaming file source rejects a single file path, but accepts a glob that matches one.
    parent, basename = posixpath.split(source.rstrip("/"))
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(posixpath.join(parent, f"{{{basename}}}"))


def _get_validated_source(
    spark: SparkSession, inputs: Inputs, name: str
) -> str | DataFrame:
    """Validate a table's columns and return its path, or its DataFrame cast to the schema.

    Validation comes first because the Parquet reader silently fills missing columns with nulls.
    """
    source = inputs[name] if isinstance(inputs, Mapping) else f"{inputs}/{name}.parquet"
    schema = SCHEMAS[name]
    if isinstance(source, DataFrame):
        require_columns(source, schema.names, f"Table {name}")
        double_cols = [field.name for field in schema if field.dataType == DoubleType()]
        return source.to(schema).replace(float("nan"), None, double_cols)
    require_columns(
        spark.read.parquet(str(source)), schema.names, f"Table {name} at {source}"
    )
    return str(source)
