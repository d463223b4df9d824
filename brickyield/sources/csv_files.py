"""CSV readers and writers for files with a header row and RFC 4180 quoting."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from brickyield.session import create_small_df
from brickyield.sources.tables import MissingColumnsError

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(table: DataFrame, path: str, **options: str) -> None:
    """Write a new folder of CSV files, each with a header."""
    table.write.options(**_CSV_OPTIONS, **options).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read well-formed CSV files, failing fast if a header or field does not match the schema.

    Without a schema the types are inferred, at the cost of a second pass. Only string columns can
    contain line breaks, so a schema without them disables ``multiLine`` to keep files splittable.
    """
    reader = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST")
    if schema is None:
        return reader.csv(path, inferSchema=True, multiLine=True)
    has_strings = any(isinstance(field.dataType, StringType) for field in schema)
    return reader.csv(path, schema=schema, enforceSchema=False, multiLine=has_strings)


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema: StructType,
    aliases: Mapping[str, str] | None = None,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read well-formed CSV files by column name, allowing any column order and extra columns.

    ``aliases`` maps alternative header names to schema columns that are missing from a file, and
    ``defaults`` supplies values for missing columns. Any other missing column raises
    ``MissingColumnsError``. Files with the same header are read together.
    """
    paths_by_header = defaultdict(list)
    for uri, header in sorted(_read_headers(spark, path).collect()):
        paths_by_header[header].append(unquote(uri))

    defaults, df = defaults or {}, create_small_df(spark, [], schema)
    for header, paths in paths_by_header.items():
        names = [name.strip() for name in next(csv.reader([header]))]
        renames = {
            alias: name for alias, name in (aliases or {}).items() if name not in names
        }
        names = [renames.get(name, name) for name in names]
        if missing := [
            name for name in schema.names if name not in (*names, *defaults)
        ]:
            raise MissingColumnsError(
                f"{paths[0]} lacks {', '.join(missing)}; it has {header}"
            )
        fields_by_index = {
            names.index(field.name): field for field in schema if field.name in names
        }
        fields = [
            fields_by_index.get(i) or StructField(f"_{i}", StringType())
            for i in range(len(names))
        ]
        has_strings = any(isinstance(field.dataType, StringType) for field in fields)
        reader = spark.read.options(
            **_CSV_OPTIONS, mode="FAILFAST", multiLine=has_strings
        )
        default_cols = {
            name: lit(value) for name, value in defaults.items() if name not in names
        }
        df = df.union(
            reader.csv(paths, StructType(fields)).withColumns(default_cols).to(schema)
        )
    return df.replace(float("nan"), None)


def read_text_lines(
    spark: SparkSession, path: str, metadata_field: str = "file_name"
) -> DataFrame:
    """Read text files as rows of ``metadata_field``, a per-file sort key ``place``, and ``line``.

    Line numbers are not assigned here because large files are split across tasks.
    """
    sort_key = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("serial")
    )
    return spark.read.text(path).select(
        f"_metadata.{metadata_field}",
        sort_key.alias("place"),
        col("value").alias("line"),
    )


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return the path and first non-empty line of each file.

    The line is looked up by its numeric id, since aggregating strings would force a full sort.
    """
    first_splits_df = read_text_lines(spark, path, "file_path").filter(
        "place.file_block_start = 0"
    )
    lines_df = first_splits_df.filter("line != ''").select(
        "file_path", "place.serial", "line"
    )
    header_ids_df = lines_df.groupBy("file_path").agg(F.min("serial").alias("serial"))
    return lines_df.join(
        broadcast(header_ids_df), header_ids_df.columns, "left_semi"
    ).drop("serial")
