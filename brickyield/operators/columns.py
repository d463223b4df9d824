"""Helpers for adding temporary columns to DataFrames without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix ``name`` with underscores until it matches no existing column, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once and add its fields as columns, replacing those of the same names."""
    temp_col = unique_column_name("_fields", df)
    with_struct = df.withColumn(temp_col, struct)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)
