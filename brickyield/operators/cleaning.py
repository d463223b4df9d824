"""Cap, subset and profile listing and target data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from brickyield.functions.numbers import get_active_caps, cap_column
from brickyield.settings import Caps

QUALITY_GRADES = (1, 2, 3)


def apply_caps(df: DataFrame, caps: Caps) -> DataFrame:
    """Clip each configured column to its cap. Missing values are replaced with the cap."""
    return df.withColumns(
        {name: cap_column(name, caps) for name in get_active_caps(caps)}
    )


def union_tables(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, storing each table's name in ``label_col``. Missing columns are null."""
    labelled = [
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def align_columns(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Restrict two DataFrames to their common columns, preserving each one's column order."""
    unmatched_cols = set(left.columns) ^ set(right.columns)
    return left.drop(*unmatched_cols), right.drop(*unmatched_cols)


def explode_sale_subsets(listings: DataFrame) -> DataFrame:
    """Return one row per listing and ``subset``: unsold, sold, and sold by quality grade."""
    is_sold = col("sold") == 1
    grade = col("interior_quality")
    subsets = array(
        when(is_sold, "sold").otherwise("unsold"),
        when(
            is_sold & grade.isin(*QUALITY_GRADES), concat(lit("sold_quality_"), grade)
        ),
    )
    return listings.filter(col("sold").isin(0, 1)).select(
        explode(array_compact(subsets)).alias("subset"), "*"
    )


def profile_numeric_columns(df: DataFrame, cap_sets: Mapping[str, Caps]) -> DataFrame:
    """Return one row per numeric column with its null count, min, max and count above each cap.

    All statistics are computed in a single pass.
    """

    def count_over_cap(name: str, caps: Caps) -> Column:
        cap = get_active_caps(caps).get(name)
        return lit(None).cast("long") if cap is None else count_if(col(name) > cap)

    def summarize_column(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("missing"),
            F.min(name).cast("double").alias("lowest"),
            F.max(name).cast("double").alias("highest"),
            *(
                count_over_cap(name, caps).alias(f"over_{label}_cap")
                for label, caps in cap_sets.items()
            ),
        )

    summaries = df.agg(array(*map(summarize_column, df.columns)).alias("summaries"))
    return summaries.select(inline("summaries"))
