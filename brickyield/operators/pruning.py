"""Predicate pushdown filters for looking up a few IDs in a large table without a full scan."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

MAX_RANGES = 64
_CELLS = 4_096


def build_range_filter(
    keys: DataFrame, column: str, max_ranges: int = MAX_RANGES
) -> Column:
    """Build a predicate that covers every integer ID in ``keys`` and excludes the widest gaps.

    Unlike a join, it is pushed down to the Parquet reader, which skips files and pages inside a
    gap. It can also match other IDs, so it must be followed by a join. Only the min and max of a
    bounded number of buckets are collected, regardless of the number of keys.
    """
    ids = keys.select(column).dropna()
    min_max_exprs = (F.min(column), F.max(column))
    min_id, max_id = ids.agg(*min_max_exprs).first()
    if min_id is None:
        return lit(False)
    bucket = expr(f"`{column}` div {(max_id - min_id) // _CELLS + 1}L")
    bounds = sorted(
        (low, high)
        for _, low, high in ids.groupBy(bucket).agg(*min_max_exprs).collect()
    )
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_indices = sorted([0, *indices_by_gap[: max_ranges - 1], len(bounds)])
    ranges = (
        (bounds[start][0], bounds[end - 1][1]) for start, end in pairwise(split_indices)
    )
    return expr(
        " OR ".join(
            f"`{column}` >= {low}L AND `{column}` <= {high}L" for low, high in ranges
        )
    )
