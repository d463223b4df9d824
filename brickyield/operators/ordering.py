"""Row numbers, ranks and running totals that scale to tables and groups of any size.

A regular window sends an entire group to one task. These operators range-partition by the sort
order, compute within each partition, and then add an offset for the preceding partitions. The
partitions are materialized first, because Spark resamples the range bounds each time it executes a
plan. Only one summary row per partition is collected to the driver.

The sort key should be unique: rows with equal keys end up in the same partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from brickyield.operators.joins import join_lookup
from brickyield.session import get_shuffle_partitions, create_small_df
from brickyield.sources.scratch import materialize

SortOrder = Sequence[Column | str]
Positions = Callable[[int], Iterable[int]]

PARTITION_ID_COLUMN = "_slice"
_SERIAL = "_serial"
_GROUP = "_group"
_TOTALS = "_totals"
_POSITION = "_position"
# Number of quantile steps used to bound a position. Each step is ten times the sketch's error.
_STEPS = 1_000


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its row count."""

    rows: DataFrame
    size: int


def with_ordered_partitions(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add ``PARTITION_ID_COLUMN``, non-decreasing in sort order, for per-partition windows.

    Each range gets its own task; hash partitioning would assign several to some tasks.
    """
    return _range_partition(df, order).repartitionById(
        get_shuffle_partitions(df.sparkSession), PARTITION_ID_COLUMN
    )


def _range_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    return df.repartitionByRange(*order).withColumn(
        PARTITION_ID_COLUMN, spark_partition_id()
    )


def add_row_numbers(
    df: DataFrame, order: SortOrder, output_column: str, start: int = 0
) -> NumberedRows:
    """Add consecutive global row numbers in the given order, using a single sort."""
    sorted_df = _range_partition(df, order).sortWithinPartitions(*order)
    materialized = materialize(
        sorted_df.withColumn(_SERIAL, monotonically_increasing_id()), "numbered"
    )
    partition_stats = sorted(
        materialized.groupBy(PARTITION_ID_COLUMN)
        .agg(F.min(_SERIAL), count("*"))
        .collect()
    )

    offsets = [0] * (
        partition_stats[-1][PARTITION_ID_COLUMN] + 1 if partition_stats else 1
    )
    total_rows = 0
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = start + total_rows - first_row_id
        total_rows += row_count
    offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{PARTITION_ID_COLUMN}]"
    )
    return NumberedRows(
        materialized.withColumn(output_column, col(_SERIAL) + offset).drop(
            PARTITION_ID_COLUMN, _SERIAL
        ),
        total_rows,
    )


def with_running_totals(
    df: DataFrame,
    order: SortOrder,
    totals: Mapping[str, Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry of ``totals``.

    The summed values must not be null.
    """
    partition_window = Window.partitionBy(PARTITION_ID_COLUMN, *by).orderBy(*order)
    cumulative_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_totals = {
        name: F.sum(value).over(cumulative_window) for name, value in totals.items()
    }
    materialized = materialize(
        with_ordered_partitions(df, [*by, *order]).withColumns(
            {**local_totals, _SERIAL: row_number().over(partition_window)}
        ),
        "running",
    )
    grouped = materialized.withColumn(_GROUP, struct(*by) if by else lit(0))
    offsets = _compute_partition_offsets(grouped, list(totals))
    if offsets is None:
        return materialized.drop(PARTITION_ID_COLUMN, _SERIAL)

    global_totals = {
        name: (col(name) + coalesce(col(_TOTALS)[name], lit(0))).cast(
            materialized.schema[name].dataType
        )
        for name in totals
    }
    adjusted = grouped.join(
        broadcast(offsets), [PARTITION_ID_COLUMN, _GROUP], "left"
    ).withColumns(global_totals)
    return adjusted.select(materialized.drop(PARTITION_ID_COLUMN, _SERIAL).columns)


def _compute_partition_offsets(
    grouped: DataFrame, total_columns: list[str]
) -> DataFrame | None:
    """Compute the totals carried into each partition from the preceding ones.

    Only the last group in a partition can continue into the next.
    """
    last_row = F.max(struct(_GROUP, _SERIAL, struct(*total_columns).alias(_TOTALS)))
    last_rows = grouped.groupBy(PARTITION_ID_COLUMN).agg(
        last_row[_GROUP].alias(_GROUP), last_row[_TOTALS].alias(_TOTALS)
    )
    offsets, prev_group, prev_totals = [], None, None
    for partition_id, group, totals in sorted(
        last_rows.collect(), key=lambda row: row[PARTITION_ID_COLUMN]
    ):
        if prev_totals is not None:
            offsets.append((partition_id, prev_group, prev_totals))
            if group == prev_group:
                totals = [
                    total + offset
                    for total, offset in zip(totals, prev_totals, strict=True)
                ]
        prev_group, prev_totals = group, tuple(totals)
    return (
        create_small_df(grouped.sparkSession, offsets, last_rows.schema)
        if offsets
        else None
    )


def find_keys_at_positions(
    df: DataFrame, key: Column, positions: Positions
) -> list[Row]:
    """Return the exact keys at a few positions in ascending order, without a full sort.

    ``key`` is a struct whose first field is numeric; rows where that field is null are ignored.
    ``positions`` maps the row count to the requested zero-based positions; out-of-range positions
    are skipped.
    """
    return find_keys_at_positions_batch(df, [(key, positions)])[0]


def find_keys_at_positions_batch(
    df: DataFrame, searches: Sequence[tuple[Column, Positions]]
) -> list[list[Row]]:
    """Like ``find_keys_at_positions``, but for several keys in two passes overall.

    A quantile sketch bounds the value at each position. Rows outside the bounds are only counted.
    """
    keys_df = df.select(*(key.alias(f"key{i}") for i, (key, _) in enumerate(searches)))
    sort_values = [
        col(field.name)[field.dataType.names[0]].cast("double")
        for field in keys_df.schema
    ]
    exploded = keys_df.select(
        "*", posexplode(array(*sort_values)).alias("search", "lead")
    )
    exploded = exploded.dropna(subset="lead")
    search_id = col("search")
    sort_value = col("lead")
    probabilities = expr(
        f"array({', '.join(f'{step / _STEPS}D' for step in range(_STEPS + 1))})"
    )
    sketch = percentile_approx(sort_value, probabilities, 10 * _STEPS)

    targets = []
    is_candidate = lit(False)
    gap_id = lit(0)
    for i, row_count, quantiles in (
        exploded.groupBy(search_id).agg(count("*"), sketch).collect()
    ):
        for position in (
            pos for pos in searches[i][1](row_count) if 0 <= pos < row_count
        ):
            low = quantiles[max(position * _STEPS // row_count - 1, 0)]
            high = quantiles[min((position + 1) * _STEPS // row_count + 2, _STEPS)]
            is_candidate |= (search_id == i) & sort_value.between(low, high)
            gap_id += ((search_id == i) & (sort_value > high)).cast("int")
            targets.append((i, position))
    if not targets:
        return [[] for _ in searches]

    search_keys = [
        when(search_id == i, col(name)) for i, name in enumerate(keys_df.columns)
    ]
    key = when(is_candidate, struct(*search_keys))
    buckets = exploded.groupBy(search_id, gap_id.alias("gap"), key.alias("key")).agg(
        F.min(sort_value).alias("lead"), count("*").alias("rows")
    )
    cumulative_counts = with_running_totals(
        buckets, ["lead", "key"], {"so_far": "rows"}, ["search"]
    )
    target_array = expr(
        f"array({', '.join(f'array({i}L, {position}L)' for i, position in targets)})"
    )
    matches = cumulative_counts.withColumn("asked", explode(target_array)).filter(
        "asked[0] = search AND asked[1] >= so_far - rows AND asked[1] < so_far"
    )
    key_by_target = {
        tuple(target): keys[target[0]]
        for target, keys in matches.select("asked", "key").collect()
    }
    return [
        [key_by_target[target] for target in targets if target[0] == i]
        for i in range(len(searches))
    ]


def with_rank(
    df: DataFrame,
    column: str,
    output_column: str,
    *,
    spread_by: Sequence[str],
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Rank rows from 1 within each group. Ties share a rank and leave a gap; nulls come last.

    Only distinct values are sorted, so a heavily skewed value adds no extra cost.
    """
    value_counts = df.groupBy(*by, column).agg(count("*").alias("_ties"))
    order = desc_nulls_last(column) if descending else asc_nulls_last(column)
    ranks = with_running_totals(
        value_counts, [order], {output_column: "_ties"}, by
    ).withColumn(output_column, col(output_column) - col("_ties") + 1)
    return join_lookup(
        df, ranks, [*by, column], spread_by=spread_by, weight="_ties", null_safe=True
    ).drop("_ties")


def with_lag_columns(
    df: DataFrame, order: SortOrder, lag_columns: Mapping[str, str]
) -> DataFrame:
    """Add values from the previous row; ``lag_columns`` maps each new column to its source."""
    numbered = add_row_numbers(df, order, _POSITION).rows
    lagged = numbered.select(
        (col(_POSITION) + 1).alias(_POSITION),
        *(col(source).alias(name) for name, source in lag_columns.items()),
    )
    return numbered.join(lagged, _POSITION, "left").drop(_POSITION)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    For small ``n``, Spark applies the limit within each input partition before the shuffle. Above
    its window group limit threshold, rows are numbered using range partitions instead.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = with_running_totals(df, order, {rank_column: lit(1)}, by)
        return numbered.filter(col(rank_column) <= n).withColumn(
            rank_column, col(rank_column).cast("int")
        )
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= n)


def get_last_per_key(
    df: DataFrame, key_columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key in sort order. Partial aggregation reduces hot keys early."""
    value_columns = [name for name in df.columns if name not in key_columns]
    last_row = max_by(struct(*value_columns), struct(*order))
    return (
        df.groupBy(*key_columns)
        .agg(last_row.alias("_last"))
        .select(*key_columns, "_last.*")
    )


def exact_medians(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    output_column: str,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Compute each group's median of non-null values, averaging the middle two for an even count."""
    non_null_df = df.filter(col(column).isNotNull()).select(*by, column, *tiebreakers)
    numbered = add_row_numbers(non_null_df, [*by, column, *tiebreakers], _POSITION).rows
    endpoint_sums = numbered.groupBy(*by).agg(
        (F.min(_POSITION) + F.max(_POSITION)).alias("_ends")
    )
    median_positions = endpoint_sums.selectExpr(
        f"explode(array(_ends div 2, (_ends + 1) div 2)) AS {_POSITION}"
    )
    return (
        numbered.join(median_positions, _POSITION)
        .groupBy(*by)
        .agg(avg(column).alias(output_column))
    )
