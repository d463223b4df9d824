"""Tests for ordering operators against Spark window functions, with groups spanning partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    desc,
    desc_nulls_last,
    median,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from brickyield.operators import ordering
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def skewed(cluster_like):
    """Return a DataFrame where half the rows have a null group key and a third share one amount."""
    return cluster_like.range(0, 3000, numPartitions=7).selectExpr(
        "id",
        "IF(id % 2 = 0, NULL, string(id % 101)) AS name",
        "CASE WHEN id % 3 = 0 THEN 1D WHEN id % 17 > 0 THEN hash(id) % 400 / 8 END AS amount",
    )


def test_add_row_numbers(skewed):
    order_by = [desc_nulls_last("amount"), "id"]
    numbered_df, row_count = ordering.add_row_numbers(
        skewed, order_by, "place", start=1
    )
    sorted_ids = [row.id for row in skewed.orderBy(order_by).collect()]
    assert row_count == 3000
    assert collect_sorted_rows(numbered_df, "place", "id") == list(
        enumerate(sorted_ids, start=1)
    )


@pytest.mark.parametrize("by", [[], ["name"]])
def test_with_running_totals(skewed, by):
    totals = {
        "sum": zeroifnull("amount"),
        "wide": F.col("id").cast("decimal(28,0)") * 10**17,
    }
    window = Window.partitionBy(*by).orderBy(desc("id"))
    expected_df = skewed.withColumns(
        {name: F.sum(col).over(window) for name, col in totals.items()}
    )
    result_df = ordering.with_running_totals(skewed, [desc("id")], totals, by)
    assert_same_rows(result_df, expected_df.toArrow())


@pytest.mark.parametrize(("by", "descending"), [([], False), (["name"], True)])
def test_with_rank(skewed, by, descending):
    order_by = desc_nulls_last("amount") if descending else asc_nulls_last("amount")
    expected_df = skewed.withColumn(
        "rank", F.rank().over(Window.partitionBy(*by).orderBy(order_by))
    )
    result_df = ordering.with_rank(
        skewed, "amount", "rank", by=by, descending=descending, spread_by=["id"]
    )
    assert_same_rows(result_df, expected_df.toArrow())


@pytest.mark.parametrize("size", [1, 2, 7, 999, 200_000])
def test_find_keys_at_positions(cluster_like, size):
    """Check lookups with leading sort keys too close to distinguish as doubles, a third tied."""
    leading_key_expr = f"{2**60} + IF(id % 3 = 0, 0, hash(id) div 1000) AS lead"
    df = cluster_like.range(0, size, numPartitions=16).selectExpr(
        leading_key_expr, "id"
    )
    positions = [size - 1, *(size * step // 17 for step in range(17))]
    actual = ordering.find_keys_at_positions(
        df, struct("lead", "id"), lambda n: [-1, *positions, n]
    )
    sorted_rows = collect_sorted_rows(df)
    assert actual == [sorted_rows[position] for position in positions]


def test_with_lag_columns(skewed):
    result_df = ordering.with_lag_columns(skewed, ["id"], {"before": "id"})
    assert collect_sorted_rows(result_df, "id", "before") == [
        (n, n - 1 if n else None) for n in range(3000)
    ]


def test_exact_medians(skewed):
    expected_df = skewed.groupBy("name").agg(median("amount").alias("middle"))
    result_df = ordering.exact_medians(skewed, ["name"], "amount", "middle", ["id"])
    assert_same_rows(result_df, expected_df.toArrow())


def test_window_over_ordered_partitions_uses_one_task_per_partition(skewed):
    window = Window.partitionBy(ordering.PARTITION_ID_COLUMN, "name").orderBy("id")
    numbered_df = ordering.with_ordered_partitions(skewed, ["name", "id"]).withColumn(
        "n", row_number().over(window)
    )
    rows = numbered_df.select(
        ordering.PARTITION_ID_COLUMN, spark_partition_id(), "n"
    ).collect()
    assert {row[:2] for row in rows} == {
        (partition_id, partition_id) for partition_id in range(5)
    }


def test_top_n_per_group_numbers_across_partitions_for_large_n(skewed):
    rank = row_number().over(Window.partitionBy("name").orderBy("id"))
    expected_df = skewed.withColumn("rank", rank).filter("rank <= 1001")
    result_df = ordering.top_n_per_group(skewed, ["name"], ["id"], 1001, "rank")
    assert_same_rows(result_df, expected_df.toArrow())


def test_top_n_per_group_applies_limit_before_shuffle(skewed, capsys):
    ordering.top_n_per_group(skewed, ["name"], ["id"], 3, "rank").explain()
    assert "3, Partial" in capsys.readouterr().out
