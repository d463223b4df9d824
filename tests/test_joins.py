"""Test that lookup joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import bit_xor, count, lit, spark_partition_id, xxhash64

from brickyield.operators.encoding import with_estimate
from brickyield.operators.joins import join_lookup
from brickyield.operators.locations import join_addresses
from tests.support import collect_sorted_rows, session_settings


def make_skewed_join_inputs(spark):
    """Create fact and lookup DataFrames. A third of fact keys are +/-0.0 and a third are null."""
    key_expr = "CASE id % 6 WHEN 0 THEN 0D WHEN 1 THEN -0D WHEN 2 THEN id % 500 WHEN 3 THEN id END"
    df = spark.range(30_000).selectExpr("id AS unit_id", f"{key_expr} AS key")
    lookup = spark.range(402).selectExpr(
        "nullif(double(id % 400), 7) AS key", "id AS entry"
    )
    return df, lookup


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(cluster_like, how):
    df, lookup = make_skewed_join_inputs(cluster_like)
    expected = df.join(lookup, "key", how)
    assert collect_sorted_rows(
        join_lookup(df, lookup, ["key"], how)
    ) == collect_sorted_rows(expected)


def test_null_safe_join_matches_null_keys(cluster_like):
    df, lookup = make_skewed_join_inputs(cluster_like)
    expected = df.join(lookup, df.key.eqNullSafe(lookup.key))
    actual = join_lookup(df, lookup, ["key"], null_safe=True)
    assert collect_sorted_rows(actual, "unit_id", "entry") == collect_sorted_rows(
        expected, "unit_id", "entry"
    )


def test_join_keys_may_differ_in_integer_width_and_nullability(cluster_like):
    df = cluster_like.range(3000).selectExpr(
        "id AS unit_id", "struct(1 AS part) AS key"
    )
    lookup = cluster_like.range(3).selectExpr("struct(nullif(id, 0) AS part) AS key")
    assert join_lookup(df, lookup, ["key"]).count() == 3000


def test_hot_and_null_keys_are_balanced_across_partitions(cluster_like):
    df, lookup = make_skewed_join_inputs(cluster_like)
    joined = join_lookup(df, lookup.dropDuplicates(["key"]), ["key"], "left")
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 5 and max(partition_sizes) < 1.4 * 30_000 / 5


@pytest.mark.parametrize("units_on_pin", [3, 27, 4_000])
def test_skewed_address_coordinates_are_split_across_partitions(
    cluster_like, units_on_pin
):
    units = cluster_like.range(24_000).selectExpr(
        "id AS unit_id", f"if(id < {units_on_pin}, 0D, 1000 + id % 2000) AS latitude"
    )
    addresses = cluster_like.range(3_000).selectExpr(
        "id AS place_id",
        "if(id < 1000, 0D, id) AS latitude",
        "string(id) AS neighborhood",
    )
    units, addresses = (
        df.withColumn("longitude", lit(1.0)) for df in (units, addresses)
    )
    checksum = count("*"), bit_xor(xxhash64("unit_id", "place_id", "neighborhood"))
    with session_settings(cluster_like, {"spark.sql.shuffle.partitions": "48"}):
        joined = join_addresses(units, addresses)
        partition_sizes = [
            size for _, size in joined.groupBy(spark_partition_id()).count().collect()
        ]
        assert (
            joined.agg(*checksum).first()
            == units.join(addresses, "latitude").agg(*checksum).first()
        )
    assert max(partition_sizes) < 3 * sum(partition_sizes) / 48


def test_temporary_columns_do_not_collide_with_input_columns(cluster_like):
    df, lookup = make_skewed_join_inputs(cluster_like)
    df = df.withColumns(
        {name: lit(name) for name in ("_salt", "_hot", "_null_safe_key")}
    )
    joined = join_lookup(df, lookup, ["key"], null_safe=True)
    assert joined.columns == [*df.columns, "entry"]


def test_lookup_is_broadcast_only_within_size_threshold(spark, capsys):
    df = spark.range(10**8).selectExpr("id AS unit_id", "id")
    for size, strategy in [(10, "BroadcastHashJoin"), (2 * 10**6, "SortMergeJoin")]:
        lookup = spark.range(size).withColumn("rows", lit(1))
        join_lookup(df, lookup, ["id"], weight="rows").explain()
        assert strategy in capsys.readouterr().out


def test_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        join_lookup(*make_skewed_join_inputs(spark), ["key"], "full")


def test_address_and_appraisal_joins_avoid_sort_within_hash_join_limit(
    cluster_like, monkeypatch
):
    df, lookup = make_skewed_join_inputs(cluster_like)
    coord_exprs = ["key AS latitude", "key + 1 AS longitude"]
    units = df.selectExpr("unit_id", *coord_exprs)
    addresses = lookup.selectExpr(
        "entry AS place_id", *coord_exprs, "string(entry) AS neighborhood"
    )
    appraisals = cluster_like.range(9000).selectExpr(
        "id * 5 AS unit_id", "id AS point_estimate"
    )
    expected = units.join(addresses, ["latitude", "longitude"]).join(
        appraisals, "unit_id", "left"
    )

    actual = with_estimate(join_addresses(units, addresses), appraisals)
    assert "Sort" not in actual._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected, *actual.columns)

    monkeypatch.setattr("brickyield.operators.joins.HASHED_BYTES_PER_TASK", 100)
    assert (
        "SortMergeJoin"
        in join_addresses(units, addresses)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
