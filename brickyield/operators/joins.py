"""Lookup joins that handle key skew on either side by broadcasting or salting."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from brickyield.operators.columns import unique_column_name
from brickyield.session import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
    create_small_df,
)

# Sampling is only used to detect hot keys. The join itself always processes every row.
HOT_KEY_SAMPLE, LOOKUP_SAMPLE = 0.02, 0.2
# A hot key is split into salt buckets of at most this fraction of an average task's rows.
SALT_BUCKET_TASK_FRACTION = 0.1
# Maximum lookup size per task for a shuffled hash join, since the hash table cannot spill.
HASHED_BYTES_PER_TASK = 64 * 1024**2


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = ("unit_id",),
    weight: str | None = None,
    null_safe: bool = False,
    repeated_keys: bool = False,
    tasks: int | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join a DataFrame with potentially skewed join keys to a lookup table of any size.

    A lookup within the session's broadcast threshold is broadcast. Otherwise the join is shuffled,
    hot keys are salted with a hash of ``spread_by``, and only those keys' lookup rows are
    replicated. The hash keeps the salt deterministic across task retries.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``weight`` names a lookup
    column with precomputed row counts per key, which saves a pass over ``df``.

    ``repeated_keys`` is for inner joins to a lookup that may have heavily duplicated keys. Keys
    are then sized by their match count. For each hot key, the larger side is salted and the
    other is replicated.

    ``tasks`` is for inputs whose size Spark underestimates, such as exploded rows. ``df`` is then
    never broadcast, and a shuffle join runs in exactly that many tasks.

    ``hashed`` is for inputs with far more rows than the lookup. If the lookup's partitions are
    small enough, a shuffled hash join is used, so ``df`` is neither sorted nor spilled.
    """
    if how != "inner" and (
        repeated_keys or how not in ("left", "left_semi", "left_anti")
    ):
        raise ValueError(f"This lookup cannot be joined with how={how!r}")
    on, temp_columns = list(on), []
    if null_safe:
        # Structs are equal if their fields are equal or both null.
        struct_key = unique_column_name("_null_safe_key", df, lookup)
        df = df.withColumn(struct_key, struct(*on))
        lookup = lookup.withColumn(struct_key, struct(*on)).drop(*on)
        on = temp_columns = [struct_key]
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), on, how).drop(*temp_columns)

    # Hot keys are identified by their hash. A collision only causes unnecessary salting.
    schema = df.schema.toNullable()
    key_hash = xxhash64(*(col(name).try_cast(schema[name].dataType) for name in on))
    num_partitions = tasks or get_shuffle_partitions(df.sparkSession)
    total_buckets = int(num_partitions / SALT_BUCKET_TASK_FRACTION)
    hot_keys = _find_hot_keys(
        _estimate_key_counts(df, lookup, key_hash, weight, repeated_keys), total_buckets
    )

    hot, salt = (unique_column_name(name, df, lookup) for name in ("_hot", "_salt"))
    hot_keys = broadcast(hot_keys.select(struct("*").alias(hot)))
    buckets = coalesce(col(hot)["pieces"], lit(1))
    split_lookup = col(hot)["deals_lookup"]
    # Null keys never match, but without salting they would all go to the same partition.
    is_null_key = reduce(operator.or_, map(isnull, on))
    row_salt = pmod(
        xxhash64(*spread_by), when(is_null_key, total_buckets).otherwise(buckets)
    )
    lookup_salts = all_salts = sequence(lit(0), buckets - 1)
    if repeated_keys:
        row_salt = explode(when(split_lookup, all_salts).otherwise(array(row_salt)))
        lookup_row_salt = pmod(xxhash64(*lookup.columns), buckets)
        lookup_salts = when(split_lookup, array(lookup_row_salt)).otherwise(all_salts)
    left, right = (
        side.join(hot_keys, key_hash == col(hot)["key"], "left")
        .withColumn(salt, salts)
        .drop(hot)
        for side, salts in ((df, row_salt), (lookup, explode(lookup_salts)))
    )
    if tasks is not None:
        left, right = (
            side.repartition(tasks, *on, salt).hint("merge") for side in (left, right)
        )
    elif (
        hashed and estimate_size_bytes(lookup) <= HASHED_BYTES_PER_TASK * num_partitions
    ):
        right = right.hint("shuffle_hash")
    return left.join(right, [*on, salt], how).drop(salt, *temp_columns)


def _estimate_key_counts(
    df: DataFrame,
    lookup: DataFrame,
    key_hash: Column,
    weight: str | None,
    repeated_keys: bool,
) -> DataFrame:
    """Estimate the input ``rows`` per key, and the lookup ``entries`` where those are counted."""
    if weight is not None:
        per_key = lookup.groupBy(key_hash.alias("key"))
        return per_key.agg(F.max(weight).alias("rows"), count("*").alias("entries"))
    samples = df.select(key_hash.alias("key")).sample(HOT_KEY_SAMPLE, 0)
    samples = samples.withColumns({"rows": lit(1 / HOT_KEY_SAMPLE), "seen": lit(0)})
    if repeated_keys:
        lookup_keys = lookup.select(key_hash.alias("key")).sample(LOOKUP_SAMPLE, 0)
        samples = samples.unionByName(
            lookup_keys.withColumns({"rows": lit(0), "seen": lit(1)})
        )
    # The first sampled occurrence only shows that the key exists, so it is not scaled up.
    lookup_count = 1 + (F.sum("seen") - 1) / LOOKUP_SAMPLE
    return samples.groupBy("key").agg(
        F.sum("rows").alias("rows"), lookup_count.alias("entries")
    )


def _find_hot_keys(key_counts: DataFrame, total_buckets: int) -> DataFrame:
    """Return the keys that need multiple salt buckets. ``total_buckets`` bounds their number."""
    rows = col("rows").cast("double")
    entries = greatest("entries", lit(1))
    total_matches = key_counts.agg(F.sum(greatest(rows, lit(1)) * entries)).scalar()
    # A few rows missed by the sample can still fan out if their key has many lookup entries.
    missed_rows = when(entries > 1, 1 / HOT_KEY_SAMPLE).otherwise(0)
    share = least((rows + missed_rows) * entries / total_matches, lit(1))
    buckets_df = key_counts.filter(rows.isNotNull()).select(
        "key",
        ceil(share * total_buckets).alias("pieces"),
        (entries > rows).alias("deals_lookup"),
    )
    # Collect the hot keys so that both sides of the join see exactly the same list.
    return create_small_df(
        buckets_df.sparkSession,
        buckets_df.filter("pieces > 1").collect(),
        buckets_df.schema,
    )
