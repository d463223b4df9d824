"""Tests that resharding preserves rows, respects shard capacities and minimizes data movement."""

import itertools
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count_distinct, lit

from brickyield.llm import queries, resharding
from brickyield.llm.flows import plan_min_cost_transfers
from brickyield.llm.resharding import Shards, row_size
from brickyield.sources.outputs import OutputFolder
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import collect_sorted_rows, rows_read, session_settings


def write_shards(output_dir, shards):
    output_dir.mkdir()
    ids = itertools.count()
    for shard_id, texts in enumerate(shards):
        columns = {"doc_id": pa.array([next(ids) for _ in texts], pa.int64())}
        columns["text"] = pa.array(texts, pa.string())
        pq.write_table(pa.table(columns), output_dir / f"part {shard_id}+100%.parquet")
    return str(output_dir)


def make_100_byte_texts(prefix, count):
    return [f"{prefix}{index}".ljust(99, ".") for index in range(count)]


def get_shard_sizes(shards):
    shard_stats = (
        shards.read()
        .groupBy("shard")
        .agg(F.sum(row_size()), collect_list("slot"))
        .collect()
    )
    assert all(sorted(slots) == list(range(len(slots))) for _, _, slots in shard_stats)
    return [size for _, size, _ in sorted(shard_stats)]


@pytest.mark.parametrize("seed", range(30))
def test_transfer_cost_matches_brute_force_minimum(seed):
    rng = random.Random(seed)
    sources = rng.choices(range(5), k=5)
    targets = rng.choices(range(4), k=rng.choice([5, 6]))
    zones = {shard: rng.choice("abc") for shard in range(4)}
    capacities = [targets.count(shard) for shard in range(4)]

    def transfer_cost(src, dst):
        return (src != dst) + 4 * (zones.get(src) != zones.get(dst))

    moves = list(
        Counter(plan_min_cost_transfers(Counter(sources), capacities, zones)).elements()
    )
    assert Counter(src for src, _ in moves) == Counter(sources)
    assert Counter(dst for _, dst in moves) <= Counter(targets)
    min_cost = min(
        sum(map(transfer_cost, sources, order))
        for order in itertools.permutations(targets)
    )
    assert sum(itertools.starmap(transfer_cost, moves)) == min_cost


def test_large_transfer_plan_moves_only_excess_data():
    sizes = {shard: 500 + shard % 1_000 for shard in range(20_000)}
    transfers = plan_min_cost_transfers(sizes, [800] * 25_000)
    moved = sum(amount for (src, dst), amount in transfers.items() if src != dst)
    assert moved == sum(max(size - 800, 0) for size in sizes.values())
    with pytest.raises(ValueError, match="hold"):
        plan_min_cost_transfers(sizes, [800])


def test_only_affected_shards_are_rewritten(cluster_like, tmp_path):
    texts = [
        make_100_byte_texts(*shard)
        for shard in (("a", 2_500), ("b", 1_000), ("c", 500))
    ]
    source = Shards.of_files(cluster_like, write_shards(tmp_path / "old", texts))
    resharded = source.reshard(4, str(tmp_path / "new"))
    assert get_shard_sizes(resharded) == pytest.approx([100_000] * 4, abs=200)
    assert collect_sorted_rows(
        resharded.read(), "doc_id", "text"
    ) == collect_sorted_rows(source.read(), "doc_id", "text")
    assert collect_sorted_rows(
        resharded.files.where("shard = 1")
    ) == collect_sorted_rows(source.files.where("shard = 1"))
    transfers = OutputFolder(cluster_like, str(tmp_path / "new")).read("transfers")
    moves = transfers.where("old != shard")
    assert moves.agg(F.sum("bytes")).first()[0] == pytest.approx(150_000, abs=200)

    merged = Shards.load(cluster_like, str(tmp_path / "new")).reshard(
        [100_000, 300_000]
    )
    assert get_shard_sizes(merged) == pytest.approx([100_000, 300_000], abs=300)


def test_duplicates_are_colocated_unless_they_exceed_shard_capacity(
    cluster_like, tmp_path
):
    duplicates = [*make_100_byte_texts("shared", 50), *["hot".ljust(99)] * 500]
    texts = [[*duplicates, *make_100_byte_texts(prefix, 950)] for prefix in "abcd"]
    source = Shards.of_files(cluster_like, write_shards(tmp_path / "old", texts))
    resharded = source.reshard(8, unite_copies=True)
    assert get_shard_sizes(resharded) == pytest.approx([75_000] * 8, rel=0.08)
    multi_shard_texts = (
        resharded.read()
        .groupBy("text")
        .agg(count_distinct("shard").alias("n"))
        .where("n > 1")
    )
    assert collect_sorted_rows(multi_shard_texts, "text") == [("hot".ljust(99),)]


def test_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_TEXTS * 2).withColumn(
        "doc_id", lit(None).cast("long")
    )
    colliding_columns = {
        name: lit(name)
        for name in ("shard", "file", "row", "_metadata", "_place", "a.b")
    }
    docs.withColumns(colliding_columns).coalesce(1).write.parquet(str(tmp_path / "old"))
    resharded_df = (
        Shards.of_files(spark, str(tmp_path / "old"))
        .reshard(3, unite_copies=True)
        .read()
    )
    assert collect_sorted_rows(resharded_df, "doc_id", "text") == collect_sorted_rows(
        docs
    )
    assert collect_sorted_rows(
        resharded_df.select("file", "row", "_place").distinct()
    ) == [("file", "row", "_place")]
    assert {row.shard for row in resharded_df.collect()} <= {0, 1, 2}


def test_large_transfers_bypass_shuffle(cluster_like, tmp_path):
    # Use random hex digits so that shuffle compression cannot shrink the synthetic texts.
    rng = random.Random(0)
    texts = [
        [rng.randbytes(10_000).hex() for _ in range(count)] for count in (900, 300)
    ]
    source = Shards.of_files(cluster_like, write_shards(tmp_path / "old", texts))
    shuffle_bytes = []
    with rows_read(cluster_like, shuffle_bytes, "Shuffle Bytes Written"):
        resharded = source.reshard(2, unite_copies=True)
    assert get_shard_sizes(resharded) == pytest.approx([12_000_000] * 2, rel=0.01)
    assert shuffle_bytes[0] < 2_000_000


@pytest.mark.parametrize("batch_rows", [1_500, 10_000])
def test_direct_and_shuffled_writes_assign_same_slots(
    spark, tmp_path, monkeypatch, batch_rows
):
    (tmp_path / "old").mkdir()
    for shard_id, count in enumerate([1_200, 2_500, 5, 1_100, 0]):
        texts = [*make_100_byte_texts(f"{shard_id}-", count), *EDGE_CASE_TEXTS[:-1] * 2]
        columns = {"doc_id": [n % 7 or None for n in range(len(texts))], "text": texts}
        origins = [shard_id * 10_000 + row for row in range(len(texts))]
        columns |= dict.fromkeys(
            ("origin", "piece", "section", "split", "_metadata", "a.b"), origins
        )
        pq.write_table(
            pa.table(columns),
            tmp_path / "old" / f"{shard_id}+%.parquet",
            row_group_size=90,
        )
    source = Shards.of_files(spark, str(tmp_path / "old"))
    shuffled = source.reshard(3, unite_copies=True)

    monkeypatch.setattr(resharding, "DIRECT_BYTES", 5_000)
    monkeypatch.setattr(resharding, "BATCH_ROWS", batch_rows)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        mixed = source.reshard(3, unite_copies=True)
    assert mixed.files.count() > shuffled.files.count()
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"

    actual, expected = (
        shards.read().orderBy("shard", "slot").collect() for shards in (mixed, shuffled)
    )
    assert actual == expected and len(actual) == source.read().count()
    assert actual == sorted(actual, key=lambda row: (row.shard, row.origin))


def test_handles_empty_and_already_balanced_tables(spark, tmp_path):
    empty = Shards.of_files(spark, write_shards(tmp_path / "empty", [[]]))
    assert empty.reshard(4).read().isEmpty()
    balanced = Shards.of_files(spark, write_shards(tmp_path / "even", [["a"], ["b"]]))
    assert collect_sorted_rows(balanced.reshard(2).files) == collect_sorted_rows(
        balanced.files
    )


def test_even_shards_query_produces_sixteen_balanced_shards(spark, medium_market):
    assignments = queries.even_shards(spark, medium_market).toPandas()
    assert sorted(assignments.doc_id) == list(range(1_000))
    sizes = assignments.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(16)) and sizes.max() < 1.01 * sizes.min()
    assert assignments.groupby("text_crc32").shard.nunique().max() == 1
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
