"""Test that streaming and merge results are independent of batching, input order and restarts."""

import itertools
import random

import pytest
from pyspark.errors import StreamingQueryException

from brickyield.jobs import catalogue
from brickyield.operators.pruning import build_range_filter
from brickyield.plans.maintenance import refresh_neighborhood_means
from brickyield.plans.modelling import price_model
from brickyield.session import create_small_df
from brickyield.sources.folders import Folder
from brickyield.sources.outputs import COMPLETE_MARKER, OutputFolder
from brickyield.sources.schemas import SCHEMAS
from brickyield.streaming.adverts import stream_price_cuts
from brickyield.streaming.sinks import LiveTable
from tests.brute_force import load_training_set
from tests.support import (
    assert_matches_reference_query,
    assert_same_rows,
    read_rows,
    collect_sorted_rows,
    rows_read,
    write_rows,
    write_tables,
)


def shuffle_and_split(folder, table, num_parts):
    rows = read_rows(folder, table)
    random.Random(11).shuffle(rows)
    return [rows[part::num_parts] for part in range(num_parts)]


def override_input_path(folder, table, path):
    return {**{name: f"{folder}/{name}.parquet" for name in SCHEMAS}, table: str(path)}


def inject_publish_failure(monkeypatch, *, completed, skip=0):
    """Allow ``skip`` publishes, then fail just before or after writing the completion marker."""
    write_text = Folder.write_text
    publish_counter = itertools.count()

    def failing_write_text(folder, name, text=""):
        should_fail = name == COMPLETE_MARKER and next(publish_counter) >= skip
        if completed or not should_fail:
            write_text(folder, name, text)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(Folder, "write_text", failing_write_text)


def run_stream_with_failures(spark, folder, tmp_path, job_name, table):
    """Stream three files, failing and restarting after the second publish and before the third."""
    inputs = override_input_path(folder, table, tmp_path / "feed")
    output_dir = str(tmp_path / "out")
    for part, rows in enumerate(shuffle_and_split(folder, table, 3)):
        write_rows(tmp_path / "feed" / f"{part}.parquet", table, rows)
        if part > 0:
            with pytest.MonkeyPatch.context() as patch:
                inject_publish_failure(patch, completed=part == 1)
                with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                    catalogue()[job_name](spark, inputs, output_dir)
        result = catalogue()[job_name](spark, inputs, output_dir)
    return result


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_listing_state", "listing_updates"),
        ("stream_weekly_activity", "listing_updates"),
        ("stream_price_cuts", "listing_updates"),
        ("stream_geocode_points", "geocode_responses"),
        ("stream_score_targets", "targets"),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward_market, tmp_path, name, table
):
    result = run_stream_with_failures(spark, awkward_market, tmp_path, name, table)
    assert_matches_reference_query(result, awkward_market, name)


def test_stream_rejects_existing_output_without_checkpoint(
    spark, small_market, tmp_path
):
    with OutputFolder(spark, str(tmp_path)).publish():
        pass
    with pytest.raises(FileNotFoundError, match="_checkpoint is missing"):
        catalogue()["stream_listing_state"](spark, small_market, str(tmp_path))


def test_supplied_stream_runs_multiple_micro_batches_in_one_call(
    spark, awkward_market, tmp_path
):
    table = "listing_updates"
    job_name = "stream_weekly_activity"
    for part, rows in enumerate(shuffle_and_split(awkward_market, table, 4)):
        write_rows(tmp_path / f"{part}.parquet", table, rows)
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1)
    inputs = {
        **override_input_path(awkward_market, table, ""),
        table: reader.parquet(str(tmp_path)),
    }
    assert_matches_reference_query(
        catalogue()[job_name](spark, inputs), awkward_market, job_name
    )


def test_price_cuts_rows_read_do_not_grow_across_batches(spark, tmp_path):
    table, read_counts = "listing_updates", []
    for batch in range(10):
        ids = range(600 * batch, 600 * (batch + 1))
        rows = [
            dict(
                update_id=n,
                unit_id=n // 3,
                updated_at=n,
                withdrawn=False,
                value=1e6 - n,
            )
            for n in ids
        ]
        write_rows(tmp_path / "feed" / f"{batch}.parquet", table, rows)
        with rows_read(spark, read_counts):
            result = stream_price_cuts(
                spark, {table: str(tmp_path / "feed")}, str(tmp_path / "out")
            )
    assert result.filter("cuts = 2").count() == 2_000
    assert max(read_counts[2:]) <= read_counts[1]


def test_price_history_is_read_only_for_late_updates(spark, tmp_path):
    table, read_counts = "listing_updates", []

    def process_batch(updates):
        rows = [
            dict(
                update_id=n,
                unit_id=n % 40 * 10**9,
                updated_at=ts,
                withdrawn=False,
                value=value,
            )
            for n, ts, value in updates
        ]
        write_rows(tmp_path / "feed" / f"{len(read_counts)}.parquet", table, rows)
        with rows_read(spark, read_counts):
            result = stream_price_cuts(
                spark, {table: str(tmp_path / "feed")}, str(tmp_path / "out")
            )
        return [count for _, count in collect_sorted_rows(result, "unit_id", "cuts")]

    for start in range(0, 200_000, 20_000):
        cut_counts = process_batch(
            (n, n, 1e6 - n) for n in range(start, start + 20_000)
        )
    assert cut_counts == [4_999] * 40
    assert max(read_counts[2:]) - read_counts[1] < 1_000

    assert process_batch([(200_000, 20, 1e6 - 20)]) == [5_000] + [4_999] * 39
    # Range partitioning reads the unit's prices twice.
    assert read_counts[-1] < 3 * 5_000


@pytest.mark.parametrize(
    ("ids", "max_ranges", "passed"),
    [
        ([], 2, []),
        ([None, 3, 3], 2, [3]),
        ([-4, -2, 5, 7], 2, [-4, -3, -2, 5, 6, 7]),
        ([-(2**63), 0, 2**63 - 1], 3, [-(2**63), 0, 2**63 - 1]),
    ],
)
def test_range_filter_excludes_largest_gaps(spark, ids, max_ranges, passed):
    df = create_small_df(spark, zip([-(2**63), *range(-9, 9), 2**63 - 1]), "id long")
    range_filter = build_range_filter(
        create_small_df(spark, zip(ids), "id long"), "id", max_ranges
    )
    assert collect_sorted_rows(df.filter(range_filter)) == list(zip(passed))


def test_long_running_stream_recomputes_price_cuts_when_history_doubles(
    spark, awkward_market, tmp_path
):
    table = "listing_updates"
    for part, rows in enumerate(shuffle_and_split(awkward_market, table, 10)):
        write_rows(tmp_path / "feed" / f"{part}.parquet", table, rows)
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1)
    result = stream_price_cuts(
        spark, {table: reader.parquet(str(tmp_path / "feed"))}, str(tmp_path)
    )
    assert_matches_reference_query(result, awkward_market, "stream_price_cuts")
    assert [v.number + 1 for v in OutputFolder(spark, str(tmp_path)).versions()] == [
        10,
        8,
        4,
        2,
        1,
    ]


def test_refresh_does_not_rescan_listings_for_each_batch(spark, medium_market):
    read_counts = []
    for num_batches in (1, 10):
        with rows_read(spark, read_counts):
            means = refresh_neighborhood_means(
                spark, medium_market, batches=num_batches
            )
    assert_matches_reference_query(means, medium_market, "refresh_neighborhood_means")
    assert read_counts[1] - read_counts[0] < len(read_rows(medium_market, "listings"))


def write_single_building_tables(folder, listings, updates, other_addresses=0):
    coords = {"latitude": 1.0, "longitude": 0.0}
    # Synthetic test address.
    address = {**coords, "address": "R, 1 - Centro, C - X, 1, P"}
    return write_tables(
        folder,
        listings=[{**coords, "sold": 1, **listing} for listing in listings],
        addresses=[
            {**address, "place_id": n, "longitude": n}
            for n in range(1 + other_addresses)
        ],
        listing_updates=[
            {
                **coords,
                "sold": 1,
                "update_id": n,
                "updated_at": n,
                "withdrawn": False,
                **update,
            }
            for n, update in enumerate(updates)
        ],
    )


def test_initial_refresh_scans_address_book_once(spark, tmp_path):
    listings = [{"unit_id": 1, "value": 1.0}]
    updates = [{"unit_id": 2, "value": 3.0}]
    inputs = write_single_building_tables(
        tmp_path, listings, updates, other_addresses=10_000
    )
    read_counts = []
    with rows_read(spark, read_counts):
        means = refresh_neighborhood_means(spark, inputs)
    assert collect_sorted_rows(means, "listings", "group_value") == [(2, 2.0)]
    assert read_counts[0] < 11_000


def test_initial_refresh_rereads_only_updated_listings(spark, tmp_path):
    listings = [{"unit_id": unit_id, "value": 1.0} for unit_id in range(50_000)]
    read_counts = []
    sparse_updates = [
        {"unit_id": unit_id, "value": 1_001.0} for unit_id in range(0, 50_000, 1_000)
    ]
    initial_inputs = write_single_building_tables(
        tmp_path / "first", listings, sparse_updates
    )
    incremental_inputs = write_single_building_tables(
        tmp_path / "later", [], [{"unit_id": 25_001, "value": 50_001.0}]
    )
    for inputs, expected_mean in ((initial_inputs, 2.0), (incremental_inputs, 3.0)):
        with rows_read(spark, read_counts):
            means = refresh_neighborhood_means(
                spark, inputs, str(tmp_path / "out"), batches=1
            )
        assert collect_sorted_rows(means, "listings", "group_value") == [
            (50_000, expected_mean)
        ]
    # Sorting scans the listings twice, and aggregation scans them once.
    assert read_counts[0] < 3.1 * len(listings) and read_counts[1] < 3_000


def test_each_lookup_version_handles_nulls_and_duplicates(cluster_like, tmp_path):
    duplicate = {"unit_id": 1, "value": 2.0}
    missing_latitude = {"unit_id": 2, "latitude": None, "value": 9.0}
    listings = [duplicate, duplicate, missing_latitude, {"unit_id": None, "value": 8.0}]
    location_update = {"update_id": 1, "updated_at": None, "unit_id": 2, "value": 4.0}
    updates = [
        {"unit_id": 1, "withdrawn": True},
        location_update,
        location_update,
        {"unit_id": None, "value": 10.0},
    ]
    inputs = write_single_building_tables(tmp_path, listings, updates)
    output_dir = str(tmp_path / "out")
    refresh_neighborhood_means(cluster_like, inputs, output_dir, batches=2)
    actual = [
        (version.read("states").count(), *row)
        for version in OutputFolder(cluster_like, output_dir).versions()
        for row in collect_sorted_rows(
            version.read("neighborhoods"), "listings", "group_value"
        )
    ]
    assert actual == [(1, 4, 6.0), (2, 3, 14 / 3), (4, 3, 4.0)]


@pytest.mark.parametrize(("listed", "updated"), [(0, 0), (1, 0), (0, 1)])
def test_refresh_handles_empty_tables(spark, tmp_path, listed, updated):
    rows = [{"unit_id": 1, "value": 2.0}]
    means = refresh_neighborhood_means(
        spark, write_single_building_tables(tmp_path, rows * listed, rows * updated)
    )
    assert collect_sorted_rows(means, "listings", "group_value") == [(1, 2.0)] * (
        listed + updated
    )


def test_incremental_refresh_reads_only_parquet_pages_with_updated_units(
    spark, tmp_path
):
    coords = {"latitude": 1.0, "longitude": 2.0}
    read_counts = []
    unit_ids = random.Random(0).sample(range(100_000), 100_000)

    def make_update(unit_id, update_id, value):
        metadata = {"update_id": update_id, "updated_at": update_id, "withdrawn": False}
        return {"unit_id": unit_id, **metadata, **coords, "sold": 1, "value": value}

    inputs = write_tables(
        tmp_path / "first",
        listings=[make_update(unit_id, 0, 1.0) for unit_id in unit_ids],
        addresses=[{"place_id": 1, **coords, "address": "R, 1 - Centro, C - X, 1, P"}],
        listing_updates=[
            make_update(unit_id, n, 2.0) for n, unit_id in enumerate(unit_ids)
        ],
    )
    refresh_neighborhood_means(spark, inputs, str(tmp_path / "out"), batches=1)
    sparse_updates = [
        make_update(unit_id, 10**6 + unit_id, 25_002.0)
        for unit_id in (0, 30_000, 70_000, 99_999)
    ]
    write_rows(tmp_path / "later.parquet", "listing_updates", sparse_updates)
    incremental_inputs = override_input_path(
        inputs, "listing_updates", tmp_path / "later.parquet"
    )
    del incremental_inputs["listings"]
    with rows_read(spark, read_counts):
        means = refresh_neighborhood_means(
            spark, incremental_inputs, str(tmp_path / "out"), batches=1
        )
    assert collect_sorted_rows(means, "listings", "group_value") == [(100_000, 3.0)]
    assert read_counts[0] < 10_000


def test_streaming_price_model_matches_batch_fit(spark, small_market, tmp_path):
    model = run_stream_with_failures(
        spark, small_market, tmp_path, "stream_price_model", "listings"
    )
    assert_same_rows(
        model.drop("training_rows"), price_model(spark, small_market).toArrow()
    )
    assert model.first().training_rows == len(
        load_training_set(small_market, "price")[1]
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("merge_listing_updates", "listing_updates"),
        ("refresh_neighborhood_means", "listing_updates"),
        ("upsert_address_book", "geocode_responses"),
    ],
)
def test_incremental_merge_with_replay_matches_full_merge(
    spark, awkward_market, tmp_path, name, table
):
    batches = shuffle_and_split(awkward_market, table, 2)
    for run, rows in enumerate([*batches, batches[0]]):
        write_rows(tmp_path / f"{run}.parquet", table, rows)
        inputs = override_input_path(awkward_market, table, tmp_path / f"{run}.parquet")
        result = catalogue()[name](spark, inputs, str(tmp_path / "out"))
    assert_matches_reference_query(result, awkward_market, name)


def test_failed_refresh_resumes_with_pending_updates(spark, small_market, tmp_path):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        inject_publish_failure(patch, completed=False, skip=2)
        refresh_neighborhood_means(spark, small_market, str(tmp_path))
    for _ in range(2):
        result = refresh_neighborhood_means(
            spark, small_market, str(tmp_path), batches=1
        )
        assert OutputFolder(spark, str(tmp_path)).latest().number == 2
    assert_matches_reference_query(result, small_market, "refresh_neighborhood_means")


def test_withdrawing_outlier_restores_exact_mean_and_reassigns_group(spark, tmp_path):
    coords = {"latitude": 1.0, "longitude": 2.0}
    listings = [
        {"unit_id": n, **coords, "sold": 1, "value": 0.25 if n else 1e40}
        for n in range(51)
    ]
    inputs = write_tables(
        tmp_path,
        listings=listings,
        addresses=[{"place_id": 1, **coords, "address": "R, 1 - Centro, C - X, 1, P"}],
        listing_updates=[
            {"update_id": 1, "unit_id": 0, "updated_at": 0, "withdrawn": True}
        ],
    )
    means = refresh_neighborhood_means(spark, inputs)
    assert collect_sorted_rows(
        means, "neighborhood_group", "listings", "group_value"
    ) == [("outros", 50, 0.25)]


def test_live_table_compacts_periodically_and_expires_old_versions(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    table = LiveTable(output, "rows", ["id"], "id int, batch int", rewrite_every=2)
    expected = {}
    for batch in range(6):
        changes = {0: batch, batch: batch}
        table.upsert(create_small_df(spark, changes.items(), table.schema), batch)
        expected |= changes
        assert dict(collect_sorted_rows(table.read())) == expected
    retained_versions = [
        (version.number, version.label) for version in output.versions()
    ]
    assert retained_versions == [
        (5, "changes"),
        (4, "whole"),
        (3, "changes"),
        (2, "whole"),
    ]
