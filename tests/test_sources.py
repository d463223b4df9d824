"""Tests for reading inputs, materializing intermediate tables, and publishing outputs."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from brickyield.plans.market import market_report
from brickyield.plans.preparation import filter_listings
from brickyield.session import create_small_df
from brickyield.sources.csv_files import read_csv, read_csv_by_name, write_csv
from brickyield.sources.folders import Folder
from brickyield.sources.outputs import OutputFolder
from brickyield.sources.schemas import SCHEMAS
from brickyield.sources.scratch import (
    materialize,
    scratch_iterations,
    scratch_scope,
    get_scratch_root,
)
from brickyield.sources.tables import MissingColumnsError, read_table
from tests.support import assert_matches_reference_query, collect_sorted_rows, rows_read


def test_missing_column_error_includes_column_name(spark, small_market, tmp_path):
    path = str(tmp_path / "elsewhere")
    read_table(spark, small_market, "targets").drop("value").write.parquet(path)
    with pytest.raises(
        MissingColumnsError, match="targets at .*elsewhere lacks value;"
    ):
        read_table(spark, {"targets": path}, "targets")


def test_read_table_accepts_dataframe_input(spark):
    schema = "estimated_days int, remark string, point_estimate float, unit_id int"
    input_df = create_small_df(
        spark, [(30, "unused", 1.5, 7), (0, "", float("nan"), 0)], schema
    )
    result_df = read_table(spark, {"appraisals": input_df}, "appraisals")
    assert result_df.schema == SCHEMAS["appraisals"]
    assert collect_sorted_rows(result_df) == [(0, None, 0.0), (7, 1.5, 30.0)]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (2**63 - 1, 0.1 + 0.2, 'Ed. "Sol", Rua Água\\'),
        (-(2**63), 5e-324, " padded\t"),
        (0, -1.7976931348623157e308, "two\nlines"),
        (1, None, None),
    ]
    df = create_small_df(spark, rows, "id bigint, number double, text string")
    write_csv(df, str(tmp_path / "csv"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "csv"), df.schema)
    ) == collect_sorted_rows(df)
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "csv"))
    ) == collect_sorted_rows(df)


def test_read_csv_rejects_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    schema = create_small_df(spark, [], "a int, b int").schema
    with pytest.raises((Py4JJavaError, PySparkException), match="swapped.csv"):
        read_csv(spark, str(tmp_path), schema).collect()


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    conf = {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.warehouse.dir": "file:/warehouse",
    }
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    assert (
        get_scratch_root(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_stub_session("yarn", None))


def test_scratch_root_falls_back_to_warehouse_dir_in_local_mode():
    assert get_scratch_root(make_stub_session("local[2]", None)) == "file:/warehouse"


def test_scratch_iterations_retains_tables_from_last_two_iterations(spark):
    files = []
    for _ in scratch_iterations():
        files.append(Folder(spark, materialize(spark.range(1), "pass").inputFiles()[0]))
        if len(files) == 4:
            break
    assert [file.exists() for file in files] == [False, False, True, True]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "outer")
    with scratch_scope():
        inner_file = Folder(spark, materialize(outer_df, "inner").inputFiles()[0])
        assert inner_file.exists()
    assert not inner_file.exists() and outer_df.count() == 3


def publish_numbers(spark, path, num_rows):
    with OutputFolder(spark, path).publish() as version:
        version.write("numbers", spark.range(num_rows))
    return Path(version.folder.path)


def test_rerun_publishes_new_version_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's")
    first_version_dir = publish_numbers(spark, str(tmp_path), 3)
    publish_numbers(spark, str(tmp_path), 5)
    output = OutputFolder(spark, str(tmp_path))
    output.retire_own_versions(before=99)
    assert output.read("numbers").count() == 5
    assert first_version_dir.exists() and (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("stop", [RuntimeError, KeyboardInterrupt])
def test_aborted_publish_keeps_previous_version_current(spark, tmp_path, stop):
    publish_numbers(spark, str(tmp_path), 3)
    output = OutputFolder(spark, str(tmp_path))
    with pytest.raises(stop), output.publish() as version:
        version.write("numbers", spark.range(4))
        raise stop
    assert output.read("numbers").count() == 3
    publish_numbers(spark, str(tmp_path), 5)
    assert [version.read("numbers").count() for version in output.versions()] == [5, 3]


def test_listing_subset_partition_is_readable_independently(
    spark, small_market, tmp_path
):
    subsets_df = filter_listings(spark, small_market, str(tmp_path))
    version = OutputFolder(spark, str(tmp_path)).latest()
    partition_df = spark.read.parquet(version.path("subsets.parquet/subset=unsold"))
    assert collect_sorted_rows(partition_df) == collect_sorted_rows(
        subsets_df.filter("subset = 'unsold'").drop("subset")
    )


def test_market_report_publishes_seven_complete_reports(spark, small_market, tmp_path):
    names = set(
        collect_sorted_rows(market_report(spark, small_market, str(tmp_path)), "report")
    )
    assert len(names) == 7
    for (name,) in names:
        assert_matches_reference_query(
            OutputFolder(spark, str(tmp_path)).read(name), small_market, name
        )


def test_csv_header_detection_does_not_sort_lines(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "\n\npoint_id,longitude,latitude\n" + "1,3,2\n" * 690_000
    )
    (tmp_path / "short.csv").write_text("latitude,longitude,point_id\n5,6,4\n")
    peak_memory = []
    with rows_read(spark, peak_memory, "Peak Execution Memory", max):
        points_df = read_csv_by_name(spark, str(tmp_path), SCHEMAS["gps_points"])
    assert collect_sorted_rows(points_df.distinct()) == [(1, 2.0, 3.0), (4, 5.0, 6.0)]
    assert peak_memory[0] < 80e6
