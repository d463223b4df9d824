"""Tests for market and purchase reports against hand-computed values, and auxiliary job outputs."""

import math

import pytest

from brickyield.jobs import catalogue
from brickyield.operators.ingest import parse_address_lines
from brickyield.plans import geocoding, purchasing
from brickyield.sources.csv_files import read_csv
from brickyield.sources.outputs import OutputFolder
from brickyield.sources.tables import MissingColumnsError
from tests.support import (
    assert_matches_reference_query,
    assert_same_rows,
    read_rows,
    collect_sorted_rows,
    rows_read,
    session_settings,
    run_reference_query,
    write_tables,
)

MAX_BIGINT = 2**63 - 1
LISTING_COLUMNS = ("useful_area", "value", "time_on_market", "sold", "interior_quality")
LISTING_ROWS = [
    (30.0, 100_000.0, 10.0, 1, 1),
    (49.9, 140_000.0, 30.0, 1, 1),
    (40.0, 180_000.0, 20.0, 0, 2),
    (50.0, 300_000.0, 50.0, 1, 2),
    (None, None, 90.0, None, None),
]
PURCHASE_COLUMNS = ("round_id", "value", "predicted_days", "profit")
PURCHASE_ROWS = [
    *[(1, 100.0, 3.0, 10.0), (1, 100.0, 10.0, 20.0), (1, 100.0, 1e19, 1000.0)],
    *[(2, 50.0, -3.0, 60.0), (2, 60.0, 7.0, -5.0), (2, 70.0, 8.0, None)],
]
EXPECTED_REPORTS = {
    "price_by_area": [(0, 140_000, 40_000, 3), (50, 300_000, 0, 1)],
    "days_by_area_and_status": [
        (25, 20, math.sqrt(200), 2, 20, 0, 1, 3),
        (50, 50, 0, 1, None, None, 0, 1),
    ],
    "days_by_price": [
        *[
            (1_000, 100_000, 10, 0, 1),
            (1_000, 140_000, 30, 0, 1),
            (1_000, 300_000, 50, 0, 1),
        ],
        *[(30_000, 90_000, 10, None, 1), (30_000, 120_000, 30, None, 1)],
        *[(30_000, 300_000, 50, None, 1), (200_000, 0, 20, math.sqrt(200), 2)],
        (200_000, 200_000, 50, 0, 1),
    ],
    "days_by_price_and_quality": [
        (0, 1, 20, math.sqrt(200), 2),
        (200_000, 2, 50, None, 1),
    ],
    "liquidity_running_difference": [
        *[
            (90_000, 1, 10, None, None),
            (120_000, 1, 30, 90_000, 20),
            (300_000, 1, 50, 120_000, 20),
        ]
    ],
    "quality_lift": [
        ("all", 1, 2, 120_000, 20, 180_000, 40, -1 / 3, -1 / 2),
        ("all", 2, 2, 240_000, 35, 180_000, 40, 1 / 3, -1 / 8),
        ("sold", 1, 2, 120_000, 20, 180_000, 30, -1 / 3, -1 / 3),
        ("sold", 2, 1, 300_000, 50, 180_000, 30, 2 / 3, 2 / 3),
    ],
    "sale_survival_curve": [
        (0, 10, 3, 1, 2 / 3),
        (0, 30, 1, 1, 0),
        (200_000, 50, 1, 1, 0),
    ],
    "sell_through_report": [
        (0, 2, 70, 70),
        (7, 2, 15, 85),
        (MAX_BIGINT, 1, 1000, 1085),
    ],
    "capital_recovery": [
        (1, 3, 300, 1030, 1030 / 300, MAX_BIGINT),
        (2, 2, 110, 55, 0.5, 0),
    ],
}


@pytest.fixture(scope="module")
def tiny_market(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        listings=[
            dict(zip(LISTING_COLUMNS, row), unit_id=i)
            for i, row in enumerate(LISTING_ROWS)
        ],
        purchases=[
            dict(zip(PURCHASE_COLUMNS, row), unit_id=i)
            for i, row in enumerate(PURCHASE_ROWS)
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_hand_computed_values(spark, tiny_market, name):
    report_df = catalogue()[name](spark, tiny_market)
    assert collect_sorted_rows(report_df) == list(
        map(pytest.approx, EXPECTED_REPORTS[name])
    )


def test_price_exceeding_bigint_range_sorts_last(spark, tmp_path):
    sales = [
        {"value": v, "time_on_market": d, "sold": 1}
        for v, d in [(1e19, 500.0), (5.0, 10.0)]
    ]
    inputs = write_tables(tmp_path, listings=sales)
    changes_df = catalogue()["liquidity_running_difference"](spark, inputs)
    assert collect_sorted_rows(changes_df, "price_bin", "days_change") == [
        (0, None),
        (MAX_BIGINT, 490.0),
    ]


def test_cash_flow_reads_csv_files_with_different_schemas(spark, tmp_path):
    files = {
        "a list.csv": "round_id,value,predicted_days,profit\n1,100,3,10\n1,100.004,1e19,1000\n",
        "b.csv": 'note,profit,predicted_days,value,round_id\n"x\ny",20,10,100,1\n,NaN,1,1,1\n',
        "plan.csv": "unit_id,cost,predicted_days,profit\n7,50,8,0.1\n7,50,8,0.2\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
    cash_flow_df = purchasing.cash_flow_from_purchase_files(
        spark, str(tmp_path / "in"), str(tmp_path)
    )
    assert collect_sorted_rows(cash_flow_df) == [
        *[
            (0, 7, 2, 100.3, 0.3),
            (1, 0, 1, 110, -190),
            (1, 7, 1, 120, -70),
            (1, MAX_BIGINT, 1, 1100, 1030),
        ]
    ]
    output = OutputFolder(spark, str(tmp_path))
    assert collect_sorted_rows(
        output.read("capital_recovery"), "round_id", "payback_bin"
    ) == [(0, 7), (1, MAX_BIGINT)]
    sales = collect_sorted_rows(
        output.read("sell_through"), "week_bin", "expected_sales"
    )
    assert sales == [(0, 1), (7, 3), (MAX_BIGINT, 1)]

    (tmp_path / "in" / "short.csv").write_text("value,profit\n1,1\n")
    with pytest.raises(MissingColumnsError, match="short.csv lacks predicted_days"):
        purchasing.cash_flow_from_purchase_files(spark, str(tmp_path / "in"))


def test_resolves_points_by_geocoder_response_then_nearest_address(spark, tmp_path):
    # Synthetic geocoder responses. The newer one, for another point at the same coordinates,
    # has no address.
    address_fragments = ['"formatted_address": "Rua \\"R\\",\\n1", ', ""]
    inputs = write_tables(
        tmp_path,
        gps_points=[
            {"point_id": i, "latitude": 0.1 + 0.2, "longitude": 2.0} for i in (0, 1)
        ],
        geocode_responses=[
            dict.fromkeys(["response_id", "point_id", "fetched_at"], i)
            | {
                "response": f'{{{address}"address_components": [{{"long_name": "Sul"}}]}}'
            }
            for i, address in enumerate(address_fragments)
        ],
        addresses=[
            {"place_id": 1, "latitude": 0.3, "longitude": 2.0, "address": "Rua N"}
        ],
    )
    points_csv = f"longitude,latitude\n2,{0.1 + 0.2}\n2,0.301\n2,0.301\n2,1\n"
    (tmp_path / "points.csv").write_text(points_csv)
    points_dir = str(tmp_path / "points.csv")
    output_dir = str(tmp_path / "out")
    assert collect_sorted_rows(
        geocoding.resolve_point_files(spark, inputs, output_dir, points_dir=points_dir)
    ) == [
        (0.1 + 0.2, 2.0, "reply", 'Rua "R",\n1', "Sul", None),
        (0.301, 2.0, "nearest", "Rua N", None, pytest.approx(111.2, abs=0.1)),
        (1.0, 2.0, "unresolved", None, None, None),
    ]
    version = OutputFolder(spark, output_dir).finished()
    assert collect_sorted_rows(read_csv(spark, version.path("unresolved.csv"))) == [
        (1.0, 2.0)
    ]
    lines_df = spark.read.text(version.path("addresses.csv"))
    header = lines_df.filter("value LIKE '%latitude'").first().value
    assert header == ",endereço,new_bairro,point_location,longitude,latitude"
    records_df = lines_df.selectExpr(
        "0 line_id", "'' file_name", "2 line_no", "value line"
    )
    parsed_df = parse_address_lines(records_df)
    assert collect_sorted_rows(
        parsed_df.filter("status = 'ok'"), "latitude", "address"
    ) == [*[(0.1 + 0.2, 'Rua "R", 1'), (0.301, "Rua N")]]


def test_geocoding_publishes_addresses_and_unusable_responses(
    spark, awkward_market, tmp_path
):
    points_df = geocoding.geocode_points(spark, awkward_market, str(tmp_path))
    output = OutputFolder(spark, str(tmp_path))
    geocoded_rows = collect_sorted_rows(
        points_df.dropna(subset="response_id"), "point_id", "address", "neighborhood"
    )
    addresses_df = output.read("addresses")
    assert (
        collect_sorted_rows(
            addresses_df, "place_id", "address", "geocoded_neighborhood"
        )
        == geocoded_rows
    )
    reference_pdf = run_reference_query(awkward_market, "geocode_neighborhood")
    unusable_ids = set(reference_pdf[reference_pdf.basis == "unusable"].response_id)
    responses = read_rows(awkward_market, "geocode_responses")
    payloads_by_id = {row["response_id"]: row["response"] for row in responses}
    expected = [
        (response_id, payloads_by_id[response_id])
        for response_id in sorted(unusable_ids)
    ]
    assert (
        collect_sorted_rows(output.read("unusable_replies"), "response_id", "response")
        == expected
    )


def test_pending_points_are_published_as_csv(spark, awkward_market, tmp_path):
    pending_df = geocoding.pending_geocode_points(spark, awkward_market, str(tmp_path))
    version = OutputFolder(spark, str(tmp_path)).finished()
    saved_df = read_csv(spark, version.path("geocoder_input.csv"))
    assert collect_sorted_rows(saved_df) == collect_sorted_rows(
        pending_df, "latitude", "longitude"
    )


def test_address_audit_publishes_auxiliary_tables(spark, awkward_market, tmp_path):
    catalogue()["address_audit"](spark, awkward_market, str(tmp_path))
    output = OutputFolder(spark, str(tmp_path))
    assert_matches_reference_query(
        output.read("mismatches"), awkward_market, "neighborhood_mismatches"
    )
    assert_matches_reference_query(
        output.read("postcodes"), awkward_market, "distinct_postcodes"
    )
    for field, counts in run_reference_query(awkward_market, "location_counts").groupby(
        "field"
    ):
        assert_same_rows(
            output.read(f"{field}_frequencies"), counts[["name", "listings"]]
        )


def test_group_rare_by_count_publishes_mapping(spark, awkward_market, tmp_path):
    catalogue()["group_rare_by_count"](spark, awkward_market, str(tmp_path))
    mapping_df = OutputFolder(spark, str(tmp_path)).read("mapping").drop("listings")
    reference_pdf = run_reference_query(awkward_market, "group_rare_by_count")
    assert_same_rows(mapping_df, reference_pdf[mapping_df.columns].drop_duplicates())


@pytest.mark.parametrize(
    ("name", "most_reads", "most_shuffles"),
    [("purchase_plan", 12, 4), ("market_report", 5, 2)],
)
def test_large_jobs_stay_within_scan_and_shuffle_limits(
    spark, data_root, name, most_reads, most_shuffles
):
    input_dir = str(data_root / "sf0.1")
    row_counts = []
    with (
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}),
        rows_read(spark, row_counts, "Shuffle Records Written"),
        rows_read(spark, row_counts),
    ):
        catalogue()[name](spark, input_dir)
    read_ratio, shuffle_ratio = (
        n / spark.read.parquet(f"{input_dir}/listings.parquet").count()
        for n in row_counts
    )
    assert 1 < read_ratio <= most_reads and 1 < shuffle_ratio <= most_shuffles
