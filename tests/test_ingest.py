"""Tests for ingesting raw CSV lines. The malformed lines are synthetic."""

import csv
import re

from brickyield.operators.ingest import parse_address_lines, parse_listing_lines
from brickyield.plans.preparation import (
    import_csv_files,
    ingest_address_files,
    ingest_listing_files,
)
from brickyield.session import create_small_df
from brickyield.sources.outputs import OutputFolder
from brickyield.sources.schemas import ADVERT_SCHEMA, SCHEMAS
from brickyield.sources.tables import read_table
from tests.support import read_rows, collect_sorted_rows, session_settings, write_tables

INTEGER_COLUMNS = ("rooms", "garages", "interior_quality", "sold")
NULL_MARKERS = ("", "NaN", "NA")


def make_lines_df(spark, file_name, lines):
    rows = [
        (line_no, file_name, line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]
    return create_small_df(spark, rows, SCHEMAS["listing_lines"])


def parse_csv_line(line):
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return []


def number_of(text):
    return (
        float(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
        else None
    )


def expected_listing(header, line):
    if len(parse_csv_line(line)) != len(header):
        return ("bad_shape", *[None] * 9)
    fields = {
        name: text.strip(" ")
        for name, text in zip(header, parse_csv_line(line))
        if name
    }
    values = {
        name: number_of(text)
        for name, text in fields.items()
        if text not in NULL_MARKERS
    }
    if None in values.values() or not all(
        value.is_integer() and -(2**31) <= value < 2**31
        for name, value in values.items()
        if name in INTEGER_COLUMNS
    ):
        return ("bad_number", *[None] * 9)
    return ("ok", *map(values.get, ADVERT_SCHEMA.names))


def expected_address(line):
    fields = parse_csv_line(line)
    if len(fields) != 6:
        return ("bad_shape", *[None] * 5)
    longitude, latitude = map(number_of, fields[4:])
    if None in (latitude, longitude) or abs(latitude) > 90 or abs(longitude) > 180:
        return ("bad_coordinates", *[None] * 5)
    return ("ok", latitude, longitude, *(text or None for text in fields[1:4]))


def test_listing_ingestion_matches_csv_module(cluster_like, medium_market):
    lines = read_rows(medium_market, "listing_lines")
    headers = {
        row["file_name"]: parse_csv_line(row["line"])
        for row in lines
        if row["line_no"] == 1
    }
    expected = [
        (line_id, file_name.split("_")[0], *expected_listing(headers[file_name], line))
        for line_id, file_name, line_no, line in (row.values() for row in lines)
        if line_no > 1 and line
    ]
    assert collect_sorted_rows(
        ingest_listing_files(cluster_like, medium_market)
    ) == sorted(expected)


def test_address_ingestion_matches_csv_module(spark, medium_market):
    expected = [
        (row["line_id"], *expected_address(row["line"]))
        for row in read_rows(medium_market, "address_lines")
        if row["line_no"] > 1 and row["line"]
    ]
    assert collect_sorted_rows(ingest_address_files(spark, medium_market)) == sorted(
        expected
    )


def test_listing_parser_handles_edge_cases(spark):
    cases = {
        'x," 1.5e3 ", +3.0 ': ("ok", 1500.0, 3),
        '"a,b",.5,-2147483648': ("ok", 0.5, -(2**31)),
        ',"NA", NaN': ("ok", None, None),
        ",7.,3e0": ("ok", 7.0, 3),
        **dict.fromkeys(
            [
                ",1,2147483648",
                ",1,3.5",
                ",1d,1",
                ",Infinity,1",
                ",1e999,1",
                ',"1,5",1',
                ",\t1,1",
            ]
            + [",nan,1", ",0x10,1", ",٣,1", ",1\n,1", ',"' + "long, " * 50_000 + '",1'],
            ("bad_number", None, None),
        ),
        **dict.fromkeys([",1", ",1,2,", ',1,"2', " "], ("bad_shape", None, None)),
    }
    lines = make_lines_df(spark, "targets_7_b.csv", [",value,rooms", *cases, ""])
    parsed = parse_listing_lines(lines)
    assert [
        row[1:]
        for row in collect_sorted_rows(parsed, "line_no", "status", "value", "rooms")
    ] == list(cases.values())
    assert set(collect_sorted_rows(parsed, "source", "sold")) == {("targets", None)}


def test_all_named_fields_must_be_numeric(spark):
    lines = make_lines_df(
        spark, "listings_0.csv", [",value,note", "x,5,abc", "x,5,1.5", "x,5,NA"]
    )
    assert [
        row[1]
        for row in collect_sorted_rows(parse_listing_lines(lines), "line_no", "status")
    ] == [*("bad_number", "ok", "ok")]


def test_quote_inside_unquoted_field_is_literal(spark):
    lines = [
        "header",
        '0,Rua 5" A,C,p,1,2',
        '0,Ed. "Sol, Rua" A,C,p,1,2',
        '0,"A"",C,p,1,2',
    ]
    parsed = parse_address_lines(make_lines_df(spark, "addresses_0.csv", lines))
    assert collect_sorted_rows(parsed, "line_no", "status", "address") == [
        *[(2, "ok", 'Rua 5" A'), (3, "bad_shape", None), (4, "bad_shape", None)]
    ]


def test_address_import_maps_columns_by_header(spark, tmp_path):
    files = {"addresses": "latitude,longitude,endereço\n-12,-53,Rua A\n"}
    for name in ("listings", "targets", "addresses"):
        (tmp_path / f"{name}.csv").write_text(
            files.get(name, "value\n1\n"), encoding="utf-8"
        )
    import_csv_files(spark, str(tmp_path), str(tmp_path / "out"))
    imported = OutputFolder(spark, str(tmp_path / "out")).read("addresses")
    assert collect_sorted_rows(imported.drop("place_id")) == [
        (-12.0, -53.0, "Rua A", None, None)
    ]


def test_address_parser_preserves_quotes_backslashes_and_whitespace(spark):
    lines = [
        "header",
        '0,"Ed. ""Sol"", Rua A\\", Água\t,"",-180,90',
        '1,"""",,,180.01,0',
    ]
    parsed = parse_address_lines(make_lines_df(spark, "addresses_0.csv", lines))
    assert [row[4:] for row in collect_sorted_rows(parsed)] == [
        ("ok", 90.0, -180.0, 'Ed. "Sol", Rua A\\', " Água\t", None),
        ("bad_coordinates", None, None, None, None, None),
    ]


def test_file_ingestion_is_idempotent(spark, tmp_path):
    def ingest_files(folder, files):
        lines = [
            (name, n, line)
            for name, text in files.items()
            for n, line in enumerate(text, 1)
        ]
        columns = SCHEMAS["listing_lines"].names
        rows = [
            dict(zip(columns, (line_id, *line))) for line_id, line in enumerate(lines)
        ]
        inputs = write_tables(tmp_path / folder, listing_lines=rows)
        return ingest_listing_files(spark, inputs, str(tmp_path / "out")).count()

    initial_files = {"listings_0.csv": ["value,sold", "5,1", "five,1"]}
    assert ingest_files("monday", initial_files) == 2
    assert (
        ingest_files("tuesday", {**initial_files, "targets_0.csv": ["value", "7"]}) == 3
    )

    output = OutputFolder(spark, str(tmp_path / "out"))
    for name, expected in {"listings": [(1, 5.0)], "targets": [(4, 7.0)]}.items():
        assert collect_sorted_rows(output.read(name), "unit_id", "value") == expected
    assert collect_sorted_rows(output.read("quarantine").drop("line_id")) == [
        ("listings_0.csv", 3, "five,1", "bad_number")
    ]


def test_imports_csv_files_as_input_tables(cluster_like, small_market, tmp_path):
    for table in ("listing_lines", "address_lines"):
        for row in sorted(
            read_rows(small_market, table), key=lambda row: row["line_no"]
        ):
            with open(
                tmp_path / row["file_name"], "a", encoding="utf-8", newline=""
            ) as file:
                file.write(f"{row['line']}\r\n")
    with session_settings(cluster_like, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rejected = import_csv_files(cluster_like, str(tmp_path), str(tmp_path / "out"))

    imported_dir = (
        OutputFolder(cluster_like, str(tmp_path / "out")).latest().folder.path
    )
    units = ingest_listing_files(cluster_like, small_market)
    addresses = ingest_address_files(cluster_like, small_market).selectExpr(
        "*", "'addresses' source"
    )
    for name, parsed in {
        "listings": units,
        "targets": units,
        "addresses": addresses,
    }.items():
        key_col, *data_cols = SCHEMAS[name].names
        expected = parsed.filter(f"status = 'ok' AND source = '{name}'")
        table = read_table(cluster_like, imported_dir, name)
        assert collect_sorted_rows(table, *data_cols) == collect_sorted_rows(
            expected, *data_cols
        )
        assert len(set(collect_sorted_rows(table, key_col))) == expected.count() > 0
    assert rejected.count() == sum(
        df.filter("status <> 'ok'").count() for df in (units, addresses)
    )
