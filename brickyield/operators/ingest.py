"""Parse raw CSV lines into typed rows, with a validation status for each line.

Lines are parsed independently, so a single large file can be split across many tasks.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    substring_index,
    transform,
    translate,
    trim,
    when,
    zip_with,
)
from pyspark.sql.types import IntegerType

from brickyield.functions.csv_fields import (
    NULL_MARKERS,
    split_fields,
    to_number,
    try_cast_int,
    unquote,
)
from brickyield.functions.geo import format_dms, has_valid_coordinates
from brickyield.operators.joins import join_lookup
from brickyield.operators.ordering import add_row_numbers
from brickyield.sources.schemas import ADVERT_SCHEMA, SCHEMAS
from brickyield.sources.scratch import materialize

OK = "ok"
LINE_COLUMNS = ("file_name", "line_no", "line")

# Address file fields in source order, mapped to their header names.
ADDRESS_FIELDS = {
    "index": "",
    "address": "endereço",
    "geocoded_neighborhood": "new_bairro",
    "point_location": "point_location",
    "longitude": "longitude",
    "latitude": "latitude",
}


def add_line_numbers(raw_df: DataFrame) -> DataFrame:
    """Add a global ``line_id`` and a 1-based per-file ``line_no`` to ``read_text_lines`` rows."""
    numbered = add_row_numbers(raw_df, ["file_name", "place"], "line_id").rows
    file_stats = numbered.groupBy("file_name").agg(
        F.min("line_id").alias("first_id"), count("*").alias("lines")
    )
    joined = join_lookup(
        numbered, file_stats, ["file_name"], spread_by=["line_id"], weight="lines"
    )
    return joined.selectExpr(
        "line_id", "file_name", "line_id - first_id + 1 AS line_no", "line"
    )


def parse_listing_lines(lines: DataFrame) -> DataFrame:
    """Parse listing and target lines into typed rows, mapping fields by each file's header.

    ``status`` is ``bad_shape`` for an unclosed quote or the wrong field count, ``bad_number``
    for a named field that is neither missing nor a number of its column's type, and otherwise
    ``ok``. Ranges are not checked. ``source`` is the file name up to its first underscore.
    """
    records = _map_fields_by_header(lines, [[name] for name in ADVERT_SCHEMA.names])
    cleaned_df = records.withColumn("texts", transform("texts", _trim_and_unquote))
    numeric_df = cleaned_df.withColumn("numbers", transform("texts", to_number))

    def is_invalid_number(text: Column, number: Column) -> Column:
        return number.isNull() & ~text.isin(*NULL_MARKERS)

    columns = {}
    error_conditions = [
        array_contains(zip_with("texts", "numbers", is_invalid_number), True)
    ]
    for index, field in enumerate(ADVERT_SCHEMA):
        columns[field.name] = number = get("numbers", index)
        if field.dataType == IntegerType():
            columns[field.name] = try_cast_int(number)
            error_conditions.append(
                is_invalid_number(get("texts", index), col(field.name))
            )
    typed_df = numeric_df.withColumns(columns)
    status = (
        when(_has_wrong_field_count(), "bad_shape")
        .when(reduce(operator.or_, error_conditions), "bad_number")
        .otherwise(OK)
    )
    source = substring_index("file_name", "_", 1)
    return _nullify_invalid_rows(
        typed_df, {"source": source, "status": status}, ADVERT_SCHEMA.names
    )


def parse_address_lines(lines: DataFrame, by_header: bool = False) -> DataFrame:
    """Parse address lines into typed rows. Text is kept as is; empty fields become null.

    Fields are mapped by position, or by each file's header if ``by_header`` is set.
    ``status`` is ``bad_shape`` for an unclosed quote or the wrong field count,
    ``bad_coordinates`` unless both coordinates are numeric and in range, and otherwise ``ok``.
    """
    positional_columns = {"texts": col("fields"), "width": lit(len(ADDRESS_FIELDS))}
    if by_header:
        records = _map_fields_by_header(lines, list(ADDRESS_FIELDS.items()))
    else:
        records = _parse_records(lines).withColumns(positional_columns)
    text_df = records.withColumns(
        {
            name: nullif(unquote(get("texts", index)), lit(""))
            for index, name in enumerate(ADDRESS_FIELDS)
        }
    )
    typed_df = text_df.withColumns(
        {c: to_number(col(c)) for c in ("latitude", "longitude")}
    )
    status = (
        when(_has_wrong_field_count(), "bad_shape")
        .when(~has_valid_coordinates(), "bad_coordinates")
        .otherwise(OK)
    )
    data_columns = [
        "latitude",
        "longitude",
        "address",
        "geocoded_neighborhood",
        "point_location",
    ]
    return _nullify_invalid_rows(typed_df, {"status": status}, data_columns)


def to_address_file_layout(places: DataFrame) -> DataFrame:
    """Convert places to the raw address file layout, replacing line breaks with spaces."""
    fields = {
        "index": monotonically_increasing_id(),
        "point_location": format_dms(col("latitude"), col("longitude")),
        **{
            name: translate(name, "\r\n", "  ")
            for name in ("address", "geocoded_neighborhood")
        },
    }
    return (
        places.withColumns(fields)
        .select(*ADDRESS_FIELDS)
        .toDF(*ADDRESS_FIELDS.values())
    )


def select_valid_rows(parsed_df: DataFrame, table: str) -> DataFrame:
    """Return the valid rows in an input table's schema, using ``line_id`` as the primary key."""
    key, *data_columns = SCHEMAS[table].names
    return parsed_df.filter(col("status") == OK).select(
        col("line_id").alias(key), *data_columns
    )


def quarantine(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their file name, line number and rejection reason."""
    rejected_df = parsed_df.filter(col("status") != OK)
    return rejected_df.select("line_id", *LINE_COLUMNS, col("status").alias("reason"))


def _parse_records(lines: DataFrame) -> DataFrame:
    data_lines = lines.filter((col("line_no") > 1) & (col("line") != ""))
    return data_lines.withColumn("fields", split_fields("line"))


def _map_fields_by_header(
    lines: DataFrame, columns: Sequence[Sequence[str]]
) -> DataFrame:
    """Parse records, adding the header's field count as ``width`` and named fields as ``texts``.

    ``texts`` starts with ``columns``, each given as its header aliases and null if absent.
    """
    header_groups = lines.filter(col("line_no") == 1).groupBy("file_name")
    header_fields = split_fields(min_by("line", "line_id"))
    headers = header_groups.agg(
        transform(header_fields, _trim_and_unquote).alias("names")
    )
    positions = (
        array(*(array_position("names", name) for name in names)) for names in columns
    )
    expected_indices = array(*(array_max(matches) - 1 for matches in positions))
    named_indices = array_compact(
        transform("names", lambda name, i: when(name != "", i))
    )
    indices = concat(expected_indices, array_except(named_indices, expected_indices))
    layouts = headers.withColumns(
        {"width": array_size("names"), "places": indices}
    ).drop("names")
    layouts = materialize(layouts, "headers")
    joined = join_lookup(
        _parse_records(lines), layouts, ["file_name"], "left", spread_by=["line_id"]
    )
    return joined.withColumn("texts", transform("places", lambda i: get("fields", i)))


def _trim_and_unquote(field: Column) -> Column:
    return trim(unquote(trim(field)))


def _has_wrong_field_count() -> Column:
    return coalesce(array_size("fields") != col("width"), lit(True))


def _nullify_invalid_rows(
    df: DataFrame, metadata: Mapping[str, Column], data_columns: list[str]
) -> DataFrame:
    masked = [when(col("status") == OK, col(name)).alias(name) for name in data_columns]
    return df.withColumns(dict(metadata)).select(
        "line_id", *LINE_COLUMNS, *metadata, *masked
    )
