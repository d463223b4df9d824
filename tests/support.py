"""Test helpers for comparing results and querying the same input tables with DuckDB."""

from __future__ import annotations

import math
import re
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from brickyield.jobs import catalogue
from brickyield.sources.schemas import SCHEMAS
from brickyield.statements import build_sql_query

CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def rows_read(
    spark: SparkSession,
    counts: list[int],
    metric: str = "Records Read",
    over_tasks: Callable[[Iterable[int]], int] = sum,
) -> Iterator[None]:
    """Capture the block's event log and append the number of rows read from files to ``counts``."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf().set("spark.eventLog.compress", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *(
                "block",
                jvm.scala.Option.empty(),
                jvm.java.net.URI(Path(log_dir).as_uri()),
            ),
            conf.set("spark.eventLog.rolling.enabled", "false"),
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            yield
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = (Path(log_dir) / "block").read_text(encoding="utf-8")
    counts.append(over_tasks(map(int, re.findall(rf'"{metric}":(\d+)', events))))


def run_selected_jobs(
    request, spark: SparkSession, input_dir: str
) -> dict[str, Future]:
    """Concurrently run the job for each selected test that uses the requesting fixture."""

    def run_job(name: str) -> pa.Table:
        return catalogue()[name](spark, input_dir).toArrow()

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to one Parquet file using the input table's schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a folder. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    """Return the rows of an input table, sorted by its first column."""
    return (
        pq.read_table(f"{folder}/{table}.parquet")
        .sort_by(SCHEMAS[table].names[0])
        .to_pylist()
    )


def run_sql(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(query))


def run_reference_query(folder: str, name: str) -> pd.DataFrame:
    """Run the library's named SQL query in DuckDB and return the result."""
    return run_sql(folder, build_sql_query(name)).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: pa.Table | pd.DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns and rows, ignoring row order and comparing floats within tolerance."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected, preserve_index=False)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows

    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    float_cols = [col for col in actual.column_names if col not in exact_cols]

    def sort_key(row: dict) -> list:
        values = [row[col] for col in exact_cols]
        values += [row[col] and float(f"{row[col]:.10g}") for col in float_cols]
        return [(value is None, 0 if value is None else value) for value in values]

    pairs = zip(
        sorted(actual.to_pylist(), key=sort_key),
        sorted(expected.to_pylist(), key=sort_key),
    )
    for left, right in pairs:
        assert all(left[col] == right[col] for col in exact_cols), (left, right)
        assert all(_is_close(left[col], right[col], tolerance) for col in float_cols), (
            left,
            right,
        )


def assert_matches_reference_query(
    result: DataFrame | pa.Table, folder: str, name: str
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(folder, build_sql_query(name))
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by all selected columns with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(selected_df.columns).collect()]


def _is_close(actual: float | None, expected: float | None, tolerance: float) -> bool:
    if actual is None or expected is None:
        return actual is expected
    return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
