"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwright.sources.tables import SCHEMAS, table_path

# Disable the optimising JIT compiler: a workload of many small queries runs faster without it.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def start_session() -> SparkSession:
    """Start a local session with one task retry. Its non-UTC time zone exposes UTC assumptions."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def data_folder(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(**offset: float) -> datetime:
    """Return ``START`` plus an offset given as ``timedelta`` keyword arguments."""
    return START + timedelta(**offset)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build the named shop table in Arrow. Ids default to 1, 2, ... and other columns to null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    rows_with_ids = [
        {schema.names[0]: row_id, **row} for row_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_ids, schema)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write every shop table as Parquet. Those missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def read_first_product_rows(data_dir: str) -> dict[int, dict]:
    """Return the first product feed row for each (title, sku), keyed by ``row_id``."""
    rows_desc = sorted(
        read_stored_rows(data_dir, "product_feed"), key=lambda row: -row["row_id"]
    )
    first_by_key = {(row["title"], row["sku"]): row for row in rows_desc}
    return {row["row_id"]: row for row in first_by_key.values()}


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(statement))


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert _columns(actual) == _columns(expected)
    assert_same_rows(actual, expected)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that rows match in any order, tolerating float error caused by summation order."""
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert actual.num_rows == expected.num_rows


def _columns(arrow_table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in arrow_table.schema]


def _sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if value is None or value != value:
            return (value is not None, 0)
        return (2, repr(value) if isinstance(value, (list, dict)) else value)

    def column_to_list(column: pa.ChunkedArray) -> list:
        is_timestamp = pa.types.is_timestamp(column.type)
        return (
            column.cast(pa.timestamp("us", "UTC")) if is_timestamp else column
        ).to_pylist()

    return sorted(
        zip(*map(column_to_list, arrow_table.columns)),
        key=lambda row: tuple(map(sort_key, row)),
    )


def _same_value(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
