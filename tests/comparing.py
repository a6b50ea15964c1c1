"""Assertion helpers for comparing DataFrames with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from tillhouse.sources.datasets import SCHEMAS, get_table_path


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return tuple(value) if isinstance(value, list) else value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in order, using Arrow to avoid conversion to the local time zone."""
    columns = [
        map(_normalize_value, column.to_pylist()) for column in df.toArrow().columns
    ]
    return list(zip(*columns))


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[Iterable]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_sort_key
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(dataset: str, sql: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.read_parquet(get_table_path(dataset, name)).create_view(name)
    return connection.execute(sql)


def assert_matches_sql(df: DataFrame, dataset: str, sql: str) -> None:
    result = run_sql(dataset, sql)
    assert df.columns == [column[0] for column in result.description]
    assert_rows(df, result.fetchall())


def assert_records(df: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that the DataFrame matches the records, ignoring keys that are not in its schema."""
    assert_rows(df, ([record[name] for name in df.columns] for record in expected))
