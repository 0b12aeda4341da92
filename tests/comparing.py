"""Helpers to collect, normalize and compare Spark and DuckDB results."""

import math
from datetime import UTC, datetime
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from bucketmeter.plans.plain_sql import expand_shared_sql
from bucketmeter.sources.tables import TABLE_SCHEMAS


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot change the order."""
    non_float_key = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _normalize_and_sort(records: Any) -> list[tuple]:
    return sorted(
        (tuple(map(_normalize_value, record)) for record in records), key=_sort_key
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the given columns, as sorted tuples with timestamps in naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _normalize_and_sort(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return the column names and sorted rows."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = conn.sql(query)
        return list(result.columns), _normalize_and_sort(result.fetchall())


def collect_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the sorted rows of a query that may reference the shared SQL definitions."""
    return run_sql(data_dir, expand_shared_sql(query))[1]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted lists of rows match, tolerating floating-point error from summation order."""

    def values_match(left: Any, right: Any) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
        return left == right

    for row, expected_row in zip(actual, expected):
        assert all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}; {len(actual)} rows for {len(expected)}"
    assert len(actual) == len(expected), f"{len(actual)} rows for {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected)
