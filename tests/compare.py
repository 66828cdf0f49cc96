"""Helpers for comparing query results as multisets of rows, ignoring order."""

import math

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

SQL_TABLES = ("pop_rows", "pop_info", "issued_forecasts", "meter_lines", "traffic_wide")


def parametrize_queries(*queries):
    """Parametrize a test over queries. The ``result`` fixture provides each query's rows."""
    return pytest.mark.parametrize("query", queries)


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SQL_TABLES:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _row_sort_key(row):
    """Build a sort key with non-float values first, so rounding error does not change how rows are paired."""
    values = [
        item
        for value in row
        for item in (value if isinstance(value, (list, tuple)) else [value])
    ]
    non_floats = [str(value) for value in values if not isinstance(value, float)]
    return non_floats, [
        round(value, 6) if math.isfinite(value) else -math.inf
        for value in values
        if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected


def to_sorted_tuples(rows):
    return sorted(
        (
            tuple(row)
            for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
        ),
        key=_row_sort_key,
    )


def assert_same_rows(actual, expected, tolerance=1e-8):
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for row, expected_row in zip(actual, expected):
        assert _values_match(
            row, expected_row, tolerance
        ), f"{row} != {expected_row} (of {len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
