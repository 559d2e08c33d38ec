"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa

from orderlens.model import TABLES


def duckdb_result(data_dir, sql):
    connection = duckdb.connect()
    for table in TABLES:
        # DuckDB multiplies low-precision decimals in 64 bits, which overflows on the largest order items.
        price_cast = (
            "REPLACE (unit_price::DECIMAL(20, 2) AS unit_price)"
            if "unit_price" in table.types
            else ""
        )
        for name in (table.stored_name, table.feed_name):
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * {price_cast} FROM '{files}'"
                )
    return pa.table(connection.sql(sql))


def duckdb_rows(data_dir, sql):
    return _to_tuples(duckdb_result(data_dir, sql))


def assert_same_table(actual, expected, ordered=False):
    """Assert that column names and rows are equal, comparing doubles with a small tolerance."""
    actual = actual.toArrow()
    assert actual.column_names == expected.column_names
    actual_rows = _to_tuples(actual)
    expected_rows = _to_tuples(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def rows(df):
    """Collect the DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def sorted_rows(df):
    return sorted(
        rows(df), key=lambda row: [(value is not None, value) for value in row]
    )


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return isclose(one, other, rel_tol=1e-12, abs_tol=1e-9)
    return type(one) is type(other) and one == other


def _sort_key(row):
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
