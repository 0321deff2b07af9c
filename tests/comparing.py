"""Helpers for comparing job results with expected rows or with the equivalent SQL run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def is_close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(is_close, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _non_float_sort_key(value) -> str:
    if isinstance(value, list | tuple):
        return "|".join(map(_non_float_sort_key, value))
    return "" if isinstance(value, float) else repr(value)


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, allowing for floating-point summation error."""
    actual_rows, expected_rows = (
        sorted(rows, key=lambda row: (_non_float_sort_key(row), repr(row)))
        for rows in (to_tuples(result), expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert is_close(row, expected_row), f"{row} != {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(query, data_dir)
    assert table.column_names == expected.column_names
    assert_rows_equal(table, to_tuples(expected))
