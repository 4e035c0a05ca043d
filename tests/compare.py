"""Order-insensitive comparison of Spark results with DuckDB results or expected rows."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from bidloom.plans.dataset import Dataset
from bidloom.plans.sql_views import build_statement


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_reference_query(dataset: Dataset, query: str, **views: str) -> pd.DataFrame:
    """Run a query over the shared views in DuckDB and return the result."""
    return connect(dataset.folder).sql(build_statement(query, **views)).df()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect(data_dir).sql(sql)
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual_rows) == len(expected_rows)


def _approx_if_float(value):
    is_float = isinstance(value, float)
    return pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True) if is_float else value


def _sorted_rows(rows) -> list[tuple]:
    def sort_key(row):
        rounded_floats = [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]
        return (
            repr([value for value in row if not isinstance(value, float)]),
            rounded_floats,
        )

    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(_as_tuples, collected_rows), key=sort_key)


def _as_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_as_tuples, value)) if isinstance(value, (list, tuple)) else value
