"""Helpers for comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def as_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | list | np.ndarray)
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(left, right):
    if isinstance(left, list | np.ndarray):
        return len(left) == len(right) and np.allclose(left, right, rtol=0, atol=1e-9)
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, including duplicates, in any order, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(
            (
                as_tuples(rows.toArrow())
                if isinstance(rows, DataFrame)
                else map(tuple, rows)
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n got    {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(expected)
