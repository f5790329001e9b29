"""Helpers for comparing a DataFrame's column names, types and rows with a DuckDB query result, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(sql: str, folder: Path | str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in a folder and return its columns and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{table_path}')"
            )
        connection.execute(f"CREATE TABLE outcome AS {sql}")
        schema_rows = connection.execute("DESCRIBE outcome").fetchall()
        columns = [
            (name, SPARK_TYPE_NAMES.get(dtype, dtype.lower()))
            for name, dtype, *_ in schema_rows
        ]
        return columns, connection.execute("SELECT * FROM outcome").fetchall()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal in any order, allowing for floating-point error due to summation order."""

    def sort_key(row: tuple) -> list:
        return [
            (
                value is None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-13)
        return left == right

    for actual_row, expected_row in zip(
        sorted(map(tuple, actual), key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, folder: Path | str) -> None:
    expected_dtypes, expected_rows = run_sql(sql, folder)
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"found {actual_df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(actual_df.collect(), expected_rows)
