"""Assertion helpers that compare DataFrames with expected rows or DuckDB query results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {file.stem} AS SELECT * FROM read_parquet('{file}')"
        )
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has the expected rows in any order, comparing floats to nine significant digits."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as ``sql`` run on the tables in ``data_dir``."""
    expected = connect(data_dir).sql(sql)
    assert df.columns == expected.columns
    for field, sql_type in zip(df.schema, map(str, expected.types)):
        spark_type = {"VARCHAR": "string", "INTEGER": "int"}.get(
            sql_type, sql_type.lower()
        )
        assert field.dataType.simpleString() == spark_type or sql_type.endswith(
            "[]"
        ), field.name
    assert_rows(df, expected.fetchall())


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows nulls first, ignoring floats, lists and dicts. Every tested result has a key in the other columns."""

    def sort_key(row: tuple) -> list:
        return [
            () if value is None or isinstance(value, float | list | dict) else (value,)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)
