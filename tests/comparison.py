"""Helpers for comparing Spark results against DuckDB or other Spark results."""

from __future__ import annotations

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only `columns`."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=_sort_key)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, order and types, and equal rows in any order. Floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(actual, run_duckdb(sql, data_dir))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return (name, type) pairs. Decimals report only their scale, as Spark and DuckDB widen precision differently."""
    return [
        (
            field.name,
            (
                f"decimal scale {field.type.scale}"
                if pa.types.is_decimal(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    floats_last = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return sorted(zip(*[column.to_pylist() for column in floats_last]), key=_sort_key)


def _sort_key(row: Sequence) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-10)
    return got == wanted
