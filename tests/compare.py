"""Helpers for comparing Spark results against DuckDB results and plain Python rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return in_order(zip(*(column.to_pylist() for column in table.columns)))


def in_order(rows) -> list[tuple]:
    def sort_key(row):
        rounded = [
            float(f"{value:.7g}") if isinstance(value, float) else value
            for value in row
        ]
        return [(value is not None, 0 if value is None else value) for value in rounded]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual = collect_sorted_rows(actual)
    expected = in_order(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir) -> None:
    """Assert that column names, types and rows match ``sql`` run on the tables in ``data_dir``."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_rows(actual, collect_sorted_rows(expected))


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
