"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

import datetime
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from medlattice.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each standard table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple((key, _normalize_value(item)) for key, item in value.items())
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime.datetime):
        return value.astimezone(datetime.UTC).isoformat()
    return value


def _sorted_rows(table) -> list[tuple]:
    columns = (map(_normalize_value, column.to_pylist()) for column in table.columns)
    rows = zip(*columns, strict=True)
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8)
    return left == right


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that columns and rows match the query, ignoring row order; return the row count."""
    actual = df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema, strict=True):
        if not left.type.num_fields and "timestamp" not in str(left.type):
            assert left.type == right.type, left.name
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert left == right or all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    return actual.num_rows
