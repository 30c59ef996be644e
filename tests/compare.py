"""Helpers for comparing a DataFrame with a DuckDB query or expected rows, ignoring row order."""

from collections.abc import Iterable
from datetime import UTC, datetime
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wordtide.sources.tables import TABLE_SCHEMAS

DUCKDB_TO_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
            )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, normalizing timestamps to naive UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return _normalize_rows(zip(*columns, strict=True))


def assert_rows_equal(df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    """Assert that ``df`` contains exactly the expected rows, comparing floats with a small tolerance."""
    actual = collect_sorted_rows(df)
    expected = _normalize_rows(expected_rows)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that ``df`` matches the DuckDB query's column names, types and rows, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(query)
        types = [
            DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types, strict=True)), (
            df.dtypes,
            result.columns,
            types,
        )
        expected = result.fetchall()
    assert_rows_equal(df, expected)
    return len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    plan = get_physical_plan(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan, plan


def _normalize_rows(rows: Iterable[tuple]) -> list[tuple]:
    normalized = [tuple(map(_normalize_value, row)) for row in rows]
    return sorted(
        normalized, key=lambda row: [(value is not None, value) for value in row]
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
