"""Helpers for comparing a DataFrame with expected rows or a DuckDB query, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, converting structs to tuples and timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the executed plan."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def query_tables(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with a view for every ``<table>.parquet`` in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            files = f"{table}/*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both contain the same rows, including duplicates. Floats are compared with a tolerance."""
    actual_rows = (
        collect_rows(actual) if isinstance(actual, DataFrame) else _sort_rows(actual)
    )
    expected_rows = _sort_rows(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if left != right and not _is_close(left, right)
    ]
    assert (
        not mismatches
    ), f"{len(actual_rows)} rows for {len(expected_rows)} expected; first (found, expected): {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus {actual_rows[len(expected_rows) :][:3]}, missing {expected_rows[len(actual_rows) :][:3]}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that a DataFrame has the columns, types and rows of a DuckDB query. Returns the row count."""
    expected = query_tables(data_dir, sql)
    assert actual.dtypes == [
        (f.name, f.dataType.simpleString()) for f in from_arrow_schema(expected.schema)
    ]
    assert_rows_equal(actual, collect_rows(expected))
    return expected.num_rows


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> str:
        return repr(
            [f"{value + 0:.6g}" if isinstance(value, float) else value for value in row]
        )

    return sorted((_normalize_value(tuple(row)) for row in rows), key=sort_key)


def _normalize_value(value: Any) -> Any:
    if isinstance(value, (dict, tuple)):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    if isinstance(value, list):
        return list(map(_normalize_value, value))
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _is_close(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    if isinstance(one, (tuple, list)) and isinstance(other, (tuple, list)):
        return len(one) == len(other) and all(map(_is_close, one, other))
    return one == other
