"""Helpers for comparing Spark results with DuckDB query results."""

from __future__ import annotations

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.inputs import SCHEMAS, input_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(input_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return pa.table(connection.sql(sql))


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in order, using Arrow so timestamps do not depend on the local time zone."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(_cast_to_utc(column).to_pylist() for column in table.columns)))


def to_sorted_tuples(table: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    return sorted(table if isinstance(table, list) else to_tuples(table), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | list[tuple],
    ordered: bool = False,
):
    """Assert that column names and rows match, including duplicates. Only floats are compared with a tolerance."""
    if not isinstance(expected, list):
        assert actual.schema.names == expected.schema.names
    actual_rows, expected_rows = (
        rows if isinstance(rows, list) else to_tuples(rows)
        for rows in (actual, expected)
    )
    if not ordered:
        actual_rows, expected_rows = to_sorted_tuples(actual_rows), to_sorted_tuples(
            expected_rows
        )
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_equal(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ, the first: {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def load_documented_schemas() -> dict[str, str]:
    """Return each job's output schema as documented in ``docs/JOBS.md``."""
    markdown = (Path(__file__).parents[1] / "docs/JOBS.md").read_text(encoding="utf-8")
    return dict(re.findall(r"^\| `(\w+)`.* `([^`]+)` \|$", markdown, re.MULTILINE))


def assert_columns(actual: pa.Table, expected_ddl: str):
    """Assert that column names, types and order match the DDL schema."""
    actual_schema = from_arrow_schema(actual.schema, prefer_timestamp_ntz=True)
    assert (
        actual_schema.simpleString() == StructType.fromDDL(expected_ddl).simpleString()
    )


def _cast_to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us", "UTC"))
        if getattr(column.type, "tz", None)
        else column
    )


def _sort_key(row: tuple) -> tuple:
    key_parts = [
        (value is None, repr(value) if isinstance(value, list) else value)
        for value in row
    ]
    return tuple(
        (is_null, round(value, 6) if isinstance(value, float) else value)
        for is_null, value in key_parts
    )


def _values_equal(found: object, wanted: object) -> bool:
    if found == wanted:
        return True
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-12)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    if isinstance(found, dict) and isinstance(wanted, dict):
        return _values_equal(list(found.items()), list(wanted.items()))
    both_sequences = isinstance(found, (list, tuple)) and isinstance(
        wanted, (list, tuple)
    )
    return (
        both_sequences
        and len(found) == len(wanted)
        and all(map(_values_equal, found, wanted))
    )
