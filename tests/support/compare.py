"""Compare a job's output with that of its reference SQL query, as multisets of rows."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from fleetloom.crosscheck import build_crosscheck_sql
from fleetloom.sources.schemas import LANDED_SCHEMAS

JSON_COLUMNS = {"response_actions", "nested_value", "samples"}


def compute_expected_rows(statement: str, landing_dir: str) -> pa.Table:
    """Run the reference SQL for a job or a shared CTE in DuckDB and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in LANDED_SCHEMAS:
            path = Path(landing_dir) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{file_pattern}'")
        return connection.sql(build_crosscheck_sql(statement)).to_arrow_table()


def describe_first_difference(actual: pa.Table, expected: pa.Table) -> str:
    """Describe the first difference between two tables, or return '' if they match."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names} instead of {expected.column_names}"
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    count_summary = f"{len(actual_rows)} rows, {len(expected_rows)} expected"
    for row, expected_row in zip(actual_rows, expected_rows):
        if mismatches := {
            name: (row[name], expected_row[name])
            for name in row
            if _column_differs(row, expected_row, name)
        }:
            return f"{count_summary}; (got, expected) {mismatches} in {row}"
    return "" if len(actual_rows) == len(expected_rows) else count_summary


def _column_differs(actual_row: dict, expected_row: dict, column: str) -> bool:
    if isinstance(actual_row[column], float) and isinstance(
        expected_row[column], float
    ):
        return not math.isclose(
            actual_row[column], expected_row[column], rel_tol=1e-7, abs_tol=1e-9
        )
    return actual_row[column] != expected_row[column]


def _sorted_rows(table: pa.Table) -> list[dict]:
    rows = [
        {name: _normalize_value(name, value) for name, value in row.items()}
        for row in table.to_pylist()
    ]
    return sorted(rows, key=lambda row: [_to_sort_key(value) for value in row.values()])


def _normalize_value(column: str, value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if column in JSON_COLUMNS and isinstance(value, str):
        return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
    return value


def _to_sort_key(value) -> str:
    return f"{value:.6g}" if isinstance(value, float) else repr(value)
