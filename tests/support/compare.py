"""Helpers for comparing DataFrames with expected rows, ignoring row order."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

TABLES = (
    "report_pages",
    "portal_pages",
    "mailbox_pages",
    "raw_messages",
    "listing_history",
    "embeddings",
    "documents",
)


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb_query(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_name in TABLES:
            if Path(f"{data_dir}/{table_name}.parquet").exists():
                connection.register(
                    table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
                )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_rows(df, expected: list[dict]) -> None:
    """Assert that ``df`` has exactly the expected rows, comparing only its columns and allowing for float rounding."""
    columns = df.columns
    actual_rows, expected_rows = (
        sorted(
            ([_normalize_value(row[name]) for name in columns] for row in rows),
            key=_sort_key,
        )
        for rows in (collect_rows(df), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert not mismatches, f"row {actual_row[:3]}: got and wanted {mismatches}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_tuples(df, *expected: tuple) -> None:
    """Assert that ``df`` has exactly the expected rows. Each tuple must have one value per column."""
    assert_rows(df, [dict(zip(df.columns, row, strict=True)) for row in expected])


def get_declared_columns(query_name: str) -> list[tuple[str, str]]:
    """Return a query's expected output schema as ordered (name, type) pairs."""
    lines = (Path(__file__).parent / "query_columns.txt").read_text().splitlines()
    columns = dict(line.split(": ") for line in lines)[query_name]
    return [tuple(column.split(" ")) for column in columns.split(", ")]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    return round(value.timestamp() * 1e6) if isinstance(value, datetime) else value


def _sort_key(row: list) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
