"""Helpers for comparing a job's result with expected rows or a DuckDB query, ignoring row order."""

import csv
import json
from datetime import datetime
from pathlib import Path

import duckdb
import pytest

from catalogflow.sources.inputs import SCHEMAS


def connect(data_dir, **dir_overrides):
    """Open an in-memory DuckDB with a view of each input table, read from `data_dir` unless overridden per table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(dir_overrides.get(table, data_dir)) / f"{table}.parquet"
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _normalize_value(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_rows(rows):
    rows = [tuple(map(_normalize_value, row)) for row in rows]
    return sorted(
        rows,
        key=lambda row: (
            repr([cell for cell in row if not isinstance(cell, float)]),
            repr(row),
        ),
    )


def collect_rows(df):
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_rows(df, expected):
    actual = _sort_rows(collect_rows(df))
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(c, rel=1e-9, abs=1e-9) if isinstance(c, float) else c
                for c in expected_row
            )
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, data_dir):
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        rows = expected.fetchall()
    assert rows, "the tables do not exercise this job"
    assert_rows(df, rows)


def csv_files(export_dir):
    """List the files referenced by a CSV export's latest manifest, without using Spark."""
    (part,) = json.loads(max(Path(export_dir).glob("_manifests/*.json")).read_text())[
        "parts"
    ]
    return sorted(Path(export_dir, part["folder"]).glob("*.csv"))


def csv_lines(export_dir):
    """Read the rows of a CSV export as dicts, in file order."""
    rows = []
    for path in csv_files(export_dir):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows
