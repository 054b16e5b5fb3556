"""Helpers for comparing DataFrames with each other and with DuckDB, ignoring row order."""

import importlib
import importlib.util
import math
from datetime import datetime
from pathlib import Path

import duckdb

from adweave.catalog import QUERIES
from adweave.feeds import FEEDS

_SPARK_TYPES = {"VARCHAR": "string", "VARCHAR[]": "array<string>", "INTEGER": "int"}


def get_reference_sql(name):
    """Return the DuckDB reference SQL for the query ``name``, or None if it has none."""
    module = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module):
        return getattr(importlib.import_module(module), name.upper(), None)
    return None


def run_duckdb(data_dir, sql):
    connection = duckdb.connect()
    for name in [name for feed in FEEDS for name in (feed.table, feed.archive)]:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection.sql(sql)


def rows(df):
    """Collect a DataFrame as sorted tuples, with timestamps as naive UTC datetimes."""
    table = df.toArrow()
    return normalize_and_sort(zip(*[column.to_pylist() for column in table.columns]))


def normalize_and_sort(records):
    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    def sort_key(row):
        return [
            f"{value:.7g}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted((tuple(map(strip_timezone, row)) for row in records), key=sort_key)


def assert_rows(df, expected):
    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = rows(df)
    expected = normalize_and_sort(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the same schema and rows as ``sql`` run against ``data_dir``."""
    expected = run_duckdb(data_dir, sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types)), f"{df.dtypes} != {types}"
    assert_rows(df, expected.fetchall())
