"""Helpers for collecting results, inspecting plans and comparing results against DuckDB."""

import re
import tomllib
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pytest

from tillhouse.expected_sql import expected_sql


def collect_sorted_rows(df, *expressions):
    """Collect a DataFrame as sorted tuples, nulls first. Timestamps are timezone-aware."""
    table = (df.selectExpr(*expressions) if expressions else df).toArrow()
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=_row_sort_key)


def executed_plan(df):
    """Execute a DataFrame and return the final plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily set Spark configs. On exit they reset to defaults, not to previous values."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def run_duckdb(source_dir, statement):
    """Run a SQL statement over the tables in a source directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).iterdir():
            if path.suffix == ".csv":
                connection.read_csv(
                    str(path), header=True, all_varchar=True
                ).create_view(path.stem)
            elif path.suffix == ".parquet":
                files = str(path / "*.parquet" if path.is_dir() else path)
                connection.read_parquet(files).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def collect_sql_rows(source_dir, statement):
    """Return the sorted rows of a DuckDB query, which may reference library queries by name."""
    table = run_duckdb(source_dir, expected_sql("wanted_rows", wanted_rows=statement))
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=_row_sort_key)


def get_expected_columns(query_name):
    """Return the ordered (name, type) pairs of a query's output schema contract."""
    schemas = tomllib.loads(
        Path(__file__).with_name("result_columns.toml").read_text("utf-8")
    )
    return [tuple(column.split()) for column in re.split(r",\s", schemas[query_name])]


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables contain the same rows, ignoring row and column order."""
    names = sorted(expected.column_names)
    assert sorted(actual.column_names) == names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual, names),
        _to_sorted_tuples(expected, names),
        strict=True,
    ):
        approx_row = [
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert dict(zip(names, actual_row, strict=True)) == dict(
            zip(names, approx_row, strict=True)
        )


def _to_sorted_tuples(table, names):
    rows = [
        [v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row.values()]
        for row in table.select(names).to_pylist()
    ]
    return sorted(
        rows,
        key=lambda row: _row_sort_key(
            v for v in row if not isinstance(v, float | None)
        ),
    )


def _row_sort_key(row):
    return [(value is not None, type(value).__name__, value) for value in row]
