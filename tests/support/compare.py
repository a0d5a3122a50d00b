"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from tillstream.plans.statements import load_job_statements, with_views
from tillstream.sources.inputs import INPUT_SCHEMAS

STATEMENTS = load_job_statements()


def run_sql(data_dir, statement):
    """Run a self-contained SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(statement))


def query_rows(data_dir, statement):
    """Run a SQL statement that may reference the shared views and return sorted tuples."""
    return to_sorted_rows(run_sql(data_dir, with_views(statement)))


def to_sorted_rows(result):
    """Convert a DataFrame or Arrow table to sorted tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a small relative tolerance for floats."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, rel=1e-11) if type(v) is float else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_values)
    assert len(actual) == len(expected)


def assert_matches_sql(job, result_df, data_dir):
    """Assert that a job's columns and rows match its reference SQL and return the row count."""
    expected = run_sql(data_dir, STATEMENTS[job.__name__])
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
    return expected.num_rows
