"""Compare Spark results with DuckDB results or with each other."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from stocktide.sources.schemas import TABLES

# Floating-point sums vary in their last bits with summation order. Results that are then rounded to eight
# decimal places can round either way near a tie.
RELATIVE_TOLERANCE = 1e-10
ABSOLUTE_TOLERANCE = 1.1e-8

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(source_dir):
    """Return a DuckDB connection with a view for each table in ``source_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(source_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(source_dir, query):
    """Run ``query`` in DuckDB and return its rows."""
    with connect_duckdb(source_dir) as connection:
        return connection.execute(query).fetchall()


def collect_sorted_tuples(df: DataFrame, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, ignoring order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n got {actual_row}\nwant {expected_row}"
    assert len(actual) == len(expected), f"got {len(actual)} rows, want {len(expected)}"


def assert_matches_sql(result_df: DataFrame, source_dir, query):
    """Assert that ``result_df`` matches the columns, types and rows of ``query`` in DuckDB. Return the row count."""
    with connect_duckdb(source_dir) as connection:
        duckdb_schema = connection.execute(f"DESCRIBE {query}").fetchall()
        expected = connection.execute(query).fetchall()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(data_type, data_type.lower()))
        for name, data_type, *_ in duckdb_schema
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"\n got {result_df.dtypes}\nwant {expected_dtypes}"
    assert_same_rows(result_df.collect(), expected)
    return len(expected)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(
            got, wanted, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return got == wanted


def _row_sort_key(row):
    return [
        (value is None, round(value, 5) if isinstance(value, float) else value)
        for value in row
    ]
