"""Helpers for running a job's SQL definition and for order-insensitive row comparison."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from bellgap.definitions import load_sql_definition, with_shared_views
from bellgap.sources.raw import RAW_TABLES

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run `sql` on the raw tables in DuckDB and return the result's Spark dtypes and rows."""
    with duckdb.connect() as connection:
        for table in RAW_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            path_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path_glob}')"
            )
        result = connection.execute(sql)
        dtypes = [
            (name, _SPARK_TYPES.get(str(sql_type)))
            for name, sql_type, *_ in result.description
        ]
        return dtypes, result.fetchall()


def query_views(query: str, data_dir: str) -> list[tuple]:
    """Run a query against the shared views and return its rows."""
    return run_sql(with_shared_views(query), data_dir)[1]


def assert_matches_definition(result: DataFrame, job, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(load_sql_definition(job), data_dir)
    assert result.dtypes == expected_dtypes
    assert_same_rows(result, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Sort rows by non-float values first, so floating-point error cannot reorder them."""

    def sort_key(row: Sequence) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-10, abs_tol=1e-12)
    if isinstance(ours, tuple | list) and isinstance(theirs, tuple | list):
        return len(ours) == len(theirs) and all(map(_values_match, ours, theirs))
    return ours == theirs
