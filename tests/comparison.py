"""Order-insensitive row comparison, with a tolerance for floating-point summation order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from remitlake.sources.filesystem import Location

TABLES = (
    "stg_transactions",
    "stg_currencies",
    "mart_prior",
    "transaction_lines",
    "rate_lines",
    "topic_messages",
)
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(snapshot_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(snapshot_dir) / f"{table}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(table)
    return connection


def list_data_files(location: Location, pattern: str = "*=*") -> set[Path]:
    """Return the Parquet files in the matching subfolders. Rewritten files get new names."""
    return set(Path(location.uri).glob(f"{pattern}/**/*.parquet"))


def collect_sorted_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted so that small float differences do not affect the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            float(f"{value:.7g}") for value in row if isinstance(value, float)
        ]

    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(
        map(tuple, rows), key=lambda row: ([v is None for v in row], sort_key(row))
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    actual_df: DataFrame, sql: str, snapshot_dir: str | Path
) -> None:
    """Assert that a DataFrame's columns, types and rows match a DuckDB query over a snapshot."""
    with connect(snapshot_dir) as connection:
        relation = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        expected_dtypes = list(zip(relation.columns, spark_types, strict=True))
        assert (
            actual_df.dtypes == expected_dtypes
        ), f"{actual_df.dtypes} != {expected_dtypes}"
        assert_same_rows(actual_df, relation.fetchall())
