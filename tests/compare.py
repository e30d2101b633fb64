"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

import math
from collections import Counter
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from coinweir.catalog import PACKAGES, get_package_queries


def collect_reference_sql() -> dict[str, str]:
    """Map each query name to the matching uppercase constant in its package's ``sql`` module, if any."""
    queries = {}
    for package in PACKAGES:
        if find_spec(f"coinweir.{package}.sql"):
            constants = vars(import_module(f"coinweir.{package}.sql"))
            queries |= {
                name: constants[name.upper()]
                for name in get_package_queries(package)
                if name.upper() in constants
            }
    return queries


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                file_pattern = (
                    table_path / "*.parquet" if table_path.is_dir() else table_path
                )
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(sql))


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC and make all columns nullable."""
    return table.cast(
        pa.schema(
            (
                field.name,
                pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
            )
            for field in table.schema
        )
    )


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with naive UTC timestamps regardless of the system time zone."""
    table = _normalize_table(
        result if isinstance(result, pa.Table) else result.toArrow()
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(result: DataFrame | pa.Table | list[tuple]) -> Counter:
    """Count the occurrences of each row, treating NaNs as equal."""
    rows = result if isinstance(result, list) else collect_tuples(result)
    return Counter(
        tuple(math.nan if value != value else value for value in row) for row in rows
    )


def _row_sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [
        round(value, 6) if math.isfinite(value) else math.inf
        for value in row
        if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return left is right or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_results_equal(result: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point error from summation order."""
    actual = result.toArrow()
    assert _normalize_table(actual).schema == _normalize_table(expected).schema
    assert_rows_equal(collect_tuples(actual), collect_tuples(expected))


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = sorted((actual_rows - expected_rows).elements(), key=_row_sort_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=_row_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"only in the result: {unexpected[:3]}; only expected: {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
