"""Helpers for comparing Spark results with each other, or with DuckDB results over the same Parquet tables."""

import math
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

TOLERANCE = 1e-9

Query = Callable[[SparkSession, str], DataFrame]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, (float, list))
        ]
        return exact_values, [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(table[name].to_pylist() for name in columns)), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns and rows, ignoring order. Floats match within ``TOLERANCE``."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    columns = expected.column_names
    assert sorted(actual.column_names) == sorted(columns)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        differences = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert not differences, f"{differences} in the row {expected_row[:4]}"


@contextmanager
def comparisons(
    spark: SparkSession, cases: Mapping[Hashable, tuple[Query, str, str]]
) -> Iterator[dict]:
    """Compare each case's Spark query with its reference SQL in a thread pool, yielding a dict of futures by case.

    Query planning dominates the runtime on small tables, so the cases run concurrently.
    """

    def compare(query: Query, statement: str, data_dir: str) -> None:
        assert_same_rows(query(spark, data_dir), run_sql(statement, data_dir))

    pool = ThreadPoolExecutor(6)
    try:
        yield {key: pool.submit(compare, *case) for key, case in cases.items()}
    finally:
        pool.shutdown(cancel_futures=True)
