"""Order-insensitive assertions that compare a DataFrame with expected rows or a reference SQL query."""

import importlib
import math
from collections.abc import Callable, Iterable

import duckdb
from pyspark.sql import DataFrame

from tracetide.sources.tables import TABLE_SCHEMAS

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def get_reference_sql(job: Callable) -> str | None:
    """Return the ``<JOB>_SQL`` reference query from the job's module, or None if there is none."""
    return getattr(
        importlib.import_module(job.__module__), f"{job.__name__.upper()}_SQL", None
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result has the same column names, types and rows as the SQL query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(sql_type), str(sql_type).lower())
            for sql_type in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_rows_equal(result, expected.fetchall())


def assert_rows_equal(
    result: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs are the same multiset of rows. NaN equals NaN; floats may differ by ``tolerance``."""
    actual_rows = _sorted_rows(result)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_match = all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert is_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder rows that have a key."""
    exact_keys = [
        "fraction" if isinstance(value, float) else repr(value) for value in row
    ]
    float_keys = [
        (1, 0.0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, float_keys


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return actual == expected
