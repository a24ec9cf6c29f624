"""Helpers for comparing job output with DuckDB results on the same input tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from basketworks.sources.dataset import TABLES, get_table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with each input table registered as a view of the same name."""
    conn = duckdb.connect()
    for table in TABLES:
        path = Path(get_table_path(data_dir, table))
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return conn


def arrow_to_rows(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(arrow_to_rows(actual), arrow_to_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match, ignoring row order and floating-point rounding."""
    pairs = zip(sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key))
    first_mismatch = next(
        (pair for pair in pairs if not all(map(_values_match, *pair))), None
    )
    message = f"{len(actual)} rows for {len(expected)}; the first to differ are {first_mismatch}"
    assert len(actual) == len(expected) and first_mismatch is None, message


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _row_sort_key(row: tuple) -> tuple[list[str], list[str]]:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.5e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
