"""Helpers for order-insensitive table comparison and for querying test data with DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from platewear.sources.schemas import EXPORT_LINES, MEASUREMENT_UPDATES, RAW_TABLES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for table in (*RAW_TABLES, MEASUREMENT_UPDATES, EXPORT_LINES):
            path = Path(data_dir, f"{table.name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table.name)
        return pa.table(connection.sql(statement))


def records(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples, sorted so that floating-point error does not affect the order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()

    def sort_key(row: tuple) -> tuple:
        values = [
            float(f"{v + math.pi:.8g}") if isinstance(v, float) else v for v in row
        ]
        return tuple((value is None, value) for value in values)

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(
    actual: pa.Table | DataFrame,
    expected: pa.Table | DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, comparing doubles within ``tolerance``."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(records(actual), records(expected)):
        for name, a, b in zip(actual.column_names, actual_row, expected_row):
            both_doubles = isinstance(a, float) and isinstance(b, float)
            is_close = both_doubles and math.isclose(
                a, b, rel_tol=1e-12, abs_tol=tolerance
            )
            assert is_close or a == b, f"{name}: {a!r} is not {b!r} in {actual_row}"
