"""Helpers for comparing Spark results against the reference SQL definitions."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from appgauge.sources.schemas import BY_TABLE

# Revenue is rounded to four decimals, and a different summation order can round the other way.
ROUNDED_MONEY_TOLERANCE = 2e-3


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in BY_TABLE:
            path = Path(data_dir, f"{table}.parquet")
            source = f"{path}/**/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{source}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing for float rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            mismatched_columns = [
                name
                for name in actual_row
                if not _is_close(actual_row[name], expected_row[name], name)
            ]
            assert (
                not mismatched_columns
            ), f"{mismatched_columns} differ: {actual_row} != {expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[dict]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _is_close(actual, expected, column: str) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, column) for pair in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        is_money = (
            column.endswith("_krw") or column.startswith("m_") or column == "trend"
        )
        tolerance = ROUNDED_MONEY_TOLERANCE if is_money else 1e-12
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=tolerance)
    if isinstance(actual, datetime) and isinstance(expected, datetime):
        return actual.replace(tzinfo=None) == expected.replace(tzinfo=None)
    return actual == expected
