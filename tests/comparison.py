"""Helpers for comparing results against DuckDB, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from loadcast.plans import load_expected_sql


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def expected(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's reference SQL files and return its result."""
    return run_sql(data_dir, load_expected_sql(name))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(result: DataFrame | pa.Table, wanted: pa.Table) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    assert _schema_signature(table) == _schema_signature(wanted)
    assert len(table) == len(wanted)
    for row, expected_row in zip(to_sorted_rows(table), to_sorted_rows(wanted)):
        assert row == expected_row or _close(
            row, expected_row
        ), f"{row} is not {expected_row}"


def _schema_signature(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sort_key(value) -> tuple:
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(element) for element in value]
    return (0,) if value is None else (1, value)


def _close(value, wanted) -> bool:
    if isinstance(value, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(value) == len(wanted) and all(map(_close, value, wanted))
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted
