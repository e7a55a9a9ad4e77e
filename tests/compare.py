"""Helpers for comparing tables as multisets of rows and running reference SQL in DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.statements import with_dependencies

Rows = DataFrame | pa.Table | Iterable


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL against a landing directory, resolving any named statements it depends on."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(with_dependencies(sql)).to_arrow_table()


def expected(data_dir: str, name: str) -> pa.Table:
    """Return the result of the named SQL statement for a landing directory."""
    return run_sql(data_dir, f"-- uses: {name}\nFROM {name}")


def collect_rows(table: Rows) -> list[tuple]:
    """Collect a table's rows as tuples, with timestamps in UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    return [tuple(row) for row in table]


def assert_same_rows(actual_rows: Rows, expected_rows: Rows) -> None:
    """Assert that rows and duplicate counts match in any order, with a tolerance for floats."""
    if isinstance(actual_rows, DataFrame):
        actual_rows = actual_rows.toArrow()
    if isinstance(actual_rows, pa.Table) and isinstance(expected_rows, pa.Table):
        assert actual_rows.column_names == expected_rows.column_names
        assert actual_rows.schema.types == expected_rows.schema.types
    left, right = (
        sorted(collect_rows(table), key=_sort_key)
        for table in (actual_rows, expected_rows)
    )
    for actual_row, row in zip(left, right, strict=False):
        assert len(actual_row) == len(row) and all(
            map(_values_match, actual_row, row)
        ), f"{actual_row} != {row}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
