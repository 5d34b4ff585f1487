"""Helpers for comparing Spark results with reference SQL results from DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

import playlake
from playlake.sql import statement

LAKE_PACKAGES = (
    "analytics",
    "bronze",
    "gold",
    "models",
    "plans",
    "quality",
    "silver",
    "streaming",
)

REFERENCE_QUERIES = sorted(
    (package, path.stem)
    for package in LAKE_PACKAGES
    for path in Path(playlake.__file__).parent.glob(f"{package}/sql/*.sql")
)
"""The package and name of every query on the viewing data that has reference SQL."""


def connect(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `export_dir`."""
    connection = duckdb.connect()
    for table_path in Path(export_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
        )
    return connection


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def to_arrow(df: DataFrame) -> pa.Table:
    """Convert a DataFrame to an Arrow table with timezone-naive UTC timestamps."""
    table = df.toArrow()
    normalized_fields = [
        (name, pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype)
        for name, dtype in _get_column_types(table)
    ]
    return table.cast(pa.schema(normalized_fields))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles may differ by summation rounding error."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_float64(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in sort_fields:
        if actual[field.name].equals(expected[field.name]):
            continue
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[field.name].to_pylist(), expected[field.name].to_pylist())
        ):
            use_tolerance = pa.types.is_float64(field.type) and None not in (
                actual_value,
                expected_value,
            )
            is_match = (
                math.isclose(actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-12)
                if use_tolerance
                else actual_value == expected_value
            )
            assert (
                is_match
            ), f"{field.name}: {actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"


def assert_matches_reference_sql(
    df: DataFrame, export_dir: str, package: str, name: str
) -> None:
    """Assert that `df` matches the result of running the query's reference SQL on the export."""
    assert_same_rows(
        to_arrow(df), connect(export_dir).sql(statement(package, name)).to_arrow_table()
    )
