"""Helpers for comparing query results with each other and with their SQL definitions."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from plantkpi.sources.schemas import LANDED_SCHEMAS


def run_sql(sql: str, landing_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a landing directory."""
    with duckdb.connect() as connection:
        for table_name in LANDED_SCHEMAS:
            path = Path(landing_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order and floating-point error caused by summation order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(
            _sorted_rows(actual), _sorted_rows(expected), strict=True
        )
        if actual_row != expected_row
        and not all(map(_is_close, actual_row, expected_row))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ in {actual.column_names}, such as {mismatches[:3]}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [_to_sortable_values(column) for column in table.columns]
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    return sorted(
        zip(*columns, strict=True),
        key=lambda row: [(row[i] is None, row[i]) for i in sort_indices],
    )


def _to_sortable_values(column: pa.ChunkedArray) -> list:
    """Convert a column to a list, making timestamps timezone-naive and converting nested values to strings."""
    if pa.types.is_nested(column.type):
        return list(map(repr, column.to_pylist()))
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    ).to_pylist()


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return found == wanted
