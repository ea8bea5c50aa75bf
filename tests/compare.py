"""Helpers for comparing Spark and DuckDB tables, ignoring row order."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.schemas import INPUT_TABLES

# Floating-point aggregates whose rounding depends on summation order. All other columns must match exactly.
APPROX_COLUMNS = {
    "mean_stay_hours",
    "mean_hours",
    "median_hours",
    "mean_value",
    "median_value",
    "stddev_value",
}


def run_sql(sql: str, folder: Path | str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``folder``."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(conn.sql(sql))


def strip_timezones(table: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive timestamps."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls first."""
    table = strip_timezones(table)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same schema and rows, ignoring row order."""
    actual = strip_timezones(actual)
    expected = strip_timezones(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows != {expected.num_rows} rows"
    for left, right in zip(to_sorted_rows(actual), to_sorted_rows(expected)):
        if left != right:
            assert all(
                map(_values_match, actual.column_names, left, right)
            ), f"{left} != {right}"


def _values_match(column: str, left, right) -> bool:
    if column in APPROX_COLUMNS and None not in (left, right):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_input_folders(df: DataFrame) -> set[str]:
    """Return the partition and write folders that a partitioned table's rows are read from."""
    return {
        "/".join(path.split("/")[-3:-1])
        for path, in df.select(F.input_file_name()).collect()
    }


def corrupt_files(folder: Path | str) -> None:
    """Corrupt the existing Parquet files under ``folder`` so a test can verify they are not read again."""
    for file in Path(folder).rglob("*.parquet"):
        file.write_bytes(b"deliberately corrupted by the test")
