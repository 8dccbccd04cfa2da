"""Test helpers for comparing results and inspecting query plans."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame

from verandah import schemas
from verandah.operators.joins import BROADCAST_BYTES_SETTING
from verandah.operators.skew import HOT_KEY_ROWS_SETTING

Rows = DataFrame | pa.Table | Iterable[tuple]

# Lower the hot-key threshold and disable broadcast joins so small inputs trigger skew handling.
SKEW_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "3",
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each captured table in `data_dir`."""
    connection = duckdb.connect()
    for name in schemas.CAPTURES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(str(path)).create_view(name)
    return connection


def as_tuples(rows: Rows) -> list[tuple]:
    """Convert rows to plain tuples, preserving their order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    If both are Arrow tables, their column names and types must also match.
    """
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert _columns(actual) == _columns(expected), (
            _columns(actual),
            _columns(expected),
        )
    actual_rows, expected_rows = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = row == expected_row or all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        )
        assert (
            matches
        ), f"{row} != {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {(actual_rows[len(expected_rows) :] + expected_rows[len(actual_rows) :])[:5]}"


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Pass rows through unchanged, incrementing `read_counter` each time a job reads one."""

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            read_counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def data_files(directory: str | Path) -> set[Path]:
    """Return the data files under a local directory. A rewritten file gets a new name."""
    return set(Path(directory).rglob("part-*"))


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value if isinstance(value, float) else math.nan for value in row]
    return (
        non_floats,
        [f"{value:.6e}" for value in floats],
        [f"{value:.12e}" for value in floats],
    )


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
