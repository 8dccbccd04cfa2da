"""Helpers for applying Python functions to size-limited Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 1024 * 1024


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], ddl: str
) -> DataFrame:
    """Apply `func` to slices of about 1 MB. It must return columns matching `ddl`, or no columns."""
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slices(batch):
                if columns := list(func(batch_slice)):
                    yield pa.record_batch(columns, schema=schema)

    return df.mapInArrow(process_batches, ddl)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], ddl: str
) -> DataFrame:
    """Flat-map `func` over each row's values, producing rows with the schema `ddl`."""

    def process_slice(batch: pa.RecordBatch) -> Sequence:
        rows = zip(*(column.to_pylist() for column in batch.columns))
        return list(zip(*(result for row in rows for result in func(*row))))

    return map_slices(df, process_slice, ddl)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most `SLICE_BYTES` or a single row, preserving order."""
    if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
        midpoint = batch.num_rows // 2
        yield from slices(batch.slice(0, midpoint))
        yield from slices(batch.slice(midpoint))
    elif batch.num_rows:
        yield batch


def binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a binary array, which must contain no nulls."""
    array = values.cast(pa.large_binary())
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start
