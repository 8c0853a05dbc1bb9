"""Helpers for running NumPy and Arrow code over a column on executors, in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Built = TypeVar("Built")

# Intermediate arrays are roughly 10x the size of the text, so this bounds per-task memory.
SLICE_BYTES = 2 << 20


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so each slice's last column holds at most ``target_bytes`` plus one row."""
    for batch in batches:
        lengths = pc.binary_length(batch.columns[-1]).to_numpy()
        slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // target_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_column_in_arrow(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    values: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to slices of ``values``, returning ``passthrough_cols`` followed by the ``schema`` columns.

    ``values`` must be non-null strings or binary. No other columns are read, so they cannot collide with the output.
    """
    result_schema = StructType.fromDDL(schema)
    types = to_arrow_schema(result_schema).types
    names = [*passthrough_cols, *result_schema.names]

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            columns = [
                pa.array(column, dtype)
                for column, dtype in zip(func(batch.columns[-1]), types, strict=True)
            ]
            yield pa.record_batch([*batch.columns[:-1], *columns], names=names)

    input_df = df.select(*passthrough_cols, values.alias("_values"))
    return input_df.mapInArrow(
        map_batches, StructType([*input_df.schema.fields[:-1], *result_schema.fields])
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily evaluates ``factory(*args)`` once per Python worker.

    The arguments are broadcast, and the result is cached alongside them for as long as the worker keeps the broadcast.
    """
    cache = spark.sparkContext.broadcast({"arguments": args})

    def get_resource() -> Built:
        if "built" not in cache.value:
            cache.value["built"] = factory(*cache.value["arguments"])
        return cache.value["built"]

    return get_resource


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of the integer array ``values``. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def unpack_binary(
    column: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data of a string or binary column as a flat ``dtype`` array, along with the row offsets into it."""
    column = column.cast(pa.large_binary())
    _, offsets, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column with one segment of ``values`` per row. This is the inverse of ``unpack_binary``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_segments(column: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the rows in each segment of a binary column, without copying."""
    values, row_offsets = unpack_binary(column)
    return pack_binary(values, row_offsets[offsets])
