"""Conversions between Spark columns, Arrow batches and NumPy arrays in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20


def to_utf8_bytes(col_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return F.coalesce(F.col(col_name).cast("binary"), F.lit(b""))


def map_text_column(
    func: Callable[[bytes], tuple], col_name: str, schema: str
) -> Column:
    """Apply ``func`` to the bytes of a text column, producing the columns in the DDL ``schema``.

    The UDF is wrapped in a generator to block predicate pushdown. Otherwise, filtering on an
    output column would evaluate the UDF twice.
    """
    return_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def map_batch(texts: pa.Array) -> pa.Array:
        text_chunks = (
            texts[span].to_pylist()
            for span in slice_by_size(value_lengths(texts), CHUNK_BYTES)
        )
        return pa.concat_arrays(
            [pa.array(map(func, chunk), arrow_type) for chunk in text_chunks]
        )

    return F.inline(
        F.array(F.arrow_udf(map_batch, return_type)(to_utf8_bytes(col_name)))
    )


def value_lengths(column: pa.Array) -> np.ndarray:
    """Return the length of each value in a non-null list or binary column."""
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_func(column).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into consecutive slices, each smaller than ``limit`` excluding its last row."""
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def chunks(
    batches: Iterable[pa.RecordBatch], col_name: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with roughly ``limit`` bytes or elements in the given column."""
    for batch in batches:
        for span in slice_by_size(value_lengths(batch[col_name]), limit):
            yield batch[span]


def groups(batches: Iterable[pa.RecordBatch], key_col: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of rows with the same key. Keys must be numeric and non-null."""
    parts = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(batch[key_col].to_numpy())), len(batch)]
        )
    )
    for _, run in groupby(parts, lambda part: part[key_col][0].as_py()):
        yield pa.concat_batches(list(run))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no group (see ``groups``) spans two batches."""
    pending = []
    for batch in filter(len, batches):
        if last_start := np.flatnonzero(run_start_mask(batch[key_col].to_numpy()))[-1]:
            yield pa.concat_batches([*pending, batch[:last_start]])
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield pa.concat_batches(pending)


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a non-null binary column as a flat byte array and the offsets of its values."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array backed by the ``values`` buffer, split at element offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, split at element offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
