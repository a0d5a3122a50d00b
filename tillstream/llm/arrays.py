"""Ragged array utilities for use inside Spark tasks.

Variable-length rows are stored as flat ``values`` plus an offsets array, ``bounds``: row ``i`` is
``values[bounds[i]:bounds[i + 1]]``. In a DataFrame, each such row is a single binary value, which
Spark transfers without deserializing its elements.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

RaggedArray = tuple[np.ndarray, np.ndarray]
# 2 ** 64 divided by the golden ratio: an odd multiplier that distributes small integers well.
GOLDEN_RATIO = 0x9E3779B97F4A7C15


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> RaggedArray:
    """Return the values and bounds of a string or binary column, treating null rows as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column from values and bounds. Inverse of `unpack_binary`."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack_list(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Return the values and bounds of a list column, which must not contain nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values, sizes_to_bounds(column.value_lengths().to_numpy())


def pack_list(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a list column from values and bounds. Inverse of `unpack_list`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to bounds (cumulative offsets starting at 0)."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def parent_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the row that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each value, using the SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes
