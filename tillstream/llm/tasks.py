"""Helpers for running NumPy code on executors with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Input is sliced to this size because intermediate arrays are tens of times larger than it.
SLICE_BYTES = 2 * 2**20

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)
Source = TypeVar("Source")
Built = TypeVar("Built")


def slice_batches(
    batches: Iterable[Rows], max_bytes: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Split batches until each slice fits in ``max_bytes`` or contains a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            yield from slice_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], max_bytes
            )
        elif len(batch):
            yield batch


def apply_in_slices(
    transform: Callable[[pa.Array], pa.Array],
    column: Column | str,
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``transform`` to a column as an Arrow UDF, one size-limited slice at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(transform, slice_batches(batches, max_bytes))
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()

    apply.__name__ = transform.__name__
    udf = F.arrow_udf(apply, return_type)
    # Mark struct UDFs nondeterministic, or the optimiser starts a Python worker per field access.
    returns_struct = isinstance(udf.returnType, StructType)
    return (udf.asNondeterministic() if returns_struct else udf)(column)


def to_struct_array(**fields: object) -> pa.StructArray:
    """Combine named arrays into a struct array, for UDFs that return multiple columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def broadcast_with_worker_cache(
    spark: SparkSession, source: Source, factory: Callable[[Source], Built]
) -> Callable[[], Built]:
    """Broadcast plain, bounded-size data; the returned getter builds its object once per worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_build
