"""Helpers for broadcasting models and splitting partitions into chunks for vectorised tasks."""

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from workferry.llm.arrays import run_starts, slice_by_size

Batches = Iterator[pa.RecordBatch]

# Process text in chunks small enough for the temporary arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 2048
# Before a shuffle, larger chunks allow more map-side aggregation and produce larger packed rows.
_LARGE_CHUNK_BYTES = 4 << 20
_LARGE_CHUNK_ROWS = 1 << 16


class _CloudpickleWrapper:
    """Serialises its content with cloudpickle to include class code that a plain broadcast omits."""

    def __init__(self, content: Any):
        self.content = content

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.content),)


def broadcast_model(model: Any) -> Broadcast:
    """Broadcast an object of bounded size. Each worker deserialises it once for a job's tasks."""
    return SparkSession.active().sparkContext.broadcast(_CloudpickleWrapper(model))


def chunk_texts(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Split a text column into row slices. A single text is never split, regardless of its size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return slice_by_size(np.maximum(sizes, max(1, max_bytes // max_rows)), max_bytes)


def chunk_batches(batches: Batches) -> Batches:
    """Split batches into chunks with a few megabytes of ``text`` each."""
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in chunk_texts(
                batch["text"], _LARGE_CHUNK_BYTES, _LARGE_CHUNK_ROWS
            )
        )


def make_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks. Its first argument must be text."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = chunk_texts(columns[0], max_bytes, max_rows)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def split_batches_by_key(
    batches: Batches, *keys: str
) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    """Split batches sorted by the integer columns ``keys`` at each key boundary."""
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        starts = run_starts(*columns).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield tuple(int(column[start]) for column in columns), batch[start:stop]
