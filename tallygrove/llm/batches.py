"""Helpers for running NumPy code over Arrow batches bounded by byte size rather than row count."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallygrove.shipping import ship_package

# Intermediate arrays are tens of times larger than their input, and are fastest when they fit in the CPU cache.
SLICE_BYTES = 512 * 1024


def batch_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF applying ``function`` to slices of at most :data:`SLICE_BYTES`, or to one oversized value."""
    ship_package(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield from map(function, slices(values))

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, result_type)


def slices(values: pa.Array | pa.RecordBatch) -> Iterator[pa.Array | pa.RecordBatch]:
    if len(values) <= 1 or values.nbytes <= SLICE_BYTES:
        yield values
    else:
        yield from slices(values[: len(values) // 2])
        yield from slices(values[len(values) // 2 :])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their offsets, including the end offset."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened items and the list offsets, including the end offset. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from bytes and offsets. The inverse of :func:`flatten_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.float64)
    return sums


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal integer keys, followed by the end offset."""
    key_changed = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by integer keys so that no group spans batches. Groups must be of bounded size."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) > min_rows:
            combined = pa.concat_batches(buffered)
            last_group_start = group_offsets(combined, keys)[-2]
            buffered = [combined[last_group_start:]]
            if last_group_start:
                yield combined[:last_group_start]
    if any(map(len, buffered)):
        yield pa.concat_batches(buffered)
