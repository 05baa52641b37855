"""Helpers for the NumPy and Arrow code that runs inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 1 << 21
SLICE_BYTES = 1 << 19

Source = TypeVar("Source")
Built = TypeVar("Built")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at ``MAX_BATCH_BYTES``, unless the session already sets a limit.

    Each task holds several off-heap copies of its batch, which no memory setting limits.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], *text_cols: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``size`` bytes in ``text_cols``, to bound working memory."""
    # Sharing one allocator lets NumPy reuse memory freed by Arrow, and lets the worker release it all after the task.
    pa.set_memory_pool(pa.system_memory_pool())
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            sum(pc.binary_length(batch[name]).to_numpy() for name in text_cols)
        )[:-1]
        slice_starts = np.flatnonzero(
            np.diff(byte_offsets // size, prepend=-1)
        ).tolist()
        for start, stop in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, stop - start)
    pa.system_memory_pool().release_unused()


def broadcast_with_worker_cache(
    spark: SparkSession, build: Callable[[Source], Built], source: Source
) -> Callable[[], Built]:
    """Broadcast ``source`` and return a getter for ``build(source)``, which is computed once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["source"])
            pa.system_memory_pool().release_unused()
        return broadcast.value["built"]

    return get_or_build


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts``, which must be non-null, and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per slice of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def matrix_of(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate one range per (start, length) pair, each incrementing by ``step``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + np.arange(
        0, step * offsets[-1], step
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
