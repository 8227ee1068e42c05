"""Arrow and NumPy helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from veiljoin.functions.batches import run_bounds

# Text handled at once. Working arrays are some ten times as large.
MAX_BATCH_BYTES = 4 << 20


def iter_batch_slices(
    texts: pa.Array, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[slice]:
    """Cut texts into near-equal runs of about ``max_bytes`` at most; no text is cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    if len(sizes):
        total = int(sizes.sum())
        portion = (np.cumsum(sizes) - sizes) * -(-total // max_bytes) // total
        yield from (slice(*bounds) for bounds in pairwise(run_bounds(portion).tolist()))
        # Arrow would keep the freed working memory, even while the worker waits for its next task.
        pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded ``text`` size."""
    for batch in batches:
        yield from (batch[rows] for rows in iter_batch_slices(batch["text"], max_bytes))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive stretches starts, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and their offsets. A null text has no bytes."""
    filled = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def array_from_buffer(
    values: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """View the stretches of ``values`` between ``offsets`` as strings or binaries."""
    bounds = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, bounds, pa.py_buffer(values)]
    )


def hash_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """The unsigned XXH64 of each ``data[start:end]``."""
    spans = (
        data[start:end] for start, end in zip(memoryview(starts), memoryview(ends))
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, spans, repeat(seed)), np.uint64, len(starts)
    )
