"""Helpers for iterating over sorted Arrow batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by ``len(values)``."""
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[Any, Iterator[pa.RecordBatch]]]:
    """Yield each key value with an iterator of its batches. Input must be sorted by ``key``."""

    def split_by_key() -> Iterator[tuple[Any, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy(zero_copy_only=False)
            yield from (
                (keys[start], batch[start:end])
                for start, end in pairwise(run_bounds(keys).tolist())
            )

    for value, slices in groupby(split_by_key(), itemgetter(0)):
        yield value, map(itemgetter(1), slices)
