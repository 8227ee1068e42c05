"""Apply streaming updates to a stored index.

Each entry stores the ``seq`` or ``change_id`` of its last update, so stale, duplicate and replayed
rows never overwrite it. The index is therefore the only state: there is no watermark, and no row
is dropped just for arriving late. Every micro-batch commits one readable version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from veiljoin.operators.maintenance import apply_changes, upsert
from veiljoin.storage.index import Index
from veiljoin.storage.tables import optional_subfolder
from veiljoin.streaming.runner import for_each_batch


def stream_upserts(
    records: DataFrame,
    index: Index,
    checkpoint: str,
    *,
    quarantine: str | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Upsert a stream of records into the index, which does not need to be persisted yet."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal index
        quarantine_path = optional_subfolder(quarantine, f"batch={batch_id}")
        index = upsert(
            index.reopen(), batch_df, keep_newer=True, quarantine=quarantine_path
        ).index

    return for_each_batch(records, merge_batch, checkpoint, once, store=False)


def stream_changes(
    changes: DataFrame,
    index: Index,
    checkpoint: str,
    *,
    quarantine: str | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Merge a stream of upserts and deletes into the index."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal index
        quarantine_path = optional_subfolder(quarantine, f"batch={batch_id}")
        index = apply_changes(
            index.reopen(), batch_df, quarantine=quarantine_path
        ).index

    return for_each_batch(changes, merge_batch, checkpoint, once, store=False)
