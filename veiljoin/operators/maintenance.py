"""Incremental updates to a stored index that do not need its source records.

An edit tokenizes only the given items, looks up those tokens, and writes the changed rows as one
new segment. Existing data is not rewritten, and stored labels are never read.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veiljoin.errors import MissingItemsError
from veiljoin.operators.build import (
    filter_valid_records,
    validate_write_mode,
    encrypt_writes,
    tokenize_writes,
)
from veiljoin.operators.joins import with_stored_values
from veiljoin.operators.records import (
    REMOVE,
    change_reject_reason,
    filter_and_quarantine,
    filter_nonempty_items,
)
from veiljoin.storage import paths
from veiljoin.storage.index import (
    PRIVATE_COLUMNS,
    Index,
    Shard,
    count_rows,
    initial_key_delta,
)

# A shard with more than MAX_SEGMENTS segments is compacted. Its base segment (the oldest and
# largest) is rewritten only once the newer ones reach FULL_REWRITE_SHARE of its row count.
MAX_SEGMENTS = 8
FULL_REWRITE_SHARE = 0.25

Progress = Mapping[str, Any] | None


@dataclass(frozen=True)
class Update:
    """The result of an edit: the updated index and the outcome for each item."""

    index: Index
    _edits: DataFrame
    _patch: Mapping[str, Shard]
    _ordered: bool

    def outcomes(self) -> DataFrame:
        """Return ``item`` and ``outcome`` for every item in the edit.

        ``inserted``, ``overwritten`` and ``removed`` changed the content. ``known`` (already in
        a set), ``absent`` (removal of a missing item) and ``stale`` (not the latest) did not.
        """
        patch_df = self.index.rows(self._patch).select("token", "key_delta")
        outcome_expr = f"""CASE WHEN key_delta = 1 THEN 'inserted'
                           WHEN key_delta = -1 THEN 'removed'
                           WHEN key_delta IS NULL AND {self._ordered} THEN 'stale'
                           WHEN removed THEN 'absent'
                           WHEN {self.index.settings.labeled} THEN 'overwritten'
                           ELSE 'known' END AS outcome"""
        return self._edits.join(patch_df, "token", "left").selectExpr(
            "item", outcome_expr
        )


def upsert(
    index: Index,
    records: DataFrame,
    *,
    keep_newer: bool = False,
    quarantine: str | None = None,
    truncate: bool = False,
    progress: Progress = None,
) -> Update:
    """Insert new items and overwrite existing labels. An unlabeled index skips existing items.

    With ``keep_newer``, a record replaces an entry only if its ``seq`` is higher, so records may
    arrive out of order. ``progress`` is committed together with the edit.
    """
    if keep_newer and "seq" not in records.columns:
        raise ValueError("keep_newer needs a seq column")
    valid_df = filter_valid_records(
        index, records, quarantine=quarantine, truncate=truncate
    )
    edits, edit_count = tokenize_writes(index, valid_df)
    return apply_edits(index, edits, edit_count, ordered=keep_newer, progress=progress)


def remove(index: Index, items: DataFrame, *, strict: bool = True) -> Update:
    """Delete items. In strict mode, a missing item raises an error and nothing is committed."""
    removals = filter_nonempty_items(items).selectExpr("item", "true AS removed")
    return apply_edits(index, *tokenize_writes(index, removals), strict=strict)


def apply_changes(
    index: Index,
    changes: DataFrame,
    *,
    quarantine: str | None = None,
    progress: Progress = None,
) -> Update:
    """Merge a change log of upserts and removals, keeping the highest ``change_id`` per item.

    Entries and tombstones store their latest ``change_id``, so late, duplicate and out-of-order
    changes are safe to apply. A change always takes precedence over a plain record.
    """
    validate_write_mode(index, changes)
    valid_df = filter_and_quarantine(
        changes, change_reject_reason(index.settings.label_width or None), quarantine
    )
    label_exprs = (
        [f"if(op = '{REMOVE}', NULL, label) AS label"] if index.settings.labeled else []
    )
    writes = valid_df.selectExpr(
        "item", "change_id", f"op = '{REMOVE}' AS removed", *label_exprs
    )
    return apply_edits(
        index, *tokenize_writes(index, writes), ordered=True, progress=progress
    )


def apply_edits(
    index: Index,
    edits: DataFrame,
    edit_count: int,
    *,
    ordered: bool = False,
    strict: bool = False,
    progress: Progress = None,
) -> Update:
    """Commit a materialized table of tokenized edits, one per token, as the next version.

    If ``ordered``, an edit is applied only when it is newer than the stored row. Edits that
    already have a ``bucket`` column do not need an item.
    """
    if "bucket" not in edits.columns:
        edits = index.addressed(edits)
    if ordered:
        merge_condition = (
            "stored IS NULL OR (change_id, seq) > (stored.change_id, stored.seq)"
        )
    else:
        merge_condition = f"if(removed, held, {index.settings.labeled} OR NOT held)"
    changed_df = (
        with_stored_values(
            edits, index, ["removed", *PRIVATE_COLUMNS] if ordered else ["removed"]
        )
        .withColumn("held", F.expr("stored.removed <=> false"))
        .where(merge_condition)
        .withColumn("key_delta", F.expr("CAST(NOT removed AS INT) - CAST(held AS INT)"))
    )
    patch = index.write_segment(encrypt_writes(index, changed_df), edit_count)

    noop_count = edit_count - count_rows(patch)
    if strict and noop_count:
        raise MissingItemsError(f"{noop_count} of the items are not in {index.path}")
    if patch or progress or not index.version:
        progress = {**index.progress, **(progress or {})}
        index = compact_fragmented_shards(index.commit_patch(patch, progress=progress))
    return Update(index, edits, patch, ordered)


def compact(index: Index, *, forget_removals: bool = False) -> Index:
    """Rewrite each edited shard as a single segment. Does not require the secret.

    ``forget_removals`` also drops tombstones, after which an older, late-arriving upsert can
    reinsert a deleted item.
    """
    selected = {
        b: s for b, s in index.shards.items() if forget_removals or len(s.segments) > 1
    }
    return _merge_segments(index, selected, forget_removals)


def reshard(index: Index, prefix_len: int) -> Index:
    """Reshard a token-routed index by a new prefix length and commit it as the next version.

    Requires neither the records nor the secret: tokens, ciphertexts and tombstones are copied
    unchanged. Later lookups and edits use the new prefix length, and deltas still apply.
    """
    if index.settings.routing != "token" or index.coverage is not None:
        raise ValueError(f"{index.path} is not a whole, token-routed index")
    resharded = replace(index, settings=replace(index.settings, prefix_len=prefix_len))
    df = resharded.addressed(index.latest()).withColumn(
        "key_delta", initial_key_delta()
    )
    return resharded.commit(
        resharded.write_segment(df, index.row_count), state=index.state
    )


def list_unreferenced_folders(index: Index) -> list[str]:
    """List segment folders unused by this version, left by older versions or failed writes.

    The library never deletes them, because only the owner knows when no reader still needs them.
    """
    referenced = {
        f"segment={name}" for shard in index.shards.values() for name in shard.segments
    }
    existing = paths.list_names(index.store, f"{index.path}/data")
    return [f"{index.path}/data/{name}" for name in existing if name not in referenced]


def compact_fragmented_shards(index: Index) -> Index:
    """Compact shards with too many segments, skipping the base segment if the patches are small."""
    to_compact = {}
    for bucket, shard in index.shards.items():
        if len(shard.segments) > MAX_SEGMENTS:
            patches_only = (
                shard.patches.row_count < FULL_REWRITE_SHARE * shard.base.row_count
            )
            to_compact[bucket] = shard.patches if patches_only else shard
    return _merge_segments(index, to_compact)


def _merge_segments(
    index: Index, selected: Mapping[str, Shard], forget_removals: bool = False
) -> Index:
    if not selected:
        return index
    df = index.deciding_rows(selected)
    if forget_removals:
        df = df.where("NOT removed")
    estimated_total = (
        count_rows(selected) * 16**index.settings.prefix_len // len(selected)
    )
    merged = index.write_segment(
        df.withColumn("key_delta", initial_key_delta()), estimated_total
    )
    shards = dict(index.shards)
    for bucket, replaced in selected.items():
        old = shards.pop(bucket)
        segments = {
            s: extent
            for s, extent in old.segments.items()
            if s not in replaced.segments
        }
        segments |= merged.get(bucket, Shard()).segments
        if segments:
            shards[bucket] = Shard(old.key_count, segments)
    return index.commit(shards, state=index.state)
