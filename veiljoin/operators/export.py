"""Index copy operations: exports for receivers, incremental deltas, backups and relocations.

Entries are copied unchanged, so none of these needs the secret or any elliptic-curve operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veiljoin.errors import StaleVersionError, SecretMismatchError
from veiljoin.operators.joins import with_stored_values
from veiljoin.operators.maintenance import compact_fragmented_shards
from veiljoin.session import run_in_parallel
from veiljoin.storage import manifests
from veiljoin.storage.index import (
    VALUE_COLUMNS,
    Index,
    Shard,
    count_rows,
    initial_key_delta,
)
from veiljoin.storage.stores import Options, Store
from veiljoin.storage.tables import materialize, read_table, write_table

DELTA_SCHEMA = "action string, token binary, label_ct binary"
_DELTA_KIND = "delta"
_COMPARED = ["label_ct", "removed"]


def _empty_copy(index: Index, path: str, options: Options = None, **changes) -> Index:
    store = Store.connect(index.spark, path, options)
    if manifests.list_versions(store, path):
        raise FileExistsError(f"{path} already holds an index")
    return replace(index, store=store, path=str(path), version=0, shards={}, **changes)


def _copy_rows(index: Index, copy: Index) -> dict[str, Shard]:
    return copy.write_segment(
        index.latest().withColumn("key_delta", initial_key_delta()), index.row_count
    )


def save_copy(index: Index, path: str, *, compressed: bool | None = None) -> Index:
    """Save the sender's index to another directory, with one segment per shard, and reload it."""
    settings = index.settings
    if compressed is not None:
        settings = replace(settings, compressed=compressed)
    copy = _empty_copy(index, path, settings=settings)
    return copy.commit(_copy_rows(index, copy), state=index.state).reopen()


def relocate_index(index: Index, uri: str, options: Options = None) -> Index:
    """Migrate an index to a storage URI, where it continues to serve reads and accept writes.

    The copy preserves all tokens, ciphertexts and tombstones, the settings, the version number and
    any feed progress. It is read back in full and verified against the source before its manifest
    is written, so an interrupted copy cannot be opened, and a retry completes it.

    The source is not modified. Connection ``options`` are not persisted, so later sessions must
    pass them again to open the copy.
    """
    options = options or {}
    try:
        copy = replace(
            _empty_copy(index, uri, options), version=max(index.version - 1, 0)
        )
    except FileExistsError:
        existing = replace(
            index, store=Store.connect(index.spark, uri, options), path=uri
        ).at(None)
        if any(
            getattr(existing, attr) != getattr(index, attr)
            for attr in ("state", "settings", "read_only")
        ):
            raise
        return existing
    staged = replace(copy, shards=_copy_rows(index, copy))
    actual, expected = run_in_parallel(
        index.spark, lambda: _checksums(staged), lambda: _checksums(index)
    )
    if actual != expected or staged.key_count != index.key_count:
        raise OSError(f"the copy in {uri} differs from {index.path}")
    return copy.commit(staged.shards, state=index.state).reopen()


def _checksums(index: Index) -> set[tuple]:
    """Collect the count and hash sum of the latest rows in each shard (at most 65,536 shards)."""
    row_hash = F.xxhash64("token", *VALUE_COLUMNS, *map(F.isnull, VALUE_COLUMNS))
    checksums = (
        index.latest()
        .groupBy("bucket")
        .agg(F.count("*"), F.sum(row_hash.cast("decimal(20)")))
    )
    return set(checksums.collect())


def export_index(
    index: Index,
    path: str,
    *,
    token_bits: int | None = None,
    prefix_len: int | None = None,
    buckets: Iterable[str] | None = None,
    options: Options = None,
) -> Index:
    """Publish a read-only copy that can be shared with a receiver.

    It contains tokens, encrypted labels and the public settings. Its layout depends only on the
    tokens, so it reveals nothing about the items, their order or their history.

    Args:
        token_bits: Truncate tokens to this many bits to reduce the export's size.
        prefix_len: Override the number of digits in the export's shard names.
        buckets: Export only these shards of a token-routed index. This avoids most of the transfer
            for a receiver with few items, but reveals its token prefixes to the sender.
        options: Connection options, if ``path`` is a URI that requires them.
    """
    key_count = index.key_count
    settings = replace(index.settings, routing="token")
    if prefix_len is not None:
        if buckets is not None or index.coverage is not None:
            raise ValueError("a partial export keeps the shard names of its index")
        settings = replace(settings, prefix_len=prefix_len)
    if token_bits is not None:
        settings = replace(settings, token_bits=token_bits)
        if token_bits > index.settings.token_bits:
            raise ValueError(
                f"{index.path} keeps only {index.settings.token_bits} token bits"
            )
    coverage = index.coverage
    if buckets is not None:
        if index.settings.routing != "token":
            raise ValueError("only a token-routed index can be exported in part")
        coverage = sorted(
            name for name in set(buckets) if coverage is None or name in coverage
        )
        index = replace(
            index, shards={b: index.shards[b] for b in coverage if b in index.shards}
        )

    export = _empty_copy(
        index,
        path,
        options,
        settings=settings,
        read_only=True,
        progress={},
        coverage=coverage,
        ledger=None,
    )
    entries = export.addressed(index.entries().select("token", "label_ct"))
    if settings.token_bits < index.settings.token_bits:
        entries = _merge_collisions(entries)
    rows = entries.withColumns({"removed": F.lit(False), "key_delta": F.lit(1)})
    return export.commit(
        export.write_segment(rows, key_count), state=index.state
    ).reopen()


def _merge_collisions(entries: DataFrame) -> DataFrame:
    """Deduplicate colliding tokens. Fail if they are labeled, as a token can have only one label."""
    collision_error = F.raise_error(
        "two labeled entries share a shortened token; keep more bits"
    )
    label = F.when(F.count("label_ct") <= 1, F.max("label_ct")).otherwise(
        collision_error
    )
    return entries.groupBy("bucket", "token").agg(label.alias("label_ct"))


def get_required_buckets(tokens: DataFrame, index: Index) -> list[str]:
    """Return the shards (at most 65,536) that a receiver must fetch to look up its tokens."""
    return sorted(
        row.bucket
        for row in index.addressed(tokens).select("bucket").distinct().collect()
    )


def _subtract_segments(
    shards: Mapping[str, Shard], other_shards: Mapping[str, Shard]
) -> dict[str, Shard]:
    """Return each shard's segments that are not in the corresponding shard of ``other_shards``."""
    difference = {}
    for bucket, shard in shards.items():
        other_segments = other_shards.get(bucket, Shard()).segments
        remaining = {
            name: extent
            for name, extent in shard.segments.items()
            if name not in other_segments
        }
        difference[bucket] = Shard(segments=remaining)
    return difference


def _may_share_segments(old: Index, new: Index) -> bool:
    return old.path == new.path and old.settings == new.settings


def _align_all_entries(old: Index, new: Index) -> DataFrame:
    """Return every ``token`` with its ``before`` and ``after`` rows, which are null if absent.

    Each stored row is read and shuffled once, even if both indexes share it.
    """
    dropped, added = old.shards, new.shards
    if _may_share_segments(old, new):
        dropped = _subtract_segments(old.shards, new.shards)
        added = _subtract_segments(new.shards, old.shards)
    rows_by_side = {
        "old": old.rows(dropped),
        "both": old.rows(_subtract_segments(old.shards, dropped)),
        "new": new.rows(added),
    }
    rows = reduce(
        DataFrame.union,
        (df.withColumn("side", F.lit(side)) for side, df in rows_by_side.items()),
    )
    before, after = (
        F.max_by(
            F.struct(_COMPARED),
            F.when(F.col("side").isin(side, "both"), F.col("segment")),
        )
        for side in ("old", "new")
    )
    # A token has one row per segment, so map-side aggregation would only add a sort.
    by_token = rows.repartition("token").groupBy("token")
    return by_token.agg(before.alias("before"), after.alias("after"))


def _align_candidate_entries(old: Index, new: Index) -> DataFrame:
    """Like `_align_all_entries`, but only for tokens that may have changed."""
    if not _may_share_segments(old, new):
        return _align_all_entries(old, new)

    dropped = _subtract_segments(old.shards, new.shards)
    added = _subtract_segments(new.shards, old.shards)
    if count_rows(dropped):
        keys = (
            new.rows(added)
            .union(old.rows(dropped))
            .select("bucket", "token")
            .distinct()
        )
        candidates = with_stored_values(materialize(keys, "touched"), new, _COMPARED)
        candidates = materialize(
            candidates.withColumnRenamed("stored", "after"), "after"
        )
    else:
        candidates = (
            new.deciding_rows(added)
            .withColumn("after", F.struct(_COMPARED))
            .drop(*_COMPARED)
        )
    return with_stored_values(candidates, old, _COMPARED).withColumnRenamed(
        "stored", "before"
    )


def diff_indexes(old: Index, new: Index, *, with_kept: bool = False) -> DataFrame:
    """Return ``action``, ``token``, ``old_ct`` and ``label_ct`` for each changed entry.

    The action is ``added``, ``removed`` or ``rewritten``. For two versions in the same directory,
    only tokens written between them are compared. Set ``with_kept`` to compare all tokens and also
    return unchanged entries, with the action ``kept``.
    """
    if old.key_id != new.key_id:
        raise SecretMismatchError("indexes under different secrets share no entries")
    if old.settings.token_bits != new.settings.token_bits:
        raise ValueError("the two indexes keep tokens of different widths")
    in_old, in_new = (f"{side}.removed <=> false" for side in ("before", "after"))
    action = f"""CASE WHEN {in_new} AND NOT {in_old} THEN 'added'
                      WHEN {in_old} AND NOT {in_new} THEN 'removed'
                      WHEN before.label_ct != after.label_ct THEN 'rewritten'
                      WHEN {with_kept} AND {in_new} THEN 'kept' END AS action"""
    aligned = (
        _align_all_entries(old, new)
        if with_kept
        else _align_candidate_entries(old, new)
    )
    changes = aligned.selectExpr(
        action, "token", "before.label_ct AS old_ct", "after.label_ct"
    )
    return changes.where("action IS NOT NULL")


def write_delta(old: Index, new: Index, path: str, number: int = 1) -> DataFrame:
    """Publish the `diff_indexes` result so receivers can update the old export incrementally.

    One directory can contain a feed of deltas, each identified by its ``number``.
    """
    if old.coverage is not None or new.coverage is not None:
        raise ValueError("a delta is taken between whole indexes, not partial exports")
    segment = manifests.generate_segment_name(number)
    delta = write_table(diff_indexes(old, new).drop("old_ct"), f"{path}/{segment}")
    manifests.commit(
        old.spark,
        path,
        _DELTA_KIND,
        number,
        segment=segment,
        row_count=delta.count(),
        key_id=new.key_id,
        token_bits=new.settings.token_bits,
        from_state=old.state,
        to_state=new.state,
        to_version=new.version,
    )
    return delta


def describe_delta(
    spark: SparkSession, path: str, number: int | None = None
) -> dict[str, Any]:
    """Return the manifest of a published delta, defaulting to the latest in the directory."""
    return manifests.read(spark, path, _DELTA_KIND, number)


def try_apply_delta(export: Index, delta_path: str) -> tuple[Index, str | None]:
    """Receiver: apply a delta if it is next in sequence; otherwise report why it was rejected."""
    try:
        updated = apply_delta(export, delta_path)
    except (StaleVersionError, SecretMismatchError) as error:
        return export, str(error)
    return updated, "the delta is already applied" if updated is export else None


def apply_delta(export: Index, delta_path: str, number: int | None = None) -> Index:
    """Receiver: bring an export up to date. A delta that is already applied changes nothing."""
    if not export.read_only or export.settings.routing != "token":
        raise ValueError(f"{export.path} is not a token-routed export")
    manifest = describe_delta(export.spark, delta_path, number)
    if manifest["key_id"] != export.key_id:
        raise SecretMismatchError("the delta belongs to an index under another secret")
    if manifest["token_bits"] < export.settings.token_bits:
        raise ValueError("the delta's tokens are shorter than the export's")
    if export.state == manifest["to_state"]:
        return export
    if export.state != manifest["from_state"]:
        raise StaleVersionError(
            f"the delta does not start from what {export.path} holds"
        )

    changes = read_table(
        export.spark, f"{delta_path}/{manifest['segment']}", DELTA_SCHEMA
    )
    if changes.count() != manifest["row_count"]:
        raise FileNotFoundError(f"part of the delta in {delta_path} is missing")
    rows = export.addressed(changes).selectExpr(
        "*",
        "action = 'removed' AS removed",
        "CASE action WHEN 'added' THEN 1 WHEN 'removed' THEN -1 ELSE 0 END AS key_delta",
    )
    patch = export.write_segment(rows, manifest["row_count"])
    if export.coverage is not None:
        patch = {bucket: patch[bucket] for bucket in export.coverage if bucket in patch}
    progress = {str(delta_path): manifest["version"]}
    return compact_fragmented_shards(
        export.commit_patch(patch, state=manifest["to_state"], progress=progress)
    )
