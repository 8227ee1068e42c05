"""Replicate a stream of changes to receivers' exports through a delta feed.

A feed is a folder of numbered deltas, each starting where the previous one ended. A delta contains
only changed tokens and ciphertexts, and is committed once its manifest exists. Receivers only read
the feed, so any number of them can consume it independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from veiljoin.operators.export import apply_delta, describe_delta, write_delta
from veiljoin.operators.maintenance import apply_changes
from veiljoin.storage import manifests, paths
from veiljoin.storage.index import Index
from veiljoin.storage.tables import optional_subfolder
from veiljoin.streaming.runner import for_each_batch, init_output_folder


def publish_deltas(
    changes: DataFrame,
    index: Index,
    feed: str,
    checkpoint: str,
    *,
    quarantine: str | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Merge each micro-batch of upserts and deletes into the sender's index and publish a delta.

    The first delta starts from the version of ``index`` at the stream's first run. Each later
    delta starts where the previous one ended, so a failure between merging and publishing loses
    no data, and changes made while the stream was stopped are also published.
    """
    spark, first_version_path = index.spark, f"{checkpoint}/first_version"
    init_output_folder(spark, manifests.manifests_path(feed), checkpoint)
    if not paths.exists(spark, first_version_path):
        paths.create_text(spark, first_version_path, str(index.version))

    def merge_and_publish(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal index
        if manifests.exists(spark, feed, batch_id + 1):
            return
        quarantine_path = optional_subfolder(quarantine, f"batch={batch_id}")
        index = apply_changes(
            index.reopen(), batch_df, quarantine=quarantine_path
        ).index
        if batch_id:
            from_version = describe_delta(spark, feed, batch_id)["to_version"]
        else:
            from_version = int(paths.read_text(spark, first_version_path))
        write_delta(index.at(from_version), index, feed, batch_id + 1)

    return for_each_batch(changes, merge_and_publish, checkpoint, once, store=False)


def apply_pending_deltas(export: Index, feed: str) -> Index:
    """Apply all pending deltas to a receiver's export, in order.

    Each delta is a single commit, so the export always matches a published version. Deltas after
    a gap in the sequence are deferred until it is filled. If a delta's base state does not match
    the export, `StaleVersionError` is raised and that delta is not applied.
    """
    delta_number = export.progress.get(feed) or _get_base_delta_number(export, feed)
    while manifests.exists(export.spark, feed, delta_number := delta_number + 1):
        export = apply_delta(export, feed, delta_number)
    return export


def _get_base_delta_number(export: Index, feed: str) -> int:
    """Return the number of the last delta included in the export at creation, or 0 if none."""
    for delta_number in reversed(manifests.list_versions(export.spark, feed)):
        if describe_delta(export.spark, feed, delta_number)["to_state"] == export.state:
            return delta_number
    return 0


def follow_deltas(
    export: Index, feed: str, checkpoint: str, *, once: bool = False
) -> StreamingQuery:
    """Run `apply_pending_deltas` as deltas arrive, without needing the sender's secret or index."""
    paths.make_folder(export.spark, manifests.manifests_path(feed))

    def update_export(*_: object) -> None:
        nonlocal export
        export = apply_pending_deltas(export.reopen(), feed)

    manifests_df = export.spark.readStream.text(manifests.manifests_path(feed))
    return for_each_batch(manifests_df, update_export, checkpoint, once, store=False)
