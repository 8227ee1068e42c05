"""Synchronize a stored index with a full snapshot using a minimal set of edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veiljoin.functions.labels import decrypt_label, label_text, pad_label
from veiljoin.operators.build import filter_valid_records, tokenize_writes
from veiljoin.operators.maintenance import apply_edits
from veiljoin.storage.index import Index
from veiljoin.storage.tables import write_table


def sync_to_snapshot(
    index: Index,
    snapshot: DataFrame,
    edits_path: str,
    *,
    binary: bool = False,
    quarantine: str | None = None,
) -> tuple[Index, DataFrame]:
    """Update the index to match the snapshot exactly, then verify the result.

    Unchanged entries are not rewritten, which keeps the delta for receivers small. With a ledger,
    only new items need elliptic curve operations. Labels are compared as text up to the first
    NUL, or byte for byte if ``binary``.

    Returns the updated index and the edits written to ``edits_path``: one ``action`` (``insert``,
    ``update`` or ``remove``) per ``token``. The edits contain label keys and must stay private to
    the sender.
    """
    valid_df = filter_valid_records(index, snapshot, quarantine=quarantine)
    writes, _ = tokenize_writes(index, valid_df, recall=True)
    source_df = index.addressed(writes)

    edits = write_table(_edits(index, source_df, binary), edits_path)
    synced_index = apply_edits(index, edits, edits.count()).index
    if not _edits(synced_index, source_df, binary).isEmpty():
        raise RuntimeError(f"{index.path} differs from the snapshot after its edits")
    return synced_index, edits


def _edits(index: Index, source_df: DataFrame, binary: bool) -> DataFrame:
    target_df = index.entries().selectExpr(
        "bucket", "token", "label_ct", "true AS is_held"
    )
    is_changed = F.lit(False)
    if index.settings.labeled:
        old = decrypt_label("label_ct", "label_key")
        new = pad_label("label", index.settings.label_width)
        is_changed = old != new if binary else label_text(old) != label_text(new)
    action = (
        F.when(F.isnull("is_held"), "insert")
        .when(F.isnull("item"), "remove")
        .when(is_changed, "update")
    )
    return (
        source_df.join(target_df, ["bucket", "token"], "full_outer")
        .withColumns({"action": action, "removed": F.isnull("item")})
        .where("action IS NOT NULL")
        .drop("label_ct", "is_held")
    )
