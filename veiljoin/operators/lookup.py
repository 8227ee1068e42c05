"""Look up tokens in an index: equi-join on token, then decrypt the labels of matching rows.

``tokens`` is a materialized table of ``item``, ``token`` and ``label_key``. A receiver gets one
from the blinded exchange, and the sender computes one directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veiljoin.errors import MissingItemsError, LabelModeMismatchError
from veiljoin.functions.labels import decrypt_label, label_text
from veiljoin.operators.export import diff_indexes
from veiljoin.operators.joins import with_stored_values
from veiljoin.operators.records import has_item, with_standard_types
from veiljoin.operators.skew import salted_join
from veiljoin.operators.tokens import validate_token_key_id, token_table
from veiljoin.storage import ledger
from veiljoin.storage.index import Index


def _with_decrypted_labels(df: DataFrame, index: Index, binary: bool) -> DataFrame:
    """Decrypt the label if the index is labeled, then drop the token, key and ciphertext."""
    if index.settings.labeled:
        padded_label = decrypt_label("label_ct", "label_key")
        df = df.withColumn(
            "label", padded_label if binary else label_text(padded_label)
        )
    return df.drop("token", "label_key", "label_ct")


def look_up(
    tokens: DataFrame, index: Index, *, binary: bool = False, allow_stale: bool = False
) -> DataFrame:
    """Look up each row of ``tokens``, adding ``bucket``, ``found`` and, if labeled, ``label``.

    Only files covering a requested token are opened. The label is null for a miss; otherwise it is
    text truncated at the first NUL, or the full padded bytes if ``binary`` is set.

    Tokens generated with a different secret are rejected unless ``allow_stale`` is set. They would
    all miss, causing false negatives in a blocklist check.
    """
    if not allow_stale:
        validate_token_key_id(tokens, index.key_id)
    joined = with_stored_values(index.addressed(tokens), index, ["label_ct", "removed"])
    results = joined.selectExpr(
        "*", "stored.label_ct", "stored.removed <=> false AS found"
    )
    return _with_decrypted_labels(results.drop("stored"), index, binary)


def matches(tokens: DataFrame, index: Index, *, binary: bool = False) -> DataFrame:
    """Return the items found in the index, with any labels (the private set intersection)."""
    return look_up(tokens, index, binary=binary).where("found").drop("found", "bucket")


def misses(tokens: DataFrame, index: Index) -> DataFrame:
    """Return the items not found in the index (the private set difference)."""
    return look_up(tokens, index).where("NOT found").drop("found", "bucket", "label")


def answer_probes(
    probes: DataFrame, results: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join `look_up` results back to the probe rows by item. A probe without an item is a miss."""
    hits = results.where("found").drop("bucket")
    return salted_join(with_standard_types(probes), hits, [*by, "item"]).fillna(
        {"found": False}
    )


def summarize_matches(tokens: DataFrame, index: Index) -> DataFrame:
    """Return one row with ``match_count`` and ``match_label_bytes`` (total matched label size)."""
    label_size = "octet_length(label)" if index.settings.labeled else "0"
    return matches(tokens, index).selectExpr(
        "count(*) AS match_count",
        f"coalesce(sum({label_size}), 0) AS match_label_bytes",
    )


def diff_lookup_results(tokens: DataFrame, old: Index, new: Index) -> DataFrame:
    """Return the rows of ``tokens`` whose lookup result differs between two index states.

    Adds ``outcome`` (``gained``, ``lost`` or ``relabeled``), ``old_label`` and ``new_label``.
    No new exchange is required.
    """
    validate_token_key_id(tokens, new.key_id)
    changed = new.addressed(tokens).join(diff_indexes(old, new), "token")
    labels = {
        "old_label": label_text(decrypt_label("old_ct", "label_key")),
        "new_label": label_text(decrypt_label("label_ct", "label_key")),
    }
    outcome = "decode(action, 'added', 'gained', 'removed', 'lost', 'relabeled')"
    passthrough_columns = [
        name for name in tokens.columns if name not in ("token", "label_key")
    ]
    return (
        changed.withColumns(labels)
        .where("action != 'rewritten' OR old_label != new_label")
        .select(*passthrough_columns, F.expr(outcome).alias("outcome"), *labels)
    )


def contains(index: Index, df: DataFrame) -> DataFrame:
    """Sender: add ``present`` to each row without an exchange; null for rows with no item."""
    results = look_up(token_table(df, index.secret), index).select("item", "found")
    present = F.when(has_item(), F.col("found"))
    return answer_probes(df, results).withColumn("present", present).drop("found")


def get_labels(
    index: Index, items: DataFrame, *, strict: bool = True, binary: bool = False
) -> DataFrame:
    """Sender: return ``found`` and ``label`` per distinct ``item``; ``strict`` raises on a miss."""
    index.require_secret()
    if not index.settings.labeled:
        raise LabelModeMismatchError(f"{index.path} has no labels")
    results = look_up(token_table(items, index.secret), index, binary=binary).drop(
        "bucket"
    )
    if strict and (missing_count := results.where("NOT found").count()):
        raise MissingItemsError(f"{missing_count} of the items are not in {index.path}")
    return results


def resolve_items_from_ledger(index: Index, df: DataFrame) -> DataFrame:
    """Sender: left join the ledger on ``token`` to add ``item`` and ``label_key``.

    Both are null for tokens written while no ledger was configured.
    """
    keys = index.addressed(ledger.read_keys(index)).drop("bucket")
    return df.join(keys, "token", "left")


def read_decrypted_entries(
    index: Index, *, binary: bool = False, with_removals: bool = False
) -> DataFrame:
    """Sender: read all entries as ``item``, ``bucket``, ``seq``, ``change_id`` and any ``label``.

    Labels are decrypted from the index; the ledger supplies only the items and their keys.
    """
    entries = index.latest() if with_removals else index.entries()
    return _with_decrypted_labels(
        resolve_items_from_ledger(index, entries), index, binary
    )


def diff_index_items(index: Index, old: Index, new: Index) -> DataFrame:
    """Sender: return ``item``, ``state`` and any new ``label`` for each entry in either copy.

    The state is ``added``, ``removed``, ``rewritten`` or ``kept``. Items come from the ledger.
    """
    diff = diff_indexes(old, new, with_kept=True)
    entries = diff.selectExpr("token", "action AS state", "label_ct")
    decrypted = _with_decrypted_labels(
        resolve_items_from_ledger(index, entries), index, binary=False
    )
    return decrypted.select("item", *decrypted.drop("item").columns)
