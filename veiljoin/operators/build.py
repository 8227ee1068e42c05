"""Build an index from a sender's records.

A build takes two shuffles. The first deduplicates the records by item, which also distributes the
elliptic-curve operations evenly; the second sorts the encrypted entries into their shards.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veiljoin.errors import MissingItemsError, LabelModeMismatchError
from veiljoin.functions.digests import fingerprint
from veiljoin.functions.labels import decrypt_label, encrypt_label
from veiljoin.operators.records import (
    latest_per_item,
    reject_reason,
    filter_and_quarantine,
)
from veiljoin.operators.tokens import (
    attach_tokens,
    attach_tokens_with_cache,
    token_table,
)
from veiljoin.secret import Secret
from veiljoin.session import tune_for_short_tasks
from veiljoin.settings import IndexSettings
from veiljoin.storage.index import (
    VALUE_COLUMNS,
    Index,
    Shard,
    count_rows,
    initial_key_delta,
)
from veiljoin.storage.ledger import add_keys, has_keys, read_keys
from veiljoin.storage.tables import materialize_counted

_DEFAULTS = {
    "label": "CAST(NULL AS BINARY)",
    "seq": "CAST(NULL AS BIGINT)",
    "change_id": "CAST(NULL AS BIGINT)",
    "removed": "false",
}


def build_index(
    records: DataFrame,
    path: str,
    secret: Secret,
    settings: IndexSettings,
    *,
    quarantine: str | None = None,
    truncate: bool = False,
    ledger: str | None = None,
) -> Index:
    """Build and persist the sender's read-write index.

    Records with no item, or with a label exceeding the index's label width, are rejected and
    written to ``quarantine`` with the reason; ``truncate`` truncates oversized labels instead. Each
    item takes its label from the valid record with the highest ``seq``.
    """
    index = Index.new(records.sparkSession, path, secret, settings, ledger=ledger)
    return replace_contents(
        index, records, quarantine=quarantine, truncate=truncate
    ).reopen()


def publish_index(
    records: DataFrame,
    path: str,
    secret: Secret,
    settings: IndexSettings,
    *,
    quarantine: str | None = None,
    truncate: bool = False,
) -> Index:
    """Build an index directly in the read-only form that can be shared with receivers."""
    index = replace(
        Index.new(records.sparkSession, path, secret, settings), read_only=True
    )
    return replace_contents(
        index, records, quarantine=quarantine, truncate=truncate
    ).reopen()


def replace_contents(
    index: Index,
    records: DataFrame,
    *,
    quarantine: str | None = None,
    truncate: bool = False,
    expected_rows: int | None = None,
) -> Index:
    """Overwrite the index with ``records`` in a new version, keeping its secret and settings.

    Shards and files are sized by record count. Counting is free for a Parquet table; for more
    expensive input, pass an approximate ``expected_rows`` to skip the extra scan.
    """
    valid_records = filter_valid_records(
        index, records, quarantine=quarantine, truncate=truncate
    )
    if expected_rows is None:
        expected_rows = records.count()
    return index.commit(
        write_shards(index, valid_records, expected_rows, recall=True), progress={}
    )


def clear(index: Index) -> Index:
    """Remove all entries from the index, keeping its secret and settings."""
    index.require_secret()
    return index.commit({}, progress={})


def rotate_secret(
    index: Index, new_secret: Secret, items: DataFrame | None = None
) -> Index:
    """Rewrite the index with a new secret, invalidating all previously issued tokens.

    Labels, their ordering and tombstones are all read from the index, so no update is lost.
    Tokens are not reversible, so ``items`` (by default, the ledger) must include every stored item,
    even deleted ones, or the call fails. Extra items are ignored. Passing ``items`` takes twice as
    many elliptic-curve operations as using the ledger, since the old tokens are computed too. The
    old version keeps serving reads until the new one is committed.
    """
    if new_secret == index.secret:
        raise ValueError("the new secret must differ from the old one")
    old_tokens = read_keys(index) if items is None else token_table(items, index.secret)
    # The sort-merge join also distributes the downstream curve operations across all cores.
    matched = index.latest().join(
        index.addressed(old_tokens).drop("bucket").hint("merge"), "token"
    )
    label = decrypt_label("label_ct", "label_key").alias("label")
    decrypted = matched.select(
        "item", fingerprint("item").alias("fingerprint"), label, *VALUE_COLUMNS
    )

    rotated = index.under(new_secret)
    tokenized = attach_tokens(decrypted, new_secret).withColumn("is_new", F.lit(True))
    shards = _write_tokenized(rotated, tokenized, index.row_count)
    if missing_count := index.latest().count() - count_rows(shards):
        raise MissingItemsError(
            f"the items of {missing_count} rows of {index.path} were not given"
        )
    return rotated.commit(shards)


def validate_write_mode(index: Index, df: DataFrame) -> None:
    """Raise if the index is an export or ``df`` does not match the index's label mode."""
    index.require_secret()
    if index.settings.labeled != ("label" in df.columns):
        requirement = "needs a" if index.settings.labeled else "takes no"
        raise LabelModeMismatchError(f"{index.path} {requirement} label column")


def filter_valid_records(
    index: Index,
    records: DataFrame,
    *,
    quarantine: str | None = None,
    truncate: bool = False,
) -> DataFrame:
    """Return the ``item``, ``label`` and ``seq`` of the records that are valid for the index."""
    validate_write_mode(index, records)
    max_width = (
        None if truncate or not index.settings.labeled else index.settings.label_width
    )
    valid_records = filter_and_quarantine(records, reject_reason(max_width), quarantine)
    return valid_records.select(
        *[name for name in ("item", "label", "seq") if name in records.columns]
    )


def _with_tokens(index: Index, writes: DataFrame, recall: bool) -> DataFrame:
    latest = latest_per_item(writes)
    if recall and has_keys(index):
        tokenized = attach_tokens_with_cache(latest, index.secret, read_keys(index))
    else:
        tokenized = attach_tokens(latest, index.secret).withColumn(
            "is_new", F.lit(True)
        )
    defaults = {
        name: F.expr(sql)
        for name, sql in _DEFAULTS.items()
        if name not in writes.columns
    }
    return tokenized.withColumns(defaults)


def _materialize_and_update_ledger(
    index: Index, tokenized: DataFrame
) -> tuple[DataFrame, int]:
    with tune_for_short_tasks(tokenized.sparkSession):
        materialized, count = materialize_counted(
            tokenized.drop("fingerprint"), "writes"
        )
    if index.ledger is not None:
        add_keys(index, materialized.where("is_new"))
    return materialized.drop("is_new"), count


def tokenize_writes(
    index: Index, writes: DataFrame, *, recall: bool = False
) -> tuple[DataFrame, int]:
    """Materialize and count the latest write per item, adding its ``token`` and ``label_key``.

    The keys are recorded in the ledger, if there is one. ``recall`` reuses the ledger's tokens for
    known items. This requires a full ledger scan, so it is worthwhile for batches about as large as
    the index but not for small updates.
    """
    return _materialize_and_update_ledger(index, _with_tokens(index, writes, recall))


def encrypt_writes(index: Index, writes: DataFrame) -> DataFrame:
    """Add ``label_ct``, the label encrypted with its per-item key, for rows that have a label."""
    ciphertext = F.lit(None).cast("binary")
    if index.settings.labeled:
        encrypted = encrypt_label("label", "label_key", index.settings.label_width)
        ciphertext = F.when(F.expr("NOT removed"), encrypted)
    return writes.withColumn("label_ct", ciphertext)


def write_shards(
    index: Index, valid_records: DataFrame, expected_rows: int, *, recall: bool = False
) -> dict[str, Shard]:
    """Write validated records as new shards, ready to be committed."""
    return _write_tokenized(
        index, _with_tokens(index, valid_records, recall), expected_rows
    )


def _write_tokenized(
    index: Index, tokenized: DataFrame, expected_rows: int
) -> dict[str, Shard]:
    if index.ledger is not None:
        tokenized, _ = _materialize_and_update_ledger(index, tokenized)
    entries = encrypt_writes(index, index.addressed(tokenized))
    with tune_for_short_tasks(entries.sparkSession):
        return index.write_segment(
            entries.withColumn("key_delta", initial_key_delta()), expected_rows
        )
