"""The sender's optional, private record of tokenized items.

An index stores no items, so the ledger is the only way to map entries back to them. It also lets
rebuilds and syncs skip elliptic curve operations for known items. Its label keys can decrypt every
label, so it is as sensitive as the source records and is stored separately from the index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from veiljoin.session import tuned_session
from veiljoin.storage import paths
from veiljoin.storage.index import Index
from veiljoin.storage.tables import publish_table, create_literal_df

_COLUMNS = ("item", "token", "label_key")


def _ledger_path(index: Index) -> str:
    if index.ledger is None:
        raise ValueError(f"{index.path} was opened without a ledger")
    return f"{index.ledger}/{index.secret.key_id}"


def has_keys(index: Index) -> bool:
    return index.ledger is not None and bool(
        paths.list_names(index.spark, _ledger_path(index))
    )


def add_keys(index: Index, keys_df: DataFrame) -> None:
    """Append tokenized items to the ledger. Duplicates, e.g. from retries, are dropped on read."""
    publish_table(
        keys_df.select(*_COLUMNS), f"{_ledger_path(index)}/{paths.unique_name()}"
    )


def read_keys(index: Index) -> DataFrame:
    """Read each ``item``, full-width ``token`` and ``label_key`` stored for the index's secret."""
    if index.ledger is not None and not has_keys(index):
        return create_literal_df(
            index.spark, [], "item string, token binary, label_key binary"
        )
    with tuned_session(index.spark):
        keys_df = index.spark.read.option("recursiveFileLookup", True).parquet(
            _ledger_path(index)
        )
    # Tokens are unique within each write, so map-side aggregation would only add a sort.
    return keys_df.repartition("token").dropDuplicates(["token"])
