"""Lookups in which a receiver fetches only the shards that its tokens map to.

1. The sender announces its settings, and the receiver obtains tokens through a blinded exchange.
2. `request_shards`: the receiver sends the shard names, which is all that the sender learns.
3. `serve_shards`: the sender copies the requested shards into a partial export.
4. `answer_from_shards`: the receiver looks up its tokens in that export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veiljoin.errors import ExchangeError
from veiljoin.operators.announcements import Announcement
from veiljoin.operators.exchange import REQUEST_ENVELOPE
from veiljoin.operators.export import export_index
from veiljoin.operators.lookup import look_up
from veiljoin.operators.records import filter_nonempty_items
from veiljoin.operators.skew import salted_join
from veiljoin.storage.index import Index, addressed
from veiljoin.storage.tables import (
    materialize,
    publish_table,
    read_table,
    create_literal_df,
)


def request_shards(
    tokens: DataFrame, announcement: Announcement, path: str
) -> DataFrame:
    """Receiver: write a request containing only the names of the shards that the tokens map to."""
    return publish_table(
        addressed(tokens, announcement.settings).select("bucket").distinct(), path
    )


def serve_shards(index: Index, request_path: str, export_path: str) -> Index:
    """Sender: export the shards listed in the request at ``request_path``."""
    is_valid = F.col("bucket").rlike(rf"\A[0-9a-f]{{{index.settings.prefix_len}}}\z")
    request = read_table(index.spark, request_path, "bucket string")
    validated = request.select(F.when(is_valid, F.col("bucket"))).distinct()
    shard_names = [name for (name,) in validated.collect()]
    if None in shard_names:
        raise ExchangeError(f"{request_path} asks for something that is no shard")
    return export_index(index, export_path, buckets=shard_names)


def answer_from_shards(
    probes: DataFrame, tokens: DataFrame, announcement: Announcement, export_path: str
) -> DataFrame:
    """Receiver: look up each request's distinct items using tokens per ``receiver_id`` and item.

    Each result has ``found``, any ``label``, its ``shard``, that shard's ``shard_entries``, and
    ``fetched_share``: the fraction of index entries in the shards needed by that request alone.
    """
    spark = probes.sparkSession
    envelope_cols = list(REQUEST_ENVELOPE)
    partial_index = Index.open(spark, export_path)
    key_counts = [
        (name, shard.key_count) for name, shard in partial_index.shards.items()
    ]
    shard_sizes = F.broadcast(
        create_literal_df(spark, key_counts, "bucket string, shard_entries long")
    )
    results = (
        look_up(tokens, partial_index)
        .join(shard_sizes, "bucket", "left")
        .fillna({"shard_entries": 0})
    )

    requested_items = (
        filter_nonempty_items(probes).select(*envelope_cols, "item").distinct()
    )
    request_results = materialize(
        salted_join(requested_items, results, ["receiver_id", "item"]), "answers"
    )
    fetched_share = F.sum("shard_entries") / max(announcement.key_count, 1)
    required_shards = request_results.select(
        *envelope_cols, "bucket", "shard_entries"
    ).distinct()
    request_shares = required_shards.groupBy(*envelope_cols).agg(
        fetched_share.alias("fetched_share")
    )
    return salted_join(
        request_results, request_shares, envelope_cols
    ).withColumnRenamed("bucket", "shard")
