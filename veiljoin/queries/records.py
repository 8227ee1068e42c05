"""Record-level queries: validation, projection, padding and user-defined functions."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from veiljoin.functions.digests import DIGEST_BYTES, lower_hex
from veiljoin.operators import records, user_functions
from veiljoin.operators.user_functions import Row
from veiljoin.queries.tables import LABEL_WIDTH, load, union_all
from veiljoin.storage.scratch import scratch_path


def project_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the customer table to the ``item`` and ``label`` columns that an index expects."""
    return records.project_records(
        load(spark, data_dir, "customer"), "c_custkey", "c_name"
    )


PROJECT_RECORDS_SQL = "SELECT c_custkey::VARCHAR AS item, c_name AS label FROM customer"


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sender records into accepted and rejected tables and return the validation results."""
    output_paths = scratch_path(spark, "accepted"), scratch_path(spark, "rejected")
    dfs = records.split_records(
        load(spark, data_dir, "sender_records"), LABEL_WIDTH, *output_paths
    )
    return union_all(*dfs).select("seq", "label_bytes", "reject_reason")


VALIDATE_RECORDS_SQL = """
SELECT seq, coalesce(strlen(label), 0)::INT AS label_bytes,
       CASE WHEN item IS NULL THEN 'null_item' WHEN item = '' THEN 'empty_item'
            WHEN label_bytes > 64 THEN 'label_too_long' END AS reject_reason
FROM sender_records
"""


def infer_label_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum label width that fits every label in each batch."""
    valid_df = records.filter_nonempty_items(load(spark, data_dir, "sender_records"))
    return records.longest_label(valid_df, ["batch_no"])


INFER_LABEL_WIDTH_SQL = """
SELECT batch_no, coalesce(max(strlen(label)), 0)::INT AS label_width
FROM sender_records WHERE item <> '' GROUP BY batch_no
"""


def pad_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad or truncate each label to the index's fixed width to avoid leaking its length."""
    padded_df = records.pad_labels(load(spark, data_dir, "sender_records"), LABEL_WIDTH)
    return padded_df.select("seq", lower_hex("padded").alias("padded_hex"), "truncated")


PAD_LABELS_SQL = """
SELECT seq, rpad(lower(hex(encode(coalesce(label, '')))), 128, '0') AS padded_hex,
       coalesce(strlen(label), 0) > 64 AS truncated
FROM sender_records
"""


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the sender's binary labels and flag those that are not valid text."""
    decoded_df = records.decode_labels(
        load(spark, data_dir, "binary_records").where("side = 'sender'")
    )
    return decoded_df.select("record_id", "content_bytes", "is_text", "label_text")


DECODE_LABELS_SQL = """
SELECT record_id, octet_length(content)::INT AS content_bytes,
       try(decode(content)) IS NOT NULL AS is_text, try(decode(content)) AS label_text
FROM (
    SELECT record_id,
           unhex(regexp_extract(hex(coalesce(label, ''::BLOB)), '^(?:[^0].|0[^0])*')) AS content
    FROM binary_records WHERE side = 'sender'
)
"""


def _split_item_digest(row: Row) -> Row:
    digest = blake2b(row["item"].encode(), digest_size=DIGEST_BYTES).digest()
    low_word, high_word = struct.unpack("<qq", digest)
    return {"seq": row["seq"], "low_word": low_word, "high_word": high_word}


def map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each item's digest into two signed 64-bit words using a row function."""
    rows = load(spark, data_dir, "sender_records").select("seq", "item")
    schema = "seq long, low_word long, high_word long"
    return user_functions.map_rows(
        rows, _split_item_digest, schema, where=lambda row: bool(row["item"])
    )


def _split_labels(batch: pd.DataFrame) -> pd.DataFrame:
    labels = (
        (seq, label.encode()) for seq, label in batch.dropna().itertuples(index=False)
    )
    chunks = [
        (seq, start // LABEL_WIDTH, label[start : start + LABEL_WIDTH].hex())
        for seq, label in labels
        for start in range(0, len(label), LABEL_WIDTH)
    ]
    return pd.DataFrame(chunks, columns=["seq", "piece_no", "piece_hex"])


def map_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each label into chunks that fit the index's label width using a batch function."""
    rows = load(spark, data_dir, "sender_records").select("seq", "label")
    return user_functions.map_batches(
        rows, _split_labels, "seq long, piece_no int, piece_hex string"
    )


MAP_BATCHES_SQL = """
SELECT seq, (generate_subscripts(pieces, 1) - 1)::INT AS piece_no, unnest(pieces) AS piece_hex
FROM (SELECT seq, regexp_extract_all(lower(hex(encode(label))), '.{1,128}') AS pieces
      FROM sender_records)
"""


_ITEM_AGGREGATIONS = {
    "copies": "sum",
    "least": "min",
    "greatest": "max",
    "longest": "max",
}


def _aggregate_by_item(rows: pa.Table) -> pa.Table:
    aggregated = rows.group_by("item", use_threads=False).aggregate(
        list(_ITEM_AGGREGATIONS.items())
    )
    return aggregated.rename_columns(
        {f"{name}_{agg}": name for name, agg in _ITEM_AGGREGATIONS.items()}
    )


def _profile_records(bucket: str, rows: pa.RecordBatch) -> pa.Table:
    labels = rows["label"].fill_null("").cast(pa.binary())
    values = pa.repeat(1, len(rows)), labels, labels, pc.binary_length(labels)
    return _aggregate_by_item(
        pa.table([rows["item"], *values], ["item", *_ITEM_AGGREGATIONS])
    )


def _profile_bucket(bucket: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    def merge_partial_aggregates() -> Iterator[pa.Table]:
        carryover = []
        for batch in batches:
            items = _aggregate_by_item(pa.concat_tables([*carryover, pa.table(batch)]))
            is_last_item = pc.equal(items["item"], batch["item"][-1])
            carryover = [items.filter(is_last_item)]
            yield items.filter(pc.invert(is_last_item))
        yield from carryover

    profile = {
        "row_count": 0,
        "key_count": 0,
        "conflict_count": 0,
        "max_label_bytes": 0,
    }
    for items in filter(len, merge_partial_aggregates()):
        has_conflict = pc.not_equal(items["least"], items["greatest"])
        profile["row_count"] += pc.sum(items["copies"]).as_py()
        profile["key_count"] += items.num_rows
        profile["conflict_count"] += pc.sum(has_conflict).as_py()
        profile["max_label_bytes"] = max(
            profile["max_label_bytes"], pc.max(items["longest"]).as_py()
        )
    yield {"bucket": bucket, **profile}


def map_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each digest bucket before encryption using a bucket function.

    The partial stage pre-aggregates all records by item, so a hot key is spread across many
    tasks. The final stage runs once per bucket.
    """
    return user_functions.map_buckets(
        load(spark, data_dir, "sender_records").select("item", "label"),
        _profile_bucket,
        "bucket string, row_count long, key_count long, conflict_count long, max_label_bytes int",
        partial=_profile_records,
        partial_schema="item string, copies long, least binary, greatest binary, longest int",
        order_by=["item"],
    )
