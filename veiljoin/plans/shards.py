"""Building, verifying and repairing an index that has one shard per digest bucket.

All jobs are idempotent: rerunning one after an interruption produces the same shards.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veiljoin.errors import InvalidRecordsError
from veiljoin.functions.digests import digest, prefix
from veiljoin.functions.labels import label_bytes
from veiljoin.operators.audits import verify_shards
from veiljoin.operators.buckets import (
    DEFAULT_PREFIX_LEN,
    assign_buckets,
    filter_buckets,
    list_buckets,
)
from veiljoin.operators.build import (
    filter_valid_records,
    replace_contents,
    write_shards,
)
from veiljoin.operators.lookup import answer_probes, read_decrypted_entries, look_up
from veiljoin.operators.maintenance import upsert
from veiljoin.operators.records import (
    latest_per_item,
    project_records,
    reject_reason,
    filter_and_quarantine,
)
from veiljoin.plans.lookups import GetTokens, exchange_tokens
from veiljoin.secret import Secret
from veiljoin.settings import IndexSettings
from veiljoin.sources.bucket_folders import write_rows_by_bucket, read_buckets
from veiljoin.sources.csv_records import parse_csv_lines
from veiljoin.sources.files import Paths
from veiljoin.sources.text import read_lines
from veiljoin.storage.index import Index
from veiljoin.storage.scratch import scratch_path
from veiljoin.storage.tables import optional_subfolder, write_table

SHARD_SETTINGS = IndexSettings(
    label_width=64, routing="digest", prefix_len=DEFAULT_PREFIX_LEN
)
_BATCH_KEY = "batch_no"


def _drop_label_if_unlabeled(index: Index, records: DataFrame) -> DataFrame:
    return records if index.settings.labeled else records.drop("label")


def _digest_prefix_len(index: Index) -> int:
    if index.settings.routing != "digest":
        raise ValueError(f"{index.path} needs digest routing")
    return index.settings.prefix_len


def describe_shards(index: Index) -> DataFrame:
    """Reopen a labeled index and return ``key_count`` and decrypted ``label_bytes`` per shard."""
    return (
        read_decrypted_entries(index.reopen())
        .groupBy("bucket")
        .agg(
            F.count("*").alias("key_count"),
            F.sum(F.octet_length("label")).alias("label_bytes"),
        )
    )


def describe_build(index: Index, staged_counts: DataFrame) -> DataFrame:
    """Join staged counts to shard statistics, flagging buckets that have a shard as ``built``."""
    bucket_stats = staged_counts.join(describe_shards(index), "bucket", "left").fillna(
        0
    )
    return bucket_stats.withColumn("built", F.col("key_count") > 0)


def build_shards_from_csv(
    spark: SparkSession,
    input_path: Paths,
    output_path: str,
    secret: Secret,
    prefix_len: int = DEFAULT_PREFIX_LEN,
    settings_file: str | None = None,
    *,
    quarantine: str | None = None,
    ledger: str | None = None,
) -> tuple[Index, DataFrame]:
    """Stage ``item,label,seq`` files by bucket, then create or extend one shard per bucket.

    Malformed lines and invalid records go to ``quarantine`` with their file and reason.
    Returns the index, and the ``record_count`` that was staged for each ``bucket``.
    """
    settings = (
        IndexSettings.load(spark, settings_file) if settings_file else SHARD_SETTINGS
    )
    settings = replace(settings, routing="digest", prefix_len=prefix_len)
    index = Index.open_or_new(spark, output_path, secret, settings, ledger=ledger)
    if index.settings != settings:
        raise ValueError(
            f"{output_path} was built with other settings: {index.settings}"
        )

    lines = parse_csv_lines(read_lines(spark, input_path))
    reason = F.coalesce("reject_reason", reject_reason(settings.label_width or None))
    valid_records = filter_and_quarantine(lines, reason, quarantine).select(
        "item", "label", "seq"
    )
    bucketed = assign_buckets(valid_records, prefix_len).drop("hash_item")
    staged = write_rows_by_bucket(bucketed, scratch_path(spark, "staged"))

    index = upsert(
        index, _drop_label_if_unlabeled(index, staged), keep_newer=True
    ).index
    return index, staged.groupBy("bucket").agg(F.count("*").alias("record_count"))


def build_shards_from_staged(
    spark: SparkSession,
    staging_path: str,
    output_path: str,
    secret: Secret,
    settings: IndexSettings = SHARD_SETTINGS,
    *,
    order_by: str = "seq",
    quarantine: str | None = None,
    ledger: str | None = None,
) -> tuple[Index, DataFrame]:
    """Build a shard per staged bucket, keeping each item's label with the highest ``order_by``.

    Invalid rows and rows in the wrong bucket are quarantined. Returns the index, and
    ``staged_count`` and ``rejected_count`` for every possible ``bucket``, including missing ones.
    """
    index = Index.open_or_new(spark, output_path, secret, settings, ledger=ledger)
    prefix_len = _digest_prefix_len(index)
    staged = read_buckets(
        spark, staging_path, f"item string, label string, {order_by} long"
    )
    wrong_bucket_reason = F.when(
        prefix(digest("item"), prefix_len) != F.col("bucket"), "misfiled"
    )
    reason = F.coalesce(
        reject_reason(index.settings.label_width or None), wrong_bucket_reason
    )

    valid_records = project_records(
        filter_and_quarantine(staged, reason, quarantine), "item", "label", order_by
    )
    index = replace_contents(
        index,
        _drop_label_if_unlabeled(index, valid_records),
        expected_rows=staged.count(),
    )

    counts = (
        staged.withColumn("reject_reason", reason)
        .groupBy("bucket")
        .agg(
            F.count("*").alias("staged_count"),
            F.count("reject_reason").alias("rejected_count"),
        )
    )
    buckets = list_buckets(spark, prefix_len).select("bucket")
    return index, buckets.join(counts, "bucket", "left").fillna(0)


def _add_to_intervals(intervals: list[list[int]], value: int) -> list[list[int]]:
    """Add a value to sorted, closed intervals, merging adjacent ones to keep the list compact."""
    merged: list[list[int]] = []
    for start, end in sorted([*intervals, [value, value]]):
        if merged and start == merged[-1][1] + 1:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged


def build_shards_in_batches(
    index: Index,
    records: DataFrame,
    *,
    max_batches: int | None = None,
    quarantine: str | None = None,
) -> Index:
    """Upsert each unprocessed batch into the index in ascending ``batch_no`` order.

    Each item keeps the label with the highest ``batch_no``, then the highest ``seq`` in that batch.
    Entries store their batch number, so a late-arriving batch adds its items without overwriting
    newer labels. Progress is committed with each batch, so the next run resumes where this one
    ended, whether it was interrupted or stopped after ``max_batches``.
    """
    for _ in islice(count(), max_batches):
        processed_intervals = index.progress.get(_BATCH_KEY, [])
        processed_predicate = " OR ".join(
            f"batch_no BETWEEN {start} AND {end}" for start, end in processed_intervals
        )
        pending = records.where(
            f"batch_no IS NULL OR NOT ({processed_predicate or 'false'})"
        )
        if not (
            first_pending := pending.select("batch_no").orderBy("batch_no").first()
        ):
            break
        if (batch_no := first_pending.batch_no) is None:
            raise InvalidRecordsError("some records have no batch_no")
        batch = records.where(F.col("batch_no") == batch_no)
        valid_records = filter_valid_records(
            index, batch, quarantine=optional_subfolder(quarantine, f"batch={batch_no}")
        )
        latest_records = latest_per_item(valid_records).withColumn(
            "seq", F.lit(batch_no)
        )
        progress = {_BATCH_KEY: _add_to_intervals(processed_intervals, batch_no)}
        index = upsert(index, latest_records, keep_newer=True, progress=progress).index
    return index if index.version else index.commit({})


def repair_shards(index: Index, records: DataFrame) -> tuple[Index, list[str]]:
    """Scan the index for damaged shards and rebuild only those from ``records``.

    Returns the index and the rebuilt buckets. Healthy shards keep their files, and only items in
    damaged shards are re-tokenized. If a change log was merged after ``records``, replay it to
    restore the changes to the rebuilt shards; the other shards are unaffected.
    """
    _digest_prefix_len(index)
    failed_checks = verify_shards(index).where("status != 'ok'").select("bucket")
    damaged_buckets = {row.bucket for row in failed_checks.collect()}
    if not damaged_buckets:
        return index, []
    affected_records = filter_buckets(
        filter_valid_records(index, _drop_label_if_unlabeled(index, records)),
        damaged_buckets,
    )
    rebuilt_shards = write_shards(index, affected_records, index.key_count)
    healthy_shards = {
        bucket: shard
        for bucket, shard in index.shards.items()
        if bucket not in damaged_buckets
    }
    return index.commit(healthy_shards | rebuilt_shards), sorted(damaged_buckets)


def routed_lookup(
    shard_path: str, probes: DataFrame, get_tokens: GetTokens
) -> DataFrame:
    """Receiver: return ``item``, ``bucket``, ``found`` and any ``label`` per distinct probe item.

    ``get_tokens`` runs the blinded exchange with the sender. Prefix length and label width come
    from the stored settings, and only the shards that probe items map to are read.
    """
    index = Index.open(probes.sparkSession, shard_path)
    return look_up(get_tokens(probes), index)


def verify_roundtrip(
    records: DataFrame, shard_path: str, secret: Secret, failures_path: str
) -> DataFrame:
    """Look up every record in the stored shards as a receiver would, and count outcomes per bucket.

    A record is ``ok`` if its full label is returned, ``missing`` if its item is not found, and
    ``wrong`` otherwise. Failures go to ``failures_path`` with the expected and returned labels.
    """
    index = Index.open(records.sparkSession, shard_path)
    bucketed = assign_buckets(records, _digest_prefix_len(index)).drop("hash_item")
    results = look_up(exchange_tokens(records, secret), index)

    record_results = answer_probes(
        bucketed, results.withColumnRenamed("label", "returned_label")
    )
    outcome = F.when(~F.col("found"), "missing")
    if index.settings.labeled:
        outcome = outcome.when(
            label_bytes("label") != label_bytes("returned_label"), "wrong"
        )
    failed_records = (
        record_results.withColumn("outcome", outcome)
        .where("outcome IS NOT NULL")
        .drop("found")
    )
    failures = write_table(
        failed_records.withColumnRenamed("label", "expected_label"), failures_path
    )

    outcomes = bucketed.selectExpr("bucket", "'checked' AS outcome").unionByName(
        failures.select("bucket", "outcome")
    )
    return outcomes.groupBy("bucket").agg(
        F.expr("count_if(outcome = 'checked') AS checked_count"),
        F.expr(
            "count_if(outcome = 'checked') - count_if(outcome != 'checked') AS ok_count"
        ),
        F.expr("count_if(outcome = 'wrong') AS wrong_count"),
        F.expr("count_if(outcome = 'missing') AS missing_count"),
    )
