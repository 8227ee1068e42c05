"""Standard tables and shared setup helpers for the built-in queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from veiljoin.operators.build import build_index
from veiljoin.secret import Secret
from veiljoin.session import run_in_parallel
from veiljoin.settings import IndexSettings
from veiljoin.storage import paths
from veiljoin.storage.index import Index
from veiljoin.storage.scratch import scratch_path

LABEL_WIDTH = 64
LABELED = IndexSettings(label_width=LABEL_WIDTH)
UNLABELED = IndexSettings()
JOBS_PER_PORTION = 32


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def quarantine(spark: SparkSession) -> str:
    """Return a new scratch path for a job's rejected rows."""
    return scratch_path(spark, "quarantine")


def union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_job_results(
    spark: SparkSession, jobs: Iterable[Callable[[], DataFrame]]
) -> DataFrame:
    """Run one or more jobs and union their results, in batches to bound the query plan size."""
    jobs = iter(jobs)
    spill_path = scratch_path(spark, "results")
    df = union_all(*run_in_parallel(spark, *islice(jobs, JOBS_PER_PORTION)))
    while job_batch := list(islice(jobs, JOBS_PER_PORTION)):
        df.write.mode("append").parquet(spill_path)
        df = union_all(*run_in_parallel(spark, *job_batch))
    return (
        union_all(df, spark.read.parquet(spill_path))
        if paths.exists(spark, spill_path)
        else df
    )


def build_sender_index(
    records: DataFrame,
    settings: IndexSettings = LABELED,
    secret: Secret | None = None,
    *,
    with_ledger: bool = False,
) -> Index:
    """Build, save and reload the sender's index in scratch space, with a new secret by default."""
    spark = records.sparkSession
    return build_index(
        records if settings.labeled else records.select("item"),
        scratch_path(spark, "index"),
        secret or Secret.generate(),
        settings,
        quarantine=quarantine(spark),
        ledger=scratch_path(spark, "ledger") if with_ledger else None,
    )


# Plaintext CTEs for the index contents and receiver probes, shared by the reference SQL queries.
OPEN_TABLES_SQL = """
WITH held AS (
    SELECT DISTINCT item FROM sender_records WHERE item <> ''
), entries AS (
    SELECT item, arg_max(coalesce(label, ''), seq) AS whole_label,
           split_part(whole_label, chr(0), 1) AS label
    FROM sender_records WHERE item <> '' AND coalesce(strlen(label), 0) <= 64 GROUP BY item
), asked AS (
    SELECT DISTINCT item FROM probes WHERE item <> ''
), valid_changes AS (
    SELECT change_id, op, item, split_part(coalesce(label, ''), chr(0), 1) AS label
    FROM sender_changes c
    WHERE item <> '' AND (op = 'remove' OR op = 'upsert' AND coalesce(strlen(c.label), 0) <= 64)
), upserts AS (
    SELECT item, arg_max(label, change_id) AS label
    FROM valid_changes WHERE op = 'upsert' GROUP BY item
), decided AS (
    SELECT DISTINCT ON (item) * FROM valid_changes ORDER BY item, change_id DESC
), changed_entries AS (
    SELECT item, label, NULL::BIGINT AS change_id FROM entries ANTI JOIN decided USING (item)
    UNION ALL
    SELECT item, label, change_id FROM decided WHERE op = 'upsert'
)
"""
