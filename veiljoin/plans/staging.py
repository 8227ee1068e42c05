"""The first stage of a two-stage build: partitioning records by bucket and validating them."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veiljoin.errors import InvalidRecordsError
from veiljoin.operators.audits import diff_buckets
from veiljoin.operators.buckets import DEFAULT_PREFIX_LEN, assign_buckets
from veiljoin.operators.records import reject_reason, filter_and_quarantine
from veiljoin.session import run_in_parallel
from veiljoin.sources.bucket_folders import (
    STAGED_SCHEMA,
    append_buckets,
    write_rows_by_bucket,
    init_staging_folder,
    read_buckets,
)

# Maximum number of batches written per pass over the records. Each is committed separately.
DELIVERIES_PER_PASS = 10_000


def iter_batch_numbers(records: DataFrame) -> Iterator[list[int]]:
    """Yield the distinct ``batch_no`` values in ascending order, in chunks of bounded size."""
    batch_numbers = records.select("batch_no").distinct()
    while chunk := [
        n for (n,) in batch_numbers.orderBy("batch_no").take(DELIVERIES_PER_PASS)
    ]:
        if None in chunk:
            raise InvalidRecordsError("some records have no batch_no")
        yield chunk
        if len(chunk) < DELIVERIES_PER_PASS:
            return
        batch_numbers = (
            records.where(F.col("batch_no") > chunk[-1]).select("batch_no").distinct()
        )


def stage_batches(
    records: DataFrame,
    staging_path: str,
    prefix_len: int = DEFAULT_PREFIX_LEN,
    *,
    quarantine: str | None = None,
) -> DataFrame:
    """Append each new batch to its buckets and return the counts from `count_staged_rows`."""
    valid_records = filter_and_quarantine(records, reject_reason(), quarantine)
    init_staging_folder(records.sparkSession, staging_path, prefix_len)
    for batch_numbers in iter_batch_numbers(records):
        append_buckets(valid_records, staging_path, batch_numbers, prefix_len)
    return count_staged_rows(records.sparkSession, staging_path)


def count_staged_rows(spark: SparkSession, staging_path: str) -> DataFrame:
    """Return ``rows_added`` per bucket and batch, and the bucket's running total ``rows_after``."""
    staged = read_buckets(spark, staging_path)
    batch_counts = staged.groupBy("bucket", "batch_no").agg(
        F.count("*").alias("rows_added")
    )
    cumulative_window = Window.partitionBy("bucket").orderBy("batch_no")
    return batch_counts.withColumn(
        "rows_after", F.sum("rows_added").over(cumulative_window)
    )


def rebucket_staged_rows(
    spark: SparkSession,
    staging_path: str,
    output_path: str,
    schema: str = STAGED_SCHEMA,
    prefix_len: int = DEFAULT_PREFIX_LEN,
    *,
    quarantine: str | None = None,
) -> DataFrame:
    """Copy a staging folder, reassigning each row to the bucket that routed lookups expect.

    Returns the rows that moved, with their original ``filed_bucket`` and their new ``bucket``.
    """
    staged = read_buckets(spark, staging_path, schema).withColumnRenamed(
        "bucket", "filed_bucket"
    )
    rebucketed = assign_buckets(
        filter_and_quarantine(staged, reject_reason(), quarantine), prefix_len
    )
    return write_rows_by_bucket(rebucketed.drop("hash_item"), output_path).where(
        "filed_bucket != bucket"
    )


def diff_folders(spark: SparkSession, path_a: str, path_b: str) -> DataFrame:
    """Compare two staging folders and report each bucket as identical, different or missing."""
    staged_dfs = run_in_parallel(
        spark, lambda: read_buckets(spark, path_a), lambda: read_buckets(spark, path_b)
    )
    return diff_buckets(*staged_dfs)
