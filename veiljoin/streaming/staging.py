"""Stream a sender's CSV files into a staging folder partitioned by bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from veiljoin.operators.buckets import DEFAULT_PREFIX_LEN
from veiljoin.operators.records import reject_reason, filter_and_quarantine
from veiljoin.sources.bucket_folders import append_buckets, read_buckets
from veiljoin.sources.csv_records import RECORD_SCHEMA, parse_csv_lines
from veiljoin.sources.text import stream_lines
from veiljoin.storage import paths
from veiljoin.storage.tables import optional_subfolder
from veiljoin.streaming.runner import for_each_batch, init_output_folder


def stream_stage_csv(
    spark: SparkSession,
    input_path: str,
    staging_path: str,
    checkpoint: str,
    prefix_len: int = DEFAULT_PREFIX_LEN,
    *,
    quarantine: str | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Append the records of each arriving ``item,label,seq`` file to their buckets exactly once.

    A micro-batch is one delivery of the staging folder, which ignores a delivery it already has.
    """
    paths.make_folder(spark, input_path)
    init_output_folder(spark, staging_path, checkpoint)

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        reason = F.coalesce("reject_reason", reject_reason())
        valid_records = filter_and_quarantine(
            batch, reason, optional_subfolder(quarantine, f"batch={batch_id}")
        )
        batch_records = valid_records.drop("line").withColumn(
            "batch_no", F.lit(batch_id)
        )
        append_buckets(batch_records, staging_path, [batch_id], prefix_len)

    return for_each_batch(
        parse_csv_lines(stream_lines(spark, input_path)), stage_batch, checkpoint, once
    )


def describe_staged_files(
    spark: SparkSession, staging_path: str, *, in_parts: bool = False
) -> DataFrame:
    """Count the records, distinct items and source files in each bucket.

    With ``in_parts``, each folder of part files counts as a single source file.
    """
    source = F.regexp_replace("file", "/[^/]*$", "") if in_parts else F.col("file")
    staged = read_buckets(spark, staging_path, f"{RECORD_SCHEMA}, file string")
    return staged.groupBy("bucket").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("item").alias("key_count"),
        F.count_distinct(source).alias("file_count"),
    )
