"""Split digest-ordered records into fixed-capacity batches, blocks and pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veiljoin.operators.buckets import DEFAULT_PREFIX_LEN, assign_buckets
from veiljoin.operators.ordering import number_in_buckets, number_rows
from veiljoin.operators.records import distinct_items


def _validate_capacity(capacity: int) -> int:
    if capacity < 1:
        raise ValueError("a capacity must be at least 1")
    return capacity


def assign_work_batches(
    records: DataFrame, batch_size: int, prefix_len: int = DEFAULT_PREFIX_LEN
) -> DataFrame:
    """Add a ``work_batch`` ID per ``batch_size`` records, ordered by digest, then ``seq``."""
    batch_id = F.expr(f"place DIV {_validate_capacity(batch_size)}")
    numbered_df = number_rows(
        assign_buckets(records, prefix_len), ["hash_item", "seq"], "place"
    )
    return numbered_df.withColumn("work_batch", batch_id).drop("place")


def describe_work_batches(batched_df: DataFrame) -> DataFrame:
    """Return the row count, first and last record, and bucket count of each work batch."""
    batch_stats = batched_df.groupBy("work_batch").agg(
        F.count("*").alias("row_count"),
        F.min(F.struct("hash_item", "seq")).alias("low"),
        F.max(F.struct("hash_item", "seq")).alias("high"),
        F.size(F.collect_set("bucket")).alias("bucket_count"),
    )
    return batch_stats.selectExpr(
        "work_batch",
        "row_count",
        "low.seq AS first_seq",
        "low.hash_item AS first_digest",
        "high.seq AS last_seq",
        "high.hash_item AS last_digest",
        "bucket_count",
    )


def collect_blocks(
    records: DataFrame, block_size: int, prefix_len: int = DEFAULT_PREFIX_LEN
) -> DataFrame:
    """Group by ``bucket`` and ``block_no``, collecting each column into ``<column>_list``.

    Lists are ordered by digest, then ``seq``, and contain at most ``block_size`` values, so a hot
    bucket produces many small rows instead of one oversized row.
    """
    block_no = F.expr(f"place DIV {_validate_capacity(block_size)} AS block_no")
    numbered_df = number_in_buckets(
        assign_buckets(records, prefix_len), ["hash_item", "seq"], "place"
    )
    sorted_records = F.sort_array(F.collect_list(F.struct("place", *records.columns)))
    blocks = numbered_df.groupBy("bucket", block_no).agg(
        sorted_records.alias("members")
    )
    list_cols = [
        F.col("members")[name].alias(f"{name}_list") for name in records.columns
    ]
    return blocks.select("bucket", "block_no", *list_cols)


def pack_pages(
    records: DataFrame, capacity: int, prefix_len: int = DEFAULT_PREFIX_LEN
) -> DataFrame:
    """Assign each distinct item a ``bucket``, ``page`` and ``slot``, in digest order."""
    page_expr = f"place DIV {_validate_capacity(capacity)} AS page"
    items = assign_buckets(distinct_items(records), prefix_len)
    numbered_df = number_in_buckets(items, ["hash_item"], "place")
    return numbered_df.selectExpr(
        "item", "bucket", page_expr, f"CAST(place % {capacity} AS INT) AS slot"
    )


def packing_report(
    records: DataFrame, capacities: Sequence[int], prefix_len: int = DEFAULT_PREFIX_LEN
) -> DataFrame:
    """Report the page count, maximum pages per bucket and fill rate for each page capacity.

    Uses only the item count per bucket, so no sort or page assignment is needed.
    """
    key_count = F.count_distinct("hash_item").alias("keys")
    bucket_sizes = assign_buckets(records, prefix_len).groupBy("bucket").agg(key_count)

    def build_totals_expr(capacity: int) -> str:
        pages_expr = f"(keys + {_validate_capacity(capacity) - 1}) DIV {capacity}"
        return f"""struct({capacity} AS capacity,
                          coalesce(sum(keys), 0) AS key_count,
                          coalesce(sum({pages_expr}), 0) AS page_count,
                          coalesce(max({pages_expr}), 0) AS max_pages)"""

    report = bucket_sizes.selectExpr(
        f"array({', '.join(map(build_totals_expr, capacities))}) AS totals"
    )
    rate_expr = (
        "coalesce(try_divide(key_count, page_count * capacity), 0D) AS packing_rate"
    )
    return report.select(F.inline("totals")).selectExpr("*", rate_expr)
