"""Global row numbering without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veiljoin.storage.scratch import scratch_path
from veiljoin.storage.tables import create_literal_df, write_table


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    *,
    path: str | None = None,
) -> DataFrame:
    """Add a zero-based global row number, ordered by ``order_by``.

    Rows are range-partitioned, sorted and written (to ``path`` if given) with a per-partition
    counter. An offset per partition then converts the counters to row numbers. End ``order_by``
    with a unique column to break ties and let a hot key span multiple partitions.
    """
    spark = df.sparkSession
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = sorted_df.selectExpr(
        "*",
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _counter",
    )
    stored_df = write_table(indexed_df, path or scratch_path(spark, "sorted"))

    stats = sorted(
        stored_df.groupBy("_range").agg(F.min("_counter"), F.count("*")).collect()
    )
    starts = accumulate((row_count for _, _, row_count in stats), initial=0)
    offsets = [
        (range_id, start - min_id)
        for (range_id, min_id, _), start in zip(stats, starts)
    ]
    offsets_df = F.broadcast(
        create_literal_df(spark, offsets, "_range int, _shift long")
    )
    row_number = F.expr("_counter + _shift").alias(output_col)
    return stored_df.join(offsets_df, "_range").select(*df.columns, row_number)


def number_in_buckets(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each ``bucket``. Assumes at most 65,536 buckets."""
    numbered_df = number_rows(df, ["bucket", *order_by], "_place")
    offsets_df = numbered_df.groupBy("bucket").agg(F.min("_place").alias("_first"))
    row_number = F.expr("_place - _first").alias(output_col)
    return numbered_df.join(F.broadcast(offsets_df), "bucket").select(
        *df.columns, row_number
    )
