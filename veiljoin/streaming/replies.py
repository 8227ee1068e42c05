"""Track reply status incrementally as packages arrive.

A query's status is stored as package counts and per-position hit counts. The counts are additive,
so each micro-batch aggregates its own packages with built-in functions, without reading previous
state. Map-side partial aggregation avoids skew when a query has many packages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from veiljoin.operators.replies import condense_packages
from veiljoin.storage.tallies import AggregateTable
from veiljoin.streaming.runner import (
    deduplicate_stream,
    for_each_batch,
    init_output_folder,
)

# A null position counts all of a query's packages; other rows count those with a hit there.
_STATUS_COUNTS_SCHEMA = (
    "query_id long, position int, expected int, packages long, usable long"
)


def _aggregate_status_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("query_id", "position").agg(
        F.max("expected").alias("expected"),
        F.sum("packages").alias("packages"),
        F.sum("usable").alias("usable"),
    )


def _get_status_table(spark: SparkSession, path: str) -> AggregateTable:
    return AggregateTable(
        spark, f"{path}/status", _STATUS_COUNTS_SCHEMA, _aggregate_status_counts
    )


def collect_packages(
    packages: DataFrame,
    path: str,
    checkpoint: str,
    *,
    remember: str | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Maintain per-query status. Duplicate packages are dropped; late ones are always counted."""
    status_table = _get_status_table(packages.sparkSession, path)
    init_output_folder(status_table.spark, status_table.path, checkpoint)
    condensed = condense_packages(packages).selectExpr(
        "package_id",
        "query_id",
        "package_count",
        "usable",
        "hits.position AS positions",
    )
    counts = deduplicate_stream(condensed, "package_id", remember).selectExpr(
        "query_id",
        "explode(array_append(coalesce(positions, array()), NULL)) AS position",
        "package_count AS expected",
        "1L AS packages",
        "bigint(usable) AS usable",
    )
    return for_each_batch(counts, status_table.add, checkpoint, once)


def read_status(spark: SparkSession, path: str) -> DataFrame:
    """Return each query's status, complete or not, as of the last committed micro-batch."""
    totals_filter = "FILTER (WHERE position IS NULL)"
    return (
        _get_status_table(spark, path)
        .read()
        .groupBy("query_id")
        .agg(
            F.expr("max(expected) AS expected_count"),
            F.expr(f"sum(packages) {totals_filter} AS received_count"),
            F.expr(f"sum(usable) {totals_filter} AS usable_count"),
            F.expr(f"sum(usable) {totals_filter} >= max(expected) AS complete"),
            F.expr("count_if(position IS NOT NULL AND packages = 1) AS match_count"),
            F.expr("count_if(position IS NOT NULL AND packages > 1) AS conflict_count"),
        )
    )
