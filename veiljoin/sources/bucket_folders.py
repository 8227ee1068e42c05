"""Record storage partitioned into one ``bucket=<name>`` folder per digest bucket. Supports
one-time writes, incremental batch appends and hierarchical partitioning.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from veiljoin.operators.buckets import DEFAULT_PREFIX_LEN, assign_buckets, with_digest
from veiljoin.session import tuned_session
from veiljoin.settings import validate_prefix_len
from veiljoin.storage import paths
from veiljoin.storage.tables import read_table, write_table

STAGED_SCHEMA = "item string, label string"


def write_buckets(
    records: DataFrame, path: str, prefix_len: int = DEFAULT_PREFIX_LEN
) -> DataFrame:
    """Write records partitioned by bucket and sorted by digest, and return the written table.

    Rows are range-partitioned by digest, with the other columns as tie-breakers, so a hot bucket
    or item is written by several tasks as consecutive files.
    """
    tie_breakers = (
        ["seq"] if "seq" in records.columns else [F.xxhash64(*records.columns)]
    )
    sort_cols = ["bucket", "hash_item", *tie_breakers]
    bucketed_df = assign_buckets(records, prefix_len)
    sorted_df = bucketed_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return write_table(sorted_df, path, partition_by=["bucket"])


def write_rows_by_bucket(df: DataFrame, path: str) -> DataFrame:
    """Write unsorted rows partitioned by their ``bucket`` column. Spark splits skewed buckets."""
    return write_table(df.hint("rebalance", "bucket"), path, partition_by=["bucket"])


def _commit_folder(path: str) -> str:
    return f"{path}/_committed"


def _commit_markers_path(path: str) -> str:
    """Return the commit marker folder: one file per ``batch_no``, naming the committed attempt."""
    return f"{_commit_folder(path)}/batches"


def init_staging_folder(spark: SparkSession, path: str, prefix_len: int) -> None:
    """Initialize a staging folder, or check that an existing one uses the same ``prefix_len``."""
    prefix_len_path = f"{_commit_folder(path)}/_prefix_len"
    if not paths.exists(spark, prefix_len_path):
        if paths.list_names(spark, path):
            raise FileExistsError(f"{path} holds data but is no staging folder")
        paths.make_folder(spark, _commit_markers_path(path))
        paths.create_text(spark, prefix_len_path, str(validate_prefix_len(prefix_len)))
    if (stored_len := int(paths.read_text(spark, prefix_len_path))) != prefix_len:
        raise ValueError(
            f"the buckets in {path} have {stored_len} digits, not {prefix_len}"
        )


def list_committed_batches(spark: SparkSession, path: str) -> list[int]:
    """Return a staging folder's committed batch numbers in ascending order."""
    return sorted(map(int, paths.list_names(spark, _commit_markers_path(path))))


def append_buckets(
    records: DataFrame,
    path: str,
    batches: Sequence[int],
    prefix_len: int = DEFAULT_PREFIX_LEN,
) -> list[int]:
    """Append the records whose ``batch_no`` is in ``batches`` and is not yet committed.

    A single pass writes them to ``bucket=<name>/delivery=<batch_no>_<attempt>``, keeping
    duplicates. Commit markers are then written in ascending batch order. `read_buckets` ignores
    attempts without a marker, so retrying an interrupted run neither loses nor duplicates rows.
    Returns the appended batch numbers.
    """
    spark = records.sparkSession
    init_staging_folder(spark, path, prefix_len)
    pending = sorted(
        {
            n
            for n in batches
            if not paths.exists(spark, f"{_commit_markers_path(path)}/{n}")
        }
    )
    if not pending:
        return []
    attempt_id = paths.unique_name()
    staged_df = (
        assign_buckets(records.where(F.col("batch_no").isin(pending)), prefix_len)
        .withColumn("delivery", F.concat_ws("_", "batch_no", F.lit(attempt_id)))
        .drop("hash_item", "batch_no")
        .hint("rebalance", "bucket", "delivery")
    )
    with tuned_session(spark):
        staged_df.write.mode("append").partitionBy("bucket", "delivery").parquet(path)
    for batch_no in pending:
        paths.create_text(
            spark,
            f"{_commit_markers_path(path)}/{batch_no}",
            f"{batch_no}_{attempt_id}",
        )
    return pending


def read_buckets(
    spark: SparkSession, path: str, schema: str = STAGED_SCHEMA
) -> DataFrame:
    """Read a bucket folder, including the ``bucket`` partition column.

    For a folder written by `append_buckets`, return only committed batches, with ``batch_no``.
    """
    if not paths.exists(spark, _commit_folder(path)):
        return read_table(spark, path, f"{schema}, bucket string").fillna(
            {"bucket": ""}
        )
    staged_df = read_table(spark, path, f"{schema}, bucket string, delivery string")
    committed_df = staged_df.join(
        spark.read.text(_commit_markers_path(path)).toDF("delivery"),
        "delivery",
        "left_semi",
    )
    batch_no = F.substring_index("delivery", "_", 1).cast("long")
    return committed_df.withColumn("batch_no", batch_no).drop("delivery")


@dataclass(frozen=True)
class BucketTree:
    """Records partitioned by one digest byte per tree level, with at most 256 children per node.

    The top ``folder_levels`` are partition folders. Deeper levels are sorted columns, which Parquet
    statistics prune just as well without a small file for each of 65,536 or more leaves.
    """

    spark: SparkSession
    path: str
    schema: StructType
    levels: int = 2
    folder_levels: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.folder_levels <= self.levels <= 16:
            raise ValueError("a tree needs 1 <= folder_levels <= levels <= 16")

    @property
    def _names(self) -> list[str]:
        return [f"level_{level}" for level in range(1, self.levels + 1)]

    @classmethod
    def write(
        cls, records: DataFrame, path: str, levels: int = 2, folder_levels: int = 1
    ) -> BucketTree:
        tree = cls(records.sparkSession, path, records.schema, levels, folder_levels)
        level_cols = tree._names
        level_exprs = {
            name: F.substring("hash_item", 2 * i + 1, 2)
            for i, name in enumerate(level_cols)
        }
        partition_cols = level_cols[:folder_levels]
        bucketed_df = (
            with_digest(records)
            .withColumns(level_exprs)
            .hint("rebalance", *partition_cols)
        )
        write_table(
            bucketed_df.sortWithinPartitions(*level_cols),
            path,
            partition_by=partition_cols,
        )
        return tree

    def read(self, node: str = "") -> DataFrame:
        """Read the records under a node such as ``ab`` or ``ab/0c``, or all records by default."""
        segments = node.split("/") if node else []
        if len(segments) > self.levels or not all(
            re.fullmatch("[0-9a-f]{2}", s) for s in segments
        ):
            raise ValueError(f"{node!r} is no node of a tree with {self.levels} levels")
        schema = StructType(list(self.schema))
        for name in ("hash_item", *self._names):
            schema.add(name, "string")
        df = read_table(self.spark, self.path, schema)
        for name, segment in zip(self._names, segments):
            df = df.where(F.col(name) == segment)
        return df

    def nodes(self) -> DataFrame:
        """Return each non-empty node's path, level, and row, distinct item and child counts."""
        level_cols = self._names
        leaf_counts = (
            self.read()
            .groupBy(*level_cols)
            .agg(
                F.count("*").alias("rows"), F.count_distinct("hash_item").alias("keys")
            )
        )
        ancestor_exprs = [
            f"""struct(concat_ws('/', {", ".join(level_cols[:level])}) AS path, {level} AS level,
                       {child} AS child)"""
            for level, child in enumerate(
                [*level_cols[1:], "CAST(NULL AS STRING)"], start=1
            )
        ]
        return (
            leaf_counts.selectExpr(
                "rows", "keys", f"inline(array({', '.join(ancestor_exprs)}))"
            )
            .groupBy("path", "level")
            .agg(
                F.sum("rows").alias("row_count"),
                F.sum("keys").alias("key_count"),
                F.count_distinct("child").cast("int").alias("child_count"),
            )
        )
