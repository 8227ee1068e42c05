"""Partition records by item digest.

``hash_item`` is an item's public digest, and its leading hex digits identify a *bucket*. Buckets
split a table too large for one job into parts that can be staged, built and verified independently.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veiljoin.functions.digests import (
    DIGEST_DIGITS,
    bucket_name,
    bucket_number,
    digest,
    prefix,
)
from veiljoin.operators.ordering import number_rows
from veiljoin.operators.records import filter_nonempty_items
from veiljoin.operators.skew import salted_join
from veiljoin.settings import validate_prefix_len
from veiljoin.storage.tables import materialize

DEFAULT_PREFIX_LEN = 2
_DIGITS_PER_PASS = 4


def with_digest(records: DataFrame) -> DataFrame:
    """Drop records without an item and add the item's digest as ``hash_item``."""
    return filter_nonempty_items(records).withColumn("hash_item", digest("item"))


def assign_buckets(
    records: DataFrame, prefix_len: int = DEFAULT_PREFIX_LEN
) -> DataFrame:
    """Drop records without an item and add ``hash_item`` and ``bucket``."""
    bucket = prefix("hash_item", validate_prefix_len(prefix_len))
    return with_digest(records).withColumn("bucket", bucket)


def list_buckets(
    spark: SparkSession, prefix_len: int = DEFAULT_PREFIX_LEN
) -> DataFrame:
    """Return every ``bucket`` name of ``prefix_len`` digits, with its ``bucket_no``."""
    bucket_ids = spark.range(16 ** validate_prefix_len(prefix_len))
    return bucket_ids.select(
        bucket_name("id", prefix_len).alias("bucket"),
        F.col("id").cast("int").alias("bucket_no"),
    )


def digest_counts(records: DataFrame) -> DataFrame:
    """Return ``row_count`` per ``hash_item``: one narrow row per item, even a hot or long one."""
    return (
        with_digest(records).groupBy("hash_item").agg(F.count("*").alias("row_count"))
    )


def _load() -> list:
    """Return the ``row_count`` and ``key_count`` aggregates for a group of `digest_counts` rows."""
    return [F.sum("row_count").alias("row_count"), F.count("*").alias("key_count")]


def bucket_counts(
    records: DataFrame, prefix_len: int = DEFAULT_PREFIX_LEN
) -> DataFrame:
    """Count rows and distinct items per bucket, including empty buckets and a ``total`` row."""
    bucket = prefix("hash_item", prefix_len).alias("bucket")
    counts = digest_counts(records).groupBy(bucket).agg(*_load())
    zero_counts = list_buckets(records.sparkSession, prefix_len).selectExpr(
        "bucket", "0L AS row_count", "0L AS key_count"
    )
    totals = [F.sum(name).alias(name) for name in ("row_count", "key_count")]
    return (
        counts.unionByName(zero_counts)
        .rollup("bucket")
        .agg(*totals)
        .select(
            F.coalesce("bucket", F.lit("total")).alias("bucket"),
            bucket_number("bucket").alias("bucket_no"),
            "row_count",
            "key_count",
        )
    )


def filter_buckets(
    records: DataFrame,
    buckets: Iterable[str | int],
    prefix_len: int = DEFAULT_PREFIX_LEN,
) -> DataFrame:
    """Return the records in any of the given buckets.

    Each bucket is a hex prefix of any length, or the number of a bucket of ``prefix_len`` digits.
    """
    prefixes_by_length: dict[int, list[str]] = {}
    for bucket in buckets:
        if isinstance(bucket, int) and not 0 <= bucket < 16**prefix_len:
            raise ValueError(
                f"there is no bucket number {bucket} with {prefix_len} digits"
            )
        name = f"{bucket:0{prefix_len}x}" if isinstance(bucket, int) else bucket.lower()
        if not re.fullmatch(f"[0-9a-f]{{1,{DIGEST_DIGITS}}}", name):
            raise ValueError(f"{bucket!r} is no bucket name")
        prefixes_by_length.setdefault(len(name), []).append(f"'{name}'")
    predicates = [
        f"left(hash_item, {n}) IN ({', '.join(names)})"
        for n, names in prefixes_by_length.items()
    ]
    return (
        with_digest(records)
        .where(" OR ".join(predicates) or "false")
        .select(*records.columns)
    )


def rebalance(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition rows round-robin, regardless of item, and add the partition ID as ``block``."""
    return df.repartition(num_partitions).withColumn("block", F.spark_partition_id())


def sort_by_digest(records: DataFrame, path: str) -> DataFrame:
    """Write records to files that are globally sorted by digest when read in file name order.

    Returns ``seq``, ``hash_item`` and each record's 1-based position by ascending digest
    (``position``) and descending digest (``position_desc``). Both break ties by ``seq``.
    """
    ranked_asc = number_rows(
        with_digest(records), ["hash_item", "seq"], "rising", path=path
    )
    projected = ranked_asc.select("seq", "hash_item", "rising")
    ranked = number_rows(projected, [F.desc("hash_item"), "seq"], "falling")
    return ranked.selectExpr(
        "seq", "hash_item", "rising + 1 AS position", "falling + 1 AS position_desc"
    )


def first_by_digest(records: DataFrame, limit: int) -> DataFrame:
    """Return the first and last ``limit`` records by digest, as a one-pass deterministic preview.

    Adds ``direction`` (``asc`` or ``desc``) and ``position``. Ties are broken by ``seq``.
    """
    hashed = with_digest(records)

    def select_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k_by_direction = {"asc": [], "desc": []}
        for batch in filter(len, batches):
            for direction, top_k in top_k_by_direction.items():
                rows = pa.concat_batches([*top_k, batch])
                sort_keys = [("hash_item", f"{direction}ending"), ("seq", "ascending")]
                top_k[:] = [rows.take(pc.select_k_unstable(rows, limit, sort_keys))]
        for direction, top_k in top_k_by_direction.items():
            for rows in top_k:
                yield rows.append_column("direction", pa.repeat(direction, len(rows)))

    candidates = hashed.mapInArrow(
        select_partition_top_k, hashed.withColumn("direction", F.lit("")).schema
    )
    asc_key = F.when(F.col("direction") == "asc", F.col("hash_item"))
    window = Window.partitionBy("direction").orderBy(
        asc_key, F.desc("hash_item"), "seq"
    )
    ranked = candidates.withColumn("position", F.row_number().over(window))
    return ranked.where(f"position <= {limit}")


def adaptive_prefixes(records: DataFrame, capacity: int) -> DataFrame:
    """Return each ``hash_item``, its ``row_count`` and the shortest ``prefix`` whose bucket fits.

    A bucket fits if it has at most ``capacity`` rows, or holds a single digest and so cannot be
    split. Each pass tries four more digits for the digests that are still unassigned.
    """
    unassigned = materialize(digest_counts(records), "digests")
    assigned_dfs = []
    for depth in range(_DIGITS_PER_PASS, DIGEST_DIGITS + 1, _DIGITS_PER_PASS):
        with_prefix = materialize(
            _with_shortest_fitting_prefix(unassigned, depth, capacity), "prefixes"
        )
        assigned_dfs.append(with_prefix.where("prefix IS NOT NULL"))
        unassigned = with_prefix.where("prefix IS NULL").drop("prefix")
        if unassigned.isEmpty():
            break
    return reduce(DataFrame.unionByName, assigned_dfs)


def _with_shortest_fitting_prefix(
    digests: DataFrame, depth: int, capacity: int
) -> DataFrame:
    """Add the shortest fitting ``prefix`` among the four lengths up to ``depth``, or null."""
    lengths = range(depth - _DIGITS_PER_PASS + 1, depth + 1)
    with_cell = digests.withColumn("cell", prefix("hash_item", depth))
    cell_counts = (
        with_cell.groupBy("cell")
        .agg(*_load())
        .withColumn("root", prefix("cell", lengths[0]))
    )
    # A root has at most 4,096 cells regardless of row count, which bounds every window partition.
    when_clauses = []
    for length in lengths:
        over_clause = f"OVER (PARTITION BY root, left(cell, {length}))"
        fits = f"sum(row_count) {over_clause} <= {capacity} OR sum(key_count) {over_clause} = 1"
        when_clauses.append(f"WHEN {fits} THEN left(cell, {length})")
    cell_prefixes = cell_counts.repartition("root").selectExpr(
        "cell", f"CASE {' '.join(when_clauses)} END AS prefix"
    )
    return with_cell.join(cell_prefixes, "cell").drop("cell")


def assign_adaptive_buckets(records: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each record to the ``prefix`` that `adaptive_prefixes` assigned to its item."""
    prefix_lookup = prefixes.select("hash_item", "prefix")
    return salted_join(with_digest(records), prefix_lookup, ["hash_item"]).drop(
        "hash_item"
    )


def adaptive_bucket_loads(prefixes: DataFrame, capacity: int) -> DataFrame:
    """Count rows and items per adaptive bucket; flag ``oversized`` if one item exceeds capacity."""
    counts = prefixes.groupBy("prefix").agg(*_load())
    return counts.withColumn("oversized", F.col("row_count") > capacity)
