"""Join keys to a stored index on token, broadcasting or shuffling the keys instead of the index.

Key sets small enough to broadcast prune the scan before planning: only the directories for their
token ranges are listed, and for very few keys only their Parquet pages are read. Larger key sets
are shuffled to match the bucketing of the index's large segments, and Spark applies dynamic
partition pruning to the ranges. In both cases only matching rows are passed downstream, and the
latest row per token is selected after the join.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from veiljoin.operators.skew import ROWS_PER_SLICE, salted_join
from veiljoin.storage import bucketed, ranges
from veiljoin.storage.index import (
    MAX_BROADCAST_KEYS,
    RANGE_KEY,
    VALUE_COLUMNS,
    Index,
    Shard,
    iter_extents,
    filter_segments,
)
from veiljoin.storage.scratch import scratch_path, scratch_scope
from veiljoin.storage.tables import materialize, read_table, save_table

# Each token span requires reading a page, whose rows are then compared with all spans. This many
# comparisons cost as much as reading one row; past the break-even point, files are scanned in full.
_SPANS_PER_ROW_READ = 16
MAX_TOKEN_SPANS = 256
# Above this many keys per bucket, the segment is the smaller side of the join and is shuffled.
MAX_KEYS_PER_BUCKET = 4_000_000


def with_stored_values(
    keys: DataFrame, index: Index, values: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Add ``stored`` to each addressed key: the ``values`` of its token's latest row, or null.

    ``keys`` is read several times, so it should be materialized. Other index columns and shards
    with no requested keys are pruned. A missing or corrupt file that a key needs raises an error
    instead of causing a silent miss.
    """
    key_positions = (
        keys.select(ranges.position(index.settings))
        .coalesce(1)
        .limit(MAX_BROADCAST_KEYS + 1)
    )
    (positions,) = key_positions.toArrow().columns
    if len(positions) > MAX_BROADCAST_KEYS:
        return _join_large_key_set(keys, index, values)

    rows = scan_by_positions(np.unique(positions.drop_null()), index)
    hits = rows.join(F.broadcast(keys.select("token")), "token", "left_semi")
    return _with_latest_match(
        keys, hits.select("token", "segment", F.struct(*values).alias("stored"))
    )


def _with_latest_match(keys: DataFrame, hits: DataFrame) -> DataFrame:
    """Add ``stored`` to each key from the matching row with the latest ``segment``."""
    # Spark cannot broadcast the preserved side of an outer join, so hits and keys are shuffled.
    return (
        hits.unionByName(
            keys.select("token", F.struct("*").alias("key")), allowMissingColumns=True
        )
        .withColumn(
            "stored", F.max_by("stored", "segment").over(Window.partitionBy("token"))
        )
        .where("key IS NOT NULL")
        .select("key.*", "stored")
    )


def scan_by_positions(positions: np.ndarray, index: Index) -> DataFrame:
    """Scan only the files covering the sorted positions; for few positions, also prune pages."""
    shards = _get_requested_shards(
        index, ranges.get_shards_for_positions(positions, index.settings)
    )
    files = {
        (bucket, segment, range_id): extent
        for bucket, segment, extent in iter_extents(shards)
        for range_id in ranges.get_ranges_for_positions(
            positions, bucket, extent.range_bits
        )
        - {*extent.empty}
    }
    rows = index.range_rows(files)
    if page_bits := max((extent.page_bits for extent in files.values()), default=0):
        prefixes = ranges.get_token_prefixes(positions, index.settings, page_bits)
        page_count = sum(extent.pages / extent.files for extent in files.values())
        if len(prefixes) <= min(
            MAX_TOKEN_SPANS, math.sqrt(_SPANS_PER_ROW_READ * page_count)
        ):
            return rows.where(
                ranges.matches_token_prefixes(prefixes, index.settings, page_bits)
            )
    return rows


def _get_requested_shards(index: Index, buckets: set[str]) -> dict[str, Shard]:
    if index.coverage is not None and not buckets <= set(index.coverage):
        raise LookupError(
            f"the partial export {index.path} lacks shards that are asked for"
        )
    return {
        bucket: index.shards[bucket] for bucket in sorted(buckets & index.shards.keys())
    }


def _join_large_key_set(
    keys: DataFrame, index: Index, values: Sequence[str]
) -> DataFrame:
    """Materialize the matching rows and join them back to the keys, salting only on token skew."""
    spark = index.spark
    path = scratch_path(index.spark, "hits")
    observation = Observation()
    with scratch_scope(spark):
        key_counts = keys.groupBy("bucket", "token").count()
        key_counts = key_counts.observe(observation, F.max("count").alias("most"))
        distinct_keys = materialize(key_counts.drop("count"), "asked").dropna()
        has_hot_token = observation.get["most"] > ROWS_PER_SLICE
        stored = F.struct(*values).alias("stored")
        hits = find_matching_rows(distinct_keys, index).select(
            "token", "segment", stored
        )
        if has_hot_token:
            hits = hits.groupBy("token").agg(
                F.max_by("stored", "segment").alias("stored")
            )
        save_table(hits, path, ())
    hits = read_table(spark, path, hits.schema)
    if not has_hot_token:
        return _with_latest_match(keys, hits)
    joined = salted_join(keys, hits, ["token"])
    return joined.select(*(f"`{name}`" for name in keys.columns), "stored")


def find_matching_rows(distinct_keys: DataFrame, index: Index) -> DataFrame:
    """Return rows in any segment that match a materialized table of distinct ``(bucket, token)``.

    The result is bound to an isolated Spark session configured for the bucketed joins.
    """
    counts = dict(distinct_keys.groupBy("bucket").count().collect())
    shards = _get_requested_shards(index, set(counts))
    key_count = sum(counts.values())
    use_bucketing = {
        s: e.table_buckets * MAX_KEYS_PER_BUCKET >= key_count
        for _, s, e in iter_extents(shards)
    }
    small_segments = index.rows(
        filter_segments(
            shards, {name for name in use_bucketing if not use_bucketing[name]}
        )
    )

    session = bucketed.create_isolated_session(index.store)
    index = replace(index, store=replace(index.store, spark=session))
    distinct_keys, small_segments = bucketed.rebind_to_session(
        distinct_keys, session
    ), bucketed.rebind_to_session(small_segments, session)
    matches = [small_segments.join(distinct_keys, "token", "left_semi")]
    matches += (
        _join_bucketed_segment(distinct_keys, index, name, shards)
        for name in sorted(use_bucketing)
        if use_bucketing[name]
    )
    columns = ("token", "segment", *VALUE_COLUMNS)
    return reduce(DataFrame.union, (df.select(*columns) for df in matches))


def _join_bucketed_segment(
    distinct_keys: DataFrame, index: Index, segment: str, shards: Mapping[str, Shard]
) -> DataFrame:
    """Return matching rows from one bucketed segment, limited to shards that still reference it."""
    shards = filter_segments(shards, {segment})
    _, _, extent = next(iter_extents(shards))
    token_range = ranges.token_range(index.settings, extent.range_bits)
    keys = distinct_keys.where(F.col("bucket").isin(*shards))
    # Safe to broadcast: there are no more ranges than files, whose names the driver already holds.
    requested_ranges = F.broadcast(keys.select(token_range.alias("range")).distinct())
    join_keys = keys.select(token_range.alias(RANGE_KEY), "token")
    join_keys = join_keys.repartition(extent.table_buckets, RANGE_KEY).hint("merge")
    rows = index.bucketed_rows(segment, shards).join(
        requested_ranges, "range", "left_semi"
    )
    # Spark sorts fastest with a high-cardinality first key, and each task has only a few ranges.
    return rows.join(join_keys, ["token", RANGE_KEY], "left_semi").withColumn(
        "segment", F.lit(segment)
    )
