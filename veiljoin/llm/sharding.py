"""Shuffle a corpus into evenly sized shards with a two-pass external shuffle.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second shuffles
each bucket with Fisher-Yates. The concatenated buckets form a uniform permutation of the corpus.
Each shard is a contiguous range of it, so a bucket spans few shards and no global sort is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from veiljoin.llm.tables import (
    broadcast_if_small,
    store,
    unpack_row_struct,
    with_start_offset,
)
from veiljoin.storage.scratch import scratch_scope
from veiljoin.storage.tables import write_table

BUCKET_BYTES = 32 << 20
_ROW_OVERHEAD = 128
_BUCKETS_PER_BLOCK = 4096
_COPIES_PER_RUN = 256


def fisher_yates(size: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(size)``."""
    permutation = list(range(size))
    for i, j in enumerate(rng.integers(np.arange(size), size).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``row`` struct with a ``key`` shared only by exact duplicates."""
    column_types = {
        "`" + name.replace("`", "``") + "`": dtype for name, dtype in docs.dtypes
    }
    hash_inputs = [
        F.to_json(name) if "map<" in dtype else name
        for name, dtype in column_types.items()
    ]
    content_hash = F.xxhash64(*hash_inputs, *map(F.isnull, column_types)).alias(
        "content"
    )
    return docs.select(
        F.struct("doc_id", content_hash).alias("key"), F.struct("*").alias("row")
    )


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat rows ``copies`` times with a ``copy`` index, spreading large counts across tasks."""
    run_starts = F.expr(f"explode(sequence(0, copies - 1, {_COPIES_PER_RUN}))")
    copy_indices = F.expr(
        f"explode(sequence(first, least(first + {_COPIES_PER_RUN}, copies) - 1))"
    )
    runs = df.withColumn("first", run_starts).repartition("key", "first")
    return runs.withColumn("copy", copy_indices).drop("first", "copies")


def _number_duplicates(rows: DataFrame, key_stats: DataFrame) -> DataFrame:
    """Give duplicate rows distinct ``copy`` indices so they do not all hash to the same bucket."""
    duplicate_keys = key_stats.where("copies > 1").select("key", "copies")
    if duplicate_keys.isEmpty():
        return rows.withColumn("copy", F.lit(0).cast("long"))
    duplicate_keys = broadcast_if_small(duplicate_keys)
    unique_rows = rows.join(duplicate_keys, "key", "left_anti").withColumn(
        "copy", F.lit(0).cast("long")
    )
    deduplicated = rows.join(duplicate_keys, "key").dropDuplicates(["key"])
    return unique_rows.unionByName(_explode_copies(deduplicated))


def _shard_and_slot(rows: int, shards: int) -> dict[str, Column]:
    """Map ``place`` to a shard and slot. The first ``rows % shards`` shards get one extra row."""
    size, remainder = divmod(rows, shards)
    boundary = remainder * (size + 1)
    shard_sql = f"IF(place < {boundary}, place div {size + 1}, (place - {remainder}) div {max(size, 1)})"
    slot_sql = f"place - {shard_sql} * {size} - least({shard_sql}, {remainder})"
    return {"slot": F.expr(slot_sql), "shard": F.expr(shard_sql).cast("int")}


def write_shuffled_shards(
    docs: DataFrame,
    folder: str,
    shards: int = 16,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write all rows in random order to new ``shard=N`` Parquet partitions and read them back.

    Adds ``shard`` and ``slot`` (consecutive from 0 within each shard), replacing any columns with
    those names and preserving the rest. Shard row counts differ by at most one, and empty input
    produces no shards. Each row is placed independently, including rows with null ids, null or very
    long text, duplicate text and exact duplicates. The order depends on the rows, ``seed`` and
    ``bucket_bytes`` (the amount of text a task shuffles at once), but not on input partitioning.
    """
    if shards < 1 or bucket_bytes < 1 or seed < 0:
        raise ValueError(
            "shards and bucket_bytes must be positive, and seed not negative"
        )
    rows = _with_row_key(docs.drop("shard", "slot"))
    row_bytes = (
        F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long") + _ROW_OVERHEAD
    )
    row_hash = F.xxhash64(F.lit(seed).cast("long"), "key", "copy")

    def shuffle_bucket(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        permutation = fisher_yates(
            len(bucket), np.random.default_rng([seed, key[0].as_py()])
        )
        shuffled_rows = bucket["row"].take(
            np.argsort(bucket["draw"].to_numpy())[permutation]
        )
        positions = bucket["start"][0].as_py() + np.arange(len(bucket))
        return pa.table({"row": shuffled_rows, "place": positions})

    with scratch_scope(docs.sparkSession):
        per_key = rows.groupBy("key").agg(
            F.count("*").alias("copies"), F.sum(row_bytes).alias("bytes")
        )
        key_stats = store(per_key, "keys")
        row_count, total_bytes = (
            n or 0 for n in key_stats.agg(F.sum("copies"), F.sum("bytes")).first()
        )
        bucket_id = F.pmod(row_hash, F.lit(total_bytes // bucket_bytes + 1)).alias(
            "bucket"
        )

        bucket_sizes = _explode_copies(key_stats).groupBy(bucket_id).count()
        with_block = bucket_sizes.withColumn(
            "block", F.expr(f"bucket div {_BUCKETS_PER_BLOCK}")
        )
        bucket_offsets = store(
            with_start_offset(with_block, "block", "bucket", "count"), "starts"
        )

        shuffled = (
            _number_duplicates(rows, key_stats)
            .select(bucket_id, row_hash.alias("draw"), "row")
            .join(
                broadcast_if_small(bucket_offsets.select("bucket", "start")), "bucket"
            )
            .groupBy("bucket")
            .applyInArrow(
                shuffle_bucket, StructType([rows.schema["row"]]).add("place", "long")
            )
        )
        sharded = unpack_row_struct(shuffled, **_shard_and_slot(row_count, shards))
        sorted_rows = sharded.sortWithinPartitions("shard", "slot")
        return write_table(sorted_rows, folder, ["shard"], compression="zstd")
