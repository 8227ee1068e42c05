"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veiljoin.operators.skew import salted_join
from veiljoin.storage.scratch import scratch_path, scratch_scope
from veiljoin.storage.tables import write_table

MAX_BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 64
# Scratch tables are short-lived and mostly hashes, so dictionary encoding only adds overhead.
_SCRATCH_FORMAT = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def document_key() -> Column:
    """Build the ``doc`` join key (id and text digest), so null and duplicate ids join correctly."""
    fields = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias(
        "digest"
    )
    return F.struct(*fields).alias("doc")


def pack_row_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc`` and nest the input in a ``row`` struct to avoid column name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def unpack_row_struct(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding or replacing the given columns."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def store(rows: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage, truncating its lineage."""
    return write_table(rows, scratch_path(rows.sparkSession, name), **_SCRATCH_FORMAT)


def materialize_result(
    spark: SparkSession, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate scratch tables."""
    path = scratch_path(spark, name)
    with scratch_scope(spark):
        return write_table(compute(), path, **_SCRATCH_FORMAT)


def is_broadcastable(df: DataFrame, allowance: int = 1, **element_bytes: int) -> bool:
    """Return whether a materialized table is within the size limit of `broadcast_if_small`."""
    array_bytes = (
        F.size(name).cast("long") * size for name, size in element_bytes.items()
    )
    estimated_bytes = df.agg(F.sum(sum(array_bytes, F.lit(_ROW_BYTES)))).first()[0] or 0
    return estimated_bytes <= allowance * MAX_BROADCAST_BYTES


def broadcast_if_small(
    df: DataFrame, allowance: int = 1, **element_bytes: int
) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is small enough.

    The limit is ``allowance`` times ``MAX_BROADCAST_BYTES``, and ``element_bytes`` maps each array
    column to its element size. Larger tables fall back to a shuffle join.
    """
    return F.broadcast(df) if is_broadcastable(df, allowance, **element_bytes) else df


def broadcast_or_salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Broadcast-join a narrow, materialized table if it is small; otherwise use a salted join."""
    if is_broadcastable(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, [key], how)


def with_start_offset(df: DataFrame, block: str, order_by: str, size: str) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size`` ordered by ``block``, then ``order_by``.

    Blocks are summed independently, so the unpartitioned window sees only one row per block.
    """
    totals = df.groupBy(block).agg(F.sum(size).alias("total"))
    block_start = F.sum("total").over(Window.orderBy(block)) - F.col("total")
    offset_in_block = F.sum(size).over(
        Window.partitionBy(block).orderBy(order_by)
    ) - F.col(size)
    joined = df.join(totals.select(block, block_start.alias("block_start")), block)
    return joined.select(
        *df.columns, (F.col("block_start") + offset_in_block).alias("start")
    )
