"""Salted join for attaching per-key results to rows with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veiljoin.session import get_shuffle_partitions

ROWS_PER_SLICE = 10_000
# Caps the broadcast size (16 bytes per key). Any key beyond this limit accounts for under 0.01%
# of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Compute ``df.join(lookup_df, on, how)``, salting hot keys to spread them across partitions.

    Only the ``lookup_df`` rows for hot keys are replicated. The salt is a hash of the row's values
    and its source partition ID, so duplicate rows are spread too, and a retried task assigns each
    row the same salt.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted from the left")
    # Equal keys of different types hash differently, so cast both sides to the left side's types.
    key_hash = F.xxhash64(
        *[F.col(c).try_cast(df.schema[c].dataType) for c in on]
    ).alias("_key")
    hashable_cols = [f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype]
    row_hash = F.xxhash64(F.spark_partition_id(), *hashable_cols)
    max_salts = 4 * get_shuffle_partitions(df.sparkSession)
    hot_keys = (
        df.groupBy(key_hash)
        .count()
        .where(f"count > {rows_per_slice}")
        .orderBy(F.desc("count"), "_key")
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "_key", f"least(ceil(count / {rows_per_slice}), {max_salts}) AS _slices"
        )
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.select("*", key_hash).join(
            F.broadcast(hot_keys), "_key", "left"
        )
        return joined_df.withColumn("_slice", salt).drop("_key", "_slices")

    left_df = add_salt(df, F.coalesce(F.pmod(row_hash, "_slices"), F.lit(0)))
    right_df = add_salt(
        lookup_df, F.expr("explode(sequence(0L, coalesce(_slices, 1) - 1))")
    )
    return left_df.join(right_df, [*on, "_slice"], how).drop("_slice")
