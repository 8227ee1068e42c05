"""Apply user-defined Python functions to rows, batches or buckets.

Data is passed to the function in Arrow batches. Spark cannot prune columns the function does not
read, so select only the required columns first.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from veiljoin.functions.batches import groups
from veiljoin.operators.buckets import DEFAULT_PREFIX_LEN, assign_buckets

Row = Mapping[str, Any]


def _resolve_schemas(schema: StructType | str) -> tuple[StructType, pa.Schema]:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Row], Row],
    schema: StructType | str,
    *,
    where: Callable[[Row], bool] | None = None,
) -> DataFrame:
    """Map each row that satisfies ``where`` to one row of ``schema``. Rows are dictionaries."""
    spark_schema, arrow_schema = _resolve_schemas(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filtered_rows = (
                row for row in batch.to_pylist() if where is None or where(row)
            )
            yield pa.RecordBatch.from_pylist(
                [func(row) for row in filtered_rows], arrow_schema
            )

    return df.mapInArrow(map_partition, spark_schema)


def filter_rows(df: DataFrame, predicate: Callable[[Row], bool]) -> DataFrame:
    """Keep the rows that satisfy a Python predicate."""
    return map_rows(df, lambda row: row, df.schema, where=predicate)


def map_batches(
    df: DataFrame,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Map each pandas batch to any number of rows of ``schema``."""
    return df.mapInPandas(lambda batches: map(func, batches), schema)


def map_buckets(
    records: DataFrame,
    func: Callable[[str, Iterator[pa.RecordBatch]], Iterable[Row]],
    schema: StructType | str,
    *,
    prefix_len: int = DEFAULT_PREFIX_LEN,
    partial: Callable[[str, pa.RecordBatch], pa.Table] | None = None,
    partial_schema: StructType | str | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Call ``func(bucket, batches)`` exactly once for each non-empty bucket.

    Batches are streamed in ``order_by`` order, so a bucket never has to fit in memory. A single
    task processes all of a bucket's records, so hot buckets cause skew. To avoid that, pass
    ``partial(bucket, records)`` to pre-aggregate each batch before the shuffle. It returns rows
    of ``partial_schema``, which ``func`` receives instead of the original records.
    """
    if (partial is None) != (partial_schema is None):
        raise ValueError("partial and partial_schema go together")
    spark_schema, arrow_schema = _resolve_schemas(schema)
    df = assign_buckets(records, prefix_len).drop("hash_item")
    if partial is not None:
        df = _map_parts(df, partial, *_resolve_schemas(partial_schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, bucket_batches in groups(batches, "bucket"):
            results = func(
                bucket, (batch.drop_columns("bucket") for batch in bucket_batches)
            )
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    sorted_df = df.repartition("bucket").sortWithinPartitions("bucket", *order_by)
    return sorted_df.mapInArrow(map_partition, spark_schema)


def _map_parts(
    df: DataFrame,
    partial: Callable[[str, pa.RecordBatch], pa.Table],
    spark_schema: StructType,
    arrow_schema: pa.Schema,
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, bucket_batches in groups(batches, "bucket"):
            for batch in bucket_batches:
                result = partial(bucket, batch.drop_columns("bucket")).select(
                    spark_schema.names
                )
                buckets = pa.repeat(bucket, len(result))
                yield from result.cast(arrow_schema).append_column(
                    "bucket", buckets
                ).to_batches()

    output_schema = StructType(list(spark_schema)).add("bucket", "string")
    return df.sortWithinPartitions("bucket").mapInArrow(map_partition, output_schema)
