"""Parquet helpers for restartable jobs. Writes never overwrite existing data."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from veiljoin.session import tuned_session
from veiljoin.storage import paths
from veiljoin.storage.scratch import scratch_path


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet with an explicit schema, so partition values such as ``1d`` remain strings."""
    with tuned_session(spark):
        return spark.read.schema(schema).parquet(path)


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str], **options: str
) -> None:
    with tuned_session(rows.sparkSession):
        rows.write.options(**options).partitionBy(*partition_by).parquet(path)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write a new table and return a DataFrame that reads from it."""
    save_table(rows, path, partition_by, **options)
    return read_table(rows.sparkSession, path, rows.schema)


def materialize(rows: DataFrame, name: str = "table") -> DataFrame:
    """Materialize a DataFrame in shared scratch storage, truncating its lineage."""
    return write_table(rows, scratch_path(rows.sparkSession, name))


def materialize_counted(rows: DataFrame, name: str = "table") -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count without running a second job."""
    metrics = Observation()
    return (
        materialize(rows.observe(metrics, F.count("*").alias("rows")), name),
        metrics.get["rows"],
    )


def publish_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table atomically, so a failed run can be retried."""
    spark = rows.sparkSession
    if paths.exists(spark, path):
        raise FileExistsError(path)
    staging_path = paths.temp_sibling_path(path)
    save_table(rows, staging_path, partition_by)
    paths.move(spark, staging_path, path)
    return read_table(spark, path, rows.schema)


def has_batch(spark: SparkSession, path: str, batch_id: int) -> bool:
    return paths.exists(spark, f"{path}/batch={batch_id}")


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append a ``batch`` partition unless it already exists, making replays idempotent."""
    if not has_batch(rows.sparkSession, path, batch_id):
        publish_table(rows, f"{path}/batch={batch_id}")


def quarantine_rows(rows: DataFrame, path: str | None) -> None:
    """Append rejected rows to a quarantine table, skipping those written by an earlier run."""
    if path is None:
        return
    spark = rows.sparkSession
    if paths.exists(spark, path):
        rows = rows.exceptAll(read_table(spark, path, rows.schema))
    rows.write.mode("append").parquet(path)


def optional_subfolder(path: str | None, name: str) -> str | None:
    """Return the named subfolder of ``path``, or None if ``path`` is None."""
    return None if path is None else f"{path}/{name}"
