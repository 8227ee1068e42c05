"""Read from a storage URI with connection options scoped to a single read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veiljoin.sources import formats
from veiljoin.storage.stores import Options, connection_settings


def read_remote(
    spark: SparkSession, uri: str, options: Options = None, file_format: str = "parquet"
) -> DataFrame:
    """Read a table from HDFS or an object store whose connector is on Spark's classpath.

    Options apply only to this scan and do not appear in the session config or query plans.
    """
    return formats.read(
        spark, file_format, uri, **connection_settings(uri, options or {})
    )
