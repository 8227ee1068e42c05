"""Sender-side ingestion: validate incoming requests and route them to queues by type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from veiljoin.operators.wire_log import REQUEST_TYPES, route_requests
from veiljoin.storage.tables import read_table
from veiljoin.streaming.runner import (
    MESSAGES_SCHEMA,
    deduplicate_stream,
    init_output_folder,
    start,
)


def dispatch_requests(
    messages: DataFrame,
    queues_path: str,
    checkpoint: str,
    *,
    remember: str | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Deduplicate requests and write them to the ``outcome=queued/route=<type>`` partitions.

    Invalid requests go to ``outcome=quarantined/route=<reason>`` without failing the stream.
    Only message ids are kept as state.
    """
    init_output_folder(messages.sparkSession, queues_path, checkpoint)
    outcome = F.when(F.col("route").isin(*REQUEST_TYPES), "queued").otherwise(
        "quarantined"
    )
    routed = route_requests(messages).withColumn("outcome", outcome)
    deduplicated = deduplicate_stream(routed, "message_id", remember)
    writer = deduplicated.writeStream.format("parquet").partitionBy("outcome", "route")
    return start(
        writer.option("path", queues_path), messages.sparkSession, checkpoint, once
    )


def read_queues(spark: SparkSession, queues_path: str) -> DataFrame:
    """Read all committed requests. Filtering on ``route`` prunes the other queues' partitions."""
    schema = f"{MESSAGES_SCHEMA}, point_count int, outcome string, route string"
    return read_table(spark, queues_path, schema)
