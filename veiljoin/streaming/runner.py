"""Shared streaming utilities: a file source, deduplication and a ``foreachBatch`` wrapper."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from veiljoin.session import tuned_session
from veiljoin.storage import paths
from veiljoin.storage.scratch import scratch_path, scratch_scope
from veiljoin.storage.tables import read_table

RECORDS_SCHEMA = "seq long, batch_no int, item string, label string"
CHANGES_SCHEMA = "change_id long, batch_no int, op string, item string, label string, changed_at timestamp"
PROBES_SCHEMA = (
    "probe_id long, receiver_id long, request_id long, item string, sent_at timestamp"
)
MESSAGES_SCHEMA = (
    "message_id long, exchange_id long, receiver_id long, direction string, op_type string, "
    "protocol_version int, payload binary, logged_at timestamp"
)
PACKAGES_SCHEMA = (
    "package_id long, query_id long, receiver_id long, probe_count int, package_count int, "
    "slots array<struct<found: boolean, label: string>>, received_at timestamp"
)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    *,
    archive: str | None = None,
    **options: str,
) -> DataFrame:
    """Recursively read the Parquet files under a folder as a stream.

    Every micro-batch lists the folder. If this stream is its only reader, set ``archive`` to a
    path outside it, and Spark will move files there once they can no longer be replayed.
    """
    paths.make_folder(spark, folder)
    if archive is not None:
        options |= {"cleanSource": "archive", "sourceArchiveDir": archive}
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **options
    )
    return reader.parquet(folder)


def deduplicate_stream(
    stream: DataFrame, id_column: str, remember: str | None = None
) -> DataFrame:
    """Deduplicate a stream by ``id_column``, assuming rows with the same id are identical.

    By default, ids stay in state indefinitely, so arbitrarily late duplicates are dropped. Set
    ``remember`` to a retention period such as ``"7 days"`` to bound the state. The watermark uses
    processing time, so no row is dropped as late data.
    """

    def is_first_in_arrow_batch(ids: pa.Array) -> pa.Array:
        mask = np.zeros(len(ids), bool)
        mask[np.unique(ids, return_index=True)[1]] = True
        return pa.array(mask)

    # Streaming dropDuplicates has no map-side aggregation, so prefilter to avoid skew on hot ids.
    prefiltered = stream.where(
        F.arrow_udf(is_first_in_arrow_batch, "boolean").asNondeterministic()(id_column)
    )
    if remember is None:
        return prefiltered.dropDuplicates([id_column])
    watermarked = prefiltered.withColumn("_seen", F.current_timestamp()).withWatermark(
        "_seen", remember
    )
    return watermarked.dropDuplicatesWithinWatermark([id_column]).drop("_seen")


def init_output_folder(spark: SparkSession, folder: str, checkpoint: str) -> None:
    """Create the output folder for micro-batch writes.

    Raises ``FileExistsError`` if the folder is non-empty and the checkpoint is new: batch ids
    would restart at 0, so new batches would be skipped as replays.
    """
    if paths.list_names(spark, folder) and not paths.exists(
        spark, f"{checkpoint}/offsets"
    ):
        raise FileExistsError(
            f"{folder} was not written with the checkpoint {checkpoint}"
        )
    paths.make_folder(spark, folder)


def start(
    writer: DataStreamWriter, spark: SparkSession, checkpoint: str, once: bool
) -> StreamingQuery:
    """Start a checkpointed query, which retains the library's Spark config for its lifetime."""
    writer = writer.option("checkpointLocation", checkpoint)
    with tuned_session(spark):
        return (writer.trigger(availableNow=True) if once else writer).start()


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    once: bool,
    *,
    store: bool = True,
) -> StreamingQuery:
    """Call ``handler(batch, batch_id)``, which must be idempotent, on every micro-batch.

    The batch is materialized first, so the handler can read it repeatedly while upstream
    operators run exactly once. Set ``store=False`` if the handler reads it only once or twice.
    Scratch tables are removed when the handler returns.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            if store:
                path = scratch_path(spark, "batch")
                batch.write.parquet(path)
                batch = read_table(spark, path, batch.schema)
            handler(batch, batch_id)

    return start(
        stream.writeStream.foreachBatch(process_batch), spark, checkpoint, once
    )
