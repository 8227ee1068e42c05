"""An incrementally aggregated table that can be read without scanning every batch.

Each batch is a partition. Every 16th batch rolls up the previous 15, every 256th rolls up the
previous 15 rollups, and likewise every 4,096th. Reads therefore scan few partitions, and each
write aggregates a bounded amount of history.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from veiljoin.storage.tables import append_batch, has_batch, create_literal_df

SPANS = (1, 16, 256, 4096)


def _span(batch_count: int) -> int:
    """Return the number of batches rolled up in the partition for batch ``batch_count - 1``."""
    return max(span for span in SPANS if batch_count % span == 0)


@dataclass(frozen=True)
class AggregateTable:
    """Aggregates stored at ``path``. ``summed`` must reduce rows of ``schema`` to one per key."""

    spark: SparkSession
    path: str
    schema: str
    summed: Callable[[DataFrame], DataFrame]

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append the next batch. IDs must be consecutive from 0; replays are idempotent."""
        previous_df = self._between(batch_id + 1 - _span(batch_id + 1), batch_id)
        append_batch(self.summed(rows.unionByName(previous_df)), self.path, batch_id)

    def read(self) -> DataFrame:
        """Return the totals across all batches written so far."""
        limit = 1
        while not self._lacks(limit):
            limit *= 2
        return self.summed(
            self._between(0, bisect_left(range(limit), True, key=self._lacks))
        )

    def _lacks(self, batch_id: int) -> bool:
        return not has_batch(self.spark, self.path, batch_id)

    def _between(self, start: int, stop: int) -> DataFrame:
        partition_paths = []
        while stop > start:
            partition_paths.append(f"{self.path}/batch={stop - 1}")
            stop -= _span(stop)
        if not partition_paths:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*partition_paths)
