"""Spark session creation, performance tuning and concurrent job execution."""

from __future__ import annotations

import contextvars
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_PARALLEL_JOBS = 4
# Roughly 10,000 to 30,000 items, or a few seconds of elliptic curve operations.
SHORT_TASK_BYTES = 1 << 20
SHORT_SCANS_PER_CORE = 16

_tuning_lock = threading.Lock()
# Reference count of active contexts using each library-applied setting, by session and config key.
_tuning_depth: Counter[tuple[int, str]] = Counter()


def build_session(
    app_name: str = "veiljoin",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. The library also works with any caller-provided session."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SESSION_DEFAULTS | dict(conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _get_tuning_settings(spark: SparkSession) -> dict[str, str]:
    return {
        # Spark sizes tasks by bytes, but a curve multiplication or a new bucket file costs far
        # more than the data size suggests, so even a small shuffle should keep every core busy.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        # Use one file listing task per core rather than one per bucket folder.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        # Free a query's shuffle files once its table is written, not at a later garbage collection.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        # Limit off-heap memory: the JVM and the Python worker each buffer one or two batches.
        "spark.sql.execution.arrow.maxBytesPerBatch": "15m",
        # Streaming state retains every ID seen so far, so keep it off the heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }


@contextmanager
def _apply_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    session_id, acquired_keys = id(spark), []
    try:
        with _tuning_lock:
            for key, value in settings.items():
                if not _tuning_depth[session_id, key]:
                    if spark.conf.get(key, None) is not None:
                        continue
                    spark.conf.set(key, value)
                _tuning_depth[session_id, key] += 1
                acquired_keys.append(key)
        yield
    finally:
        with _tuning_lock:
            for key in acquired_keys:
                _tuning_depth[session_id, key] -= 1
                if not _tuning_depth[session_id, key]:
                    del _tuning_depth[session_id, key]
                    spark.conf.unset(key)


def tuned_session(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the library's performance settings without overriding user-set values."""
    return _apply_conf_defaults(spark, _get_tuning_settings(spark))


def tune_for_short_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Use small shuffle partitions for elliptic curve operations; scoped like `tuned_session`.

    Spark would otherwise coalesce the shuffle into one long task per core plus a straggler that
    leaves the other cores idle. Many short tasks balance the load.
    """
    partition_bytes = str(SHORT_TASK_BYTES)
    return _apply_conf_defaults(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes}
    )


def tune_for_short_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Use small file scan partitions for elliptic curve operations; see `tune_for_short_tasks`."""
    min_partitions = str(SHORT_SCANS_PER_CORE * spark.sparkContext.defaultParallelism)
    return _apply_conf_defaults(
        spark, {"spark.sql.files.minPartitionNum": min_partitions}
    )


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for job in jobs
        ]
        return [future.result() for future in futures]


def register_source(spark: SparkSession, source: type[DataSource]) -> None:
    """Register a Python data source and make ``spark`` the active session.

    Spark resolves the source only through the calling thread's active session.
    """
    spark.dataSource.register(source)
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
