"""Working folders under the shared ``spark.checkpoint.dir``, where they outlive any executor."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from veiljoin.storage import paths

_lock = threading.Lock()
_run_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It is optional only in local mode, where all tasks share this machine's temp directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_run_folder(spark: SparkSession) -> str:
    """Get or create this run's subfolder of the shared folder, deleted on application exit."""
    with _lock:
        shared_folder = get_shared_folder(spark)
        if shared_folder not in _run_folders:
            folder = f"{shared_folder}/veiljoin-{paths.unique_name()}"
            fs, hadoop_path = paths.resolve_hadoop_path(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _run_folders[shared_folder] = folder
        return _run_folders[shared_folder]


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused scratch path for a table or a directory of tables."""
    return f"{_scope.get() or _get_run_folder(spark)}/{name}-{paths.unique_name()}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created within this context on exit.

    Long-running jobs wrap each unit of work in a scope to keep scratch storage bounded.
    """
    folder = scratch_path(spark, "scope")
    reset_token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(reset_token)
        paths.remove_temp_folder(spark, folder)
