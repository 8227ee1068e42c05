"""Tests for scratch storage, retry-safe writes and Spark session handling."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import column, session_settings
from veiljoin.session import run_in_parallel, tuned_session
from veiljoin.storage.scratch import scratch_scope, get_shared_folder
from veiljoin.storage.tables import (
    append_batch,
    materialize,
    publish_table,
    quarantine_rows,
)

MIN_PARTITION_SIZE = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def _files(df):
    return [Path(urlsplit(file).path) for file in df.inputFiles()]


def test_scratch_tables_use_shared_folder_and_scope_deletes_only_its_own_files(spark):
    unscoped_files = _files(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_files,) = run_in_parallel(
            spark, lambda: _files(materialize(spark.range(3)))
        )
        assert all(file.exists() for file in scoped_files)
    shared_path = urlsplit(get_shared_folder(spark)).path
    assert all(
        file.is_relative_to(shared_path) for file in unscoped_files + scoped_files
    )
    assert all(file.exists() for file in unscoped_files) and not any(
        file.exists() for file in scoped_files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"


def test_failed_publish_does_not_block_retry(spark, folder):
    with pytest.raises(SparkRuntimeException):
        publish_table(
            spark.range(3).selectExpr("STRING(raise_error('stop'))"), f"{folder}/table"
        )
    assert publish_table(spark.range(3), f"{folder}/table").count() == 3
    with pytest.raises(FileExistsError):
        publish_table(spark.range(3), f"{folder}/table")


def test_batch_and_quarantine_writes_are_idempotent(spark, folder):
    for batch_id in (0, 1, 1):
        append_batch(spark.range(2), f"{folder}/table", batch_id)
    assert spark.read.parquet(f"{folder}/table").count() == 4
    for row_count in (2, 2, 3):
        quarantine_rows(spark.range(row_count).unionAll(spark.range(1)), f"{folder}/q")
    assert sorted(column(spark.read.parquet(f"{folder}/q"), "id")) == [0, 0, 1, 2]


def test_tuned_session_restores_config_and_preserves_user_settings(spark):
    original_conf = spark.conf.getAll
    with tuned_session(spark):
        with tuned_session(spark):
            tuned_value = spark.conf.get(MIN_PARTITION_SIZE)
        assert spark.conf.get(MIN_PARTITION_SIZE) == tuned_value
    assert spark.conf.getAll == original_conf
    with session_settings(spark, {MIN_PARTITION_SIZE: "5m"}):
        with tuned_session(spark):
            assert spark.conf.get(MIN_PARTITION_SIZE) == "5m"
        assert spark.conf.get(MIN_PARTITION_SIZE) == "5m"
