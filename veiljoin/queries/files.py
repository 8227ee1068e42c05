"""Lossless write/read round trips for each file format, and synthetic test file generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veiljoin.queries.tables import load, quarantine
from veiljoin.sources import formats
from veiljoin.sources.generator import TrialSets, read_trial_sets, write_trial_sets
from veiljoin.sources.npy_vectors import read_npy_vectors, write_npy
from veiljoin.storage.scratch import scratch_path

PARQUET_FILES = 8


def _round_trip(
    df: DataFrame, file_format: str, file_count: int | None = None, **read_options: str
) -> DataFrame:
    path = scratch_path(df.sparkSession, file_format)
    formats.write(df, file_format, path, file_count)
    return formats.read(df.sparkSession, file_format, path, df.schema, **read_options)


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sender's records to a fixed number of Parquet files and read them back."""
    return _round_trip(
        load(spark, data_dir, "sender_records"), "parquet", PARQUET_FILES
    )


SINK_PARQUET_SQL = "SELECT seq, batch_no, item, label FROM sender_records"


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sender's records as CSV and read them back; nulls become empty strings."""
    records = load(spark, data_dir, "sender_records").select("item", "label", "seq")
    reloaded = _round_trip(records, "csv", multiLine="true")
    return reloaded.fillna("").select("seq", "item", "label")


SINK_CSV_SQL = """
SELECT seq, coalesce(item, '') AS item, coalesce(label, '') AS label FROM sender_records
"""


def sink_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change log as JSON Lines and read it back."""
    return _round_trip(load(spark, data_dir, "sender_changes"), "json")


SINK_JSON_SQL = (
    "SELECT change_id, batch_no, op, item, label, changed_at FROM sender_changes"
)


def sink_npy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the embeddings as NPY matrices with their IDs and read them back."""
    embeddings = load(spark, data_dir, "embeddings")
    path = scratch_path(spark, "npy")
    write_npy(embeddings, path, "vec_id", "embedding", rejected_path=quarantine(spark))
    return read_npy_vectors(spark, path).toDF("vec_id", "embedding")


SINK_NPY_SQL = """
SELECT vec_id, embedding FROM embeddings
WHERE len(embedding) > 0 AND list_count(embedding) = len(embedding)
"""


def generate_sets(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate synthetic test files and read them back.

    The sets match the input tables in size, and their intersection is half of the smaller set.
    """
    sizes = [
        load(spark, data_dir, table).count() for table in ("sender_records", "probes")
    ]
    path = scratch_path(spark, "trial")
    write_trial_sets(
        spark, TrialSets(*sizes, min(sizes) // 2, label_length=64, seed=seed), path
    )
    return read_trial_sets(spark, path)
