"""Queries for indexes sharded by digest bucket and for sender data in plain line files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veiljoin.operators.lookup import read_decrypted_entries
from veiljoin.operators.ordering import number_rows
from veiljoin.plans import line_files, shards
from veiljoin.plans.line_files import SenderCatalog
from veiljoin.plans.shards import SHARD_SETTINGS
from veiljoin.queries.tables import load, quarantine, build_sender_index
from veiljoin.secret import Secret
from veiljoin.sources.text import read_lines
from veiljoin.storage.index import Index
from veiljoin.storage.scratch import scratch_path


def build_sharded_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one encrypted shard per digest bucket in a single pass and summarize each shard."""
    records = load(spark, data_dir, "sender_records")
    return shards.describe_shards(
        build_sender_index(records, SHARD_SETTINGS, with_ledger=True)
    )


def build_shards_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build shards incrementally, stopping after the first batch and resuming from storage."""
    records = load(spark, data_dir, "sender_records")
    path, ledger_path, quarantine_path = (
        scratch_path(spark, n) for n in ("shards", "ledger", "quarantine")
    )
    secret = Secret.generate()
    index = Index.new(spark, path, secret, SHARD_SETTINGS, ledger=ledger_path)
    shards.build_shards_in_batches(
        index, records, max_batches=1, quarantine=quarantine_path
    )

    resumed_index = Index.open(spark, path, secret, ledger=ledger_path)
    final_index = shards.build_shards_in_batches(
        resumed_index, records, quarantine=quarantine_path
    )
    return read_decrypted_entries(final_index.reopen()).select(
        "item", "bucket", "label"
    )


def verify_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per bucket, the source records that can and cannot be read back from the shards."""
    records = load(spark, data_dir, "sender_records")
    index = build_sender_index(records, SHARD_SETTINGS)
    return shards.verify_roundtrip(
        records, index.path, index.secret, scratch_path(spark, "failures")
    )


KEYED_LINES_SQL = r"""
WITH parsed AS (
    SELECT set_id, side, line_no, trim(split_part(line, ',', 1), blanks) AS item,
           trim(regexp_extract(line, '(?s),(.*)', 1), blanks) AS label
    FROM (SELECT *, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS blanks
          FROM keyed_lines)
), files AS (
    SELECT set_id, side,
           CASE WHEN arg_min(item, line_no) = '' THEN 'empty'
                WHEN arg_min(label, line_no) = '' THEN 'unlabeled' ELSE 'labeled' END AS mode,
           CASE WHEN mode = 'labeled' THEN max(strlen(label)) FILTER (item <> '')
                ELSE 0 END::INT AS label_width
    FROM parsed GROUP BY set_id, side
), records AS (
    SELECT * REPLACE (CASE WHEN mode = 'labeled' THEN label END AS label)
    FROM parsed JOIN files USING (set_id, side) WHERE item <> '' AND mode <> 'empty'
), entries AS (
    SELECT set_id, item, split_part(arg_max(label, line_no), chr(0), 1) AS label
    FROM records WHERE side = 'db' AND label_width <= 1024 GROUP BY set_id, item
), matched AS (
    SELECT set_id, line_no, item, entries.label
    FROM records JOIN entries USING (set_id, item) WHERE side = 'query' AND mode = 'unlabeled'
)
"""


def _prepare_senders(
    lines: DataFrame, secret: Secret
) -> tuple[SenderCatalog, DataFrame]:
    spark = lines.sparkSession
    catalog = SenderCatalog.open(spark, scratch_path(spark, "catalog"))
    sender_lines = lines.where("side = 'db'")
    return line_files.prepare_senders(
        catalog, sender_lines, secret, report_path=quarantine(spark)
    )


def _match_query_lines(
    spark: SparkSession, data_dir: str, output_path: str
) -> DataFrame:
    lines = load(spark, data_dir, "keyed_lines")
    secret = Secret.generate()
    catalog, _ = _prepare_senders(lines, secret)
    query_lines = lines.where("side = 'query'")
    exchange = line_files.exchange_with_senders(secret)
    return line_files.match_query_files(
        catalog, query_lines, output_path, exchange, report_path=quarantine(spark)
    )


def _cast_set_id_to_long(df: DataFrame) -> DataFrame:
    return df.withColumn("set_id", F.col("set_id").cast("long"))


def build_index_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each sender's line file, and report its inferred mode, label width and key count."""
    _, senders = _prepare_senders(
        load(spark, data_dir, "keyed_lines"), Secret.generate()
    )
    return _cast_set_id_to_long(senders)


BUILD_INDEX_FROM_LINES_SQL = f"""{KEYED_LINES_SQL}
SELECT set_id, mode, label_width, label_width <= 1024 AS accepted, count(item) AS key_count
FROM files LEFT JOIN entries USING (set_id) WHERE side = 'db' GROUP BY ALL
"""


def match_query_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the query lines found in their sender's index and write them to result files."""
    return _cast_set_id_to_long(
        _match_query_lines(spark, data_dir, scratch_path(spark, "results"))
    )


MATCH_QUERY_FILES_SQL = (
    KEYED_LINES_SQL + "SELECT set_id, line_no, item, label FROM matched"
)


def sink_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the result files of all sets and return their lines, numbered in set and file order."""
    results_path = scratch_path(spark, "results")
    _match_query_lines(spark, data_dir, results_path)
    lines = read_lines(spark, results_path, "set_id long", placed=True)
    numbered_df = number_rows(lines, ["set_id", "file", "split", "counter"], "position")
    return numbered_df.select("position", "set_id", "line")


SINK_MATCHES_SQL = f"""{KEYED_LINES_SQL}
SELECT row_number() OVER (ORDER BY set_id, line_no) - 1 AS position, set_id,
       concat_ws(',', item, label) AS line
FROM matched
"""
