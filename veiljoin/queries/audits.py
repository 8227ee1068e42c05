"""Audit reports on the sender's data, its wire log and the replies collected by a receiver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veiljoin.operators import audits, replies, wire_log
from veiljoin.queries.tables import LABEL_WIDTH, load, quarantine

COLLISION_WIDTHS = (16, 24, 32, 80, 96, 112, 128)


def collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the theoretical and observed risk of false matches at each token width."""
    records = load(spark, data_dir, "sender_records")
    probes = load(spark, data_dir, "probes")
    return audits.collision_report(records, probes, COLLISION_WIDTHS)


def label_rewrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with more than one distinct label across the records and the change log."""
    records = load(spark, data_dir, "sender_records")
    return audits.find_label_rewrites(
        records, load(spark, data_dir, "sender_changes"), LABEL_WIDTH
    )


LABEL_REWRITE_AUDIT_SQL = """
SELECT item, count(*) AS write_count,
       count(DISTINCT rpad(hex(encode(coalesce(label, ''))), 128, '0')) AS label_count
FROM (
    SELECT seq, item, label FROM sender_records
    UNION ALL SELECT DISTINCT change_id, item, label FROM sender_changes WHERE op = 'upsert'
)
WHERE item <> '' AND coalesce(strlen(label), 0) <= 64 GROUP BY item HAVING label_count > 1
"""


def validate_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check logged exchanges for missing, duplicate or malformed messages and count mismatches."""
    return wire_log.validate_exchanges(load(spark, data_dir, "exchange_messages"))


VALIDATE_EXCHANGE_SQL = """
WITH exchanges AS (
    SELECT exchange_id,
           count(DISTINCT message_id) FILTER (direction = 'request') AS request_count,
           count(DISTINCT message_id) FILTER (direction = 'response') AS response_count,
           min(octet_length(payload)) FILTER (direction = 'request') AS sent,
           min(octet_length(payload)) FILTER (direction = 'response') AS returned
    FROM exchange_messages WHERE op_type = 'oprf' AND direction IN ('request', 'response')
    GROUP BY exchange_id
)
SELECT exchange_id, request_count, response_count,
       CASE WHEN request_count = 0 THEN 'no_request'
            WHEN greatest(request_count, response_count) > 1 THEN 'repeated'
            WHEN sent IS NULL OR sent % 32 <> 0 THEN 'bad_request'
            WHEN response_count = 0 THEN 'no_response'
            WHEN returned IS NULL OR returned % 32 <> 0 THEN 'bad_response'
            WHEN sent <> returned THEN 'count_mismatch' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN sent // 32 END::INT AS point_count
FROM exchanges
"""


def transfer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes transferred in each direction between the sender and each receiver."""
    messages = load(spark, data_dir, "exchange_messages")
    return wire_log.transfer_report(messages, load(spark, data_dir, "receivers"))


TRANSFER_REPORT_SQL = """
SELECT receiver_id, receiver_name, count(*) AS message_count,
       coalesce(sum(size) FILTER (direction = 'request'), 0)::BIGINT AS bytes_to_sender,
       coalesce(sum(size) FILTER (direction = 'response'), 0)::BIGINT AS bytes_to_receiver,
       bytes_to_sender + bytes_to_receiver AS total_bytes
FROM (SELECT DISTINCT *, octet_length(payload) AS size FROM exchange_messages)
LEFT JOIN receivers USING (receiver_id)
WHERE direction IN ('request', 'response') GROUP BY receiver_id, receiver_name
"""


def merge_match_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge reply packages into one row per query position, flagging multiple hits as conflicts."""
    packages = load(spark, data_dir, "result_packages")
    return replies.merge_packages(packages, skipped_path=quarantine(spark))


MERGE_MATCH_PACKAGES_SQL = """
WITH answers AS (
    SELECT query_id, generate_subscripts(slots, 1) - 1 AS place, unnest(slots) AS slot
    FROM (SELECT DISTINCT * FROM result_packages) WHERE len(slots) = probe_count
)
SELECT query_id, place::INT AS position, count(*) FILTER (slot.found) AS hit_count,
       CASE hit_count WHEN 0 THEN 'miss' WHEN 1 THEN 'match' ELSE 'conflict' END AS status,
       CASE WHEN hit_count = 1 THEN max(slot.label) FILTER (slot.found) END AS label
FROM answers GROUP BY query_id, place
"""
