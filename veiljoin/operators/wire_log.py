"""Audit a sender's message log.

A message has a ``message_id``, an ``exchange_id``, a ``receiver_id``, a ``direction`` (``request``
or ``response``), an ``op_type``, a ``protocol_version`` and an opaque ``payload``. The log may
contain duplicates. Payloads are replaced by their length before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Version, request types and serialized curve point size of the logged protocol.
PROTOCOL_VERSION = 1
REQUEST_TYPES = ("parms", "oprf", "query")
LOGGED_POINT_BYTES = 32


def _get_distinct_message_sizes(messages: DataFrame, key: str) -> DataFrame:
    valid_df = messages.where("direction IN ('request', 'response')")
    message_sizes = valid_df.selectExpr(
        "message_id",
        key,
        "direction = 'request' AS is_request",
        "octet_length(payload) AS size",
    )
    return message_sizes.distinct()


def validate_exchanges(
    messages: DataFrame, point_bytes: int = LOGGED_POINT_BYTES
) -> DataFrame:
    """Return message counts, status (first error or ``ok``) and point count per OPRF exchange."""
    oprf_messages = _get_distinct_message_sizes(
        messages.where("op_type = 'oprf'"), "exchange_id"
    )
    exchanges = oprf_messages.groupBy("exchange_id").agg(
        F.expr("count_if(is_request) AS request_count"),
        F.expr("count_if(NOT is_request) AS response_count"),
        F.expr("max(if(is_request, size, NULL)) AS request_size"),
        F.expr("max(if(is_request, NULL, size)) AS response_size"),
    )
    status = F.expr(f"""CASE WHEN request_count = 0 THEN 'no_request'
                 WHEN request_count > 1 OR response_count > 1 THEN 'repeated'
                 WHEN request_size % {point_bytes} IS DISTINCT FROM 0 THEN 'bad_request'
                 WHEN response_count = 0 THEN 'no_response'
                 WHEN response_size % {point_bytes} IS DISTINCT FROM 0 THEN 'bad_response'
                 WHEN request_size != response_size THEN 'count_mismatch'
                 ELSE 'ok' END""")
    point_count = F.expr(
        f"if(status = 'ok', CAST(request_size DIV {point_bytes} AS INT), NULL)"
    )
    audited_df = exchanges.withColumn("status", status).withColumn(
        "point_count", point_count
    )
    return audited_df.drop("request_size", "response_size")


def transfer_report(messages: DataFrame, receivers: DataFrame) -> DataFrame:
    """Report each receiver's message count and payload bytes in each direction."""
    totals = (
        _get_distinct_message_sizes(messages, "receiver_id")
        .fillna({"size": 0})
        .groupBy("receiver_id")
        .agg(
            F.expr("count(*) AS message_count"),
            F.expr("sum(if(is_request, size, 0)) AS bytes_to_sender"),
            F.expr("sum(if(is_request, 0, size)) AS bytes_to_receiver"),
            F.expr("sum(size) AS total_bytes"),
        )
    )
    report = totals.join(
        receivers.select("receiver_id", "receiver_name"), "receiver_id", "left"
    )
    return report.select("receiver_id", "receiver_name", *totals.columns[1:])


def route_requests(
    messages: DataFrame, point_bytes: int = LOGGED_POINT_BYTES
) -> DataFrame:
    """Return requests with a ``route`` (type or reject reason) and, for OPRF, a ``point_count``."""
    route = F.expr(
        f"""CASE WHEN protocol_version IS DISTINCT FROM {PROTOCOL_VERSION} THEN 'bad_version'
                 WHEN op_type IS NULL OR op_type NOT IN {REQUEST_TYPES} THEN 'bad_type'
                 WHEN op_type = 'oprf' AND octet_length(payload) % {point_bytes} IS DISTINCT FROM 0
                     THEN 'bad_payload'
                 ELSE op_type END"""
    )
    point_count = F.expr(
        f"if(route = 'oprf', CAST(octet_length(payload) DIV {point_bytes} AS INT), NULL)"
    )
    requests = messages.where("direction = 'request'")
    return requests.withColumn("route", route).withColumn("point_count", point_count)
