"""Individual steps of a private lookup: tokenization, blinding and label encryption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veiljoin.functions import oprf
from veiljoin.functions.digests import lower_hex
from veiljoin.functions.labels import pad_label
from veiljoin.operators.exchange import REQUEST_ENVELOPE, Receiver, answer_within_limits
from veiljoin.operators.records import reject_reason, filter_and_quarantine
from veiljoin.operators.tokens import encrypt_records, token_table, tokenize
from veiljoin.plans.lookups import exchange_tokens
from veiljoin.queries.tables import LABEL_WIDTH, load, union_all
from veiljoin.secret import SECRET_BYTES, Secret
from veiljoin.session import run_in_parallel
from veiljoin.storage.scratch import scratch_path
from veiljoin.storage.tables import materialize

# Fixed example secrets that make jobs which output tokens or points reproducible. They are public
# and provide no security; pass real secrets for real data.
EXAMPLE_SECRETS = (Secret(b"1" * SECRET_BYTES), Secret(b"2" * SECRET_BYTES))


def tokenize_keys(
    spark: SparkSession, data_dir: str, secrets: tuple[Secret, Secret] = EXAMPLE_SECRETS
) -> DataFrame:
    """Tokenize each record under two secrets, as in a secret rotation."""
    tokenized = tokenize(load(spark, data_dir, "sender_records"), secrets[0])
    other_token = oprf.extract_token(oprf.keyed_output("fingerprint", secrets[1]))
    tokens = tokenized.select(
        "seq",
        lower_hex("token").alias("token"),
        lower_hex(other_token).alias("other_token"),
    )
    return materialize(tokens, "tokens")


def blind_probes(
    spark: SparkSession, data_dir: str, secrets: tuple[Secret, Secret] = EXAMPLE_SECRETS
) -> DataFrame:
    """Return each probe item's handle and blinded point in two sessions, which share neither."""
    probes = load(spark, data_dir, "probes")

    def run_session(session_no: int) -> DataFrame:
        receiver = Receiver(
            spark, scratch_path(spark, "receiver"), secrets[session_no - 1]
        )
        blinded = receiver.blind(probes)
        receiver.write_request(scratch_path(spark, "request"))
        hex_columns = [lower_hex(name).alias(name) for name in ("handle", "point")]
        return blinded.select(F.lit(session_no).alias("session"), "item", *hex_columns)

    return union_all(
        *run_in_parallel(spark, lambda: run_session(1), lambda: run_session(2))
    )


def evaluate_blinded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each blinded request is answered or refused under per-receiver item limits."""
    probes = load(spark, data_dir, "probes")
    request_keys = list(REQUEST_ENVELOPE)
    request_path = scratch_path(spark, "request")
    response_path = scratch_path(spark, "response")
    receivers = Receiver(
        spark, scratch_path(spark, "receivers"), Secret.generate(), request_keys
    )
    receivers.blind(probes)
    receivers.write_request(request_path)

    limits = load(spark, data_dir, "receivers")
    report = answer_within_limits(
        spark, request_path, response_path, Secret.generate(), limits
    )
    requests = (
        probes.select(*request_keys).distinct().join(report, request_keys, "left")
    )
    return requests.fillna(
        {"point_count": 0, "status": "answered", "response_count": 0}
    )


EVALUATE_BLINDED_SQL = """
SELECT receiver_id, request_id, count(DISTINCT nullif(item, '')) AS point_count,
       CASE WHEN point_count > max(max_items) THEN 'refused' ELSE 'answered' END AS status,
       CASE WHEN status = 'answered' THEN point_count ELSE 0 END AS response_count
FROM probes LEFT JOIN receivers USING (receiver_id) GROUP BY receiver_id, request_id
"""


def unblind_responses(
    spark: SparkSession, data_dir: str, secret: Secret = EXAMPLE_SECRETS[0]
) -> DataFrame:
    """Return each probe item's unblinded token alongside the one the sender computes directly."""
    probes = load(spark, data_dir, "probes")
    exchanged, direct = run_in_parallel(
        spark,
        lambda: exchange_tokens(probes, secret),
        lambda: token_table(probes, secret),
    )
    direct = direct.selectExpr(
        "item", "token AS direct_token", "label_key AS direct_key"
    )
    return exchanged.join(direct, "item").select(
        "item",
        lower_hex("token").alias("token"),
        lower_hex("direct_token").alias("direct_token"),
        F.expr("label_key = direct_key AS label_keys_agree"),
    )


def encrypt_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encrypt labels and return per-item stats showing that lengths and duplicates do not leak."""
    records = filter_and_quarantine(
        load(spark, data_dir, "sender_records"), reject_reason(LABEL_WIDTH)
    )
    encrypted = encrypt_records(records, Secret.generate(), LABEL_WIDTH).select(
        "seq", "label_ct"
    )
    joined = records.join(materialize(encrypted, "ciphertexts"), "seq")
    ciphertext_size = F.octet_length("label_ct")
    padded_hex = F.hex(pad_label("label", LABEL_WIDTH))
    return joined.groupBy("item").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("label_ct").alias("ciphertext_count"),
        F.count_if(F.hex("label_ct").contains(padded_hex)).alias("clear_count"),
        F.min(ciphertext_size).alias("min_bytes"),
        F.max(ciphertext_size).alias("max_bytes"),
    )


ENCRYPT_LABELS_SQL = """
SELECT item, count(*) AS row_count, count(*) AS ciphertext_count, 0::BIGINT AS clear_count,
       12 + 64 + 16 AS min_bytes, 12 + 64 + 16 AS max_bytes
FROM sender_records WHERE item <> '' AND coalesce(strlen(label), 0) <= 64 GROUP BY item
"""
