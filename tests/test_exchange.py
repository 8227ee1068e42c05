"""Tests for the blinded exchange between parties that communicate only via stored messages."""

import random
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.model import digest
from tests.support import (
    column,
    snapshot_files,
    create_items_df,
    pairs,
    session_settings,
)
from veiljoin import Receiver, Secret, answer_request
from veiljoin.errors import ExchangeError, SecretMismatchError
from veiljoin.operators.exchange import (
    answer_within_limits,
    audit_response,
    evaluate_request,
)
from veiljoin.operators.tokens import token_table
from veiljoin.storage.tables import create_literal_df

ITEMS = [f"private-item-{number}" for number in range(12)]
MESSAGE_SCHEMA = "handle binary, point binary"


@pytest.fixture
def receiver(spark, folder):
    session = Receiver(spark, f"{folder}/receiver", Secret.generate())
    session.blind(create_items_df(spark, [*ITEMS, ITEMS[0], "", None]))
    session.write_request(f"{folder}/request")
    return session


def test_receiver_restarted_between_steps_gets_sender_tokens(
    spark, folder, secret, receiver
):
    answer_request(spark, f"{folder}/request", f"{folder}/response", secret)
    Receiver(spark, receiver.folder, receiver.secret).read_response(
        f"{folder}/response"
    )
    tokens_df = Receiver(spark, receiver.folder, receiver.secret).tokens()
    assert sorted(tokens_df.collect()) == sorted(
        token_table(create_items_df(spark, ITEMS), secret).collect()
    )
    with pytest.raises(SecretMismatchError):
        Receiver(spark, receiver.folder, Secret.generate()).read_response(
            f"{folder}/response"
        )


def test_request_does_not_leak_items_hashes_or_order(spark, folder, receiver):
    stored_bytes = b"".join(snapshot_files(f"{folder}/request").values())
    for item in ITEMS:
        sensitive_values = (
            item.encode(),
            bytes.fromhex(digest(item)),
            sha256(item.encode()).digest(),
        )
        assert not any(value[:12] in stored_bytes for value in sensitive_values)
    for file in Path(f"{folder}/request").glob("*.parquet"):
        message = pq.read_table(file).to_pydict()
        assert list(message) == ["handle", "point"]
        assert message["handle"] == sorted(message["handle"])


def test_requests_are_identical_on_retry_and_disjoint_across_sessions(
    spark, folder, receiver
):
    def collect_request_rows(name, session_secret):
        session = Receiver(spark, f"{folder}/{name}", session_secret)
        session.blind(create_items_df(spark, ITEMS[::-1]))
        return set(session.write_request(f"{folder}/{name}/request").collect())

    first_rows = set(spark.read.parquet(f"{folder}/request").collect())
    assert (
        len(first_rows) == len(ITEMS)
        and collect_request_rows("retry", receiver.secret) == first_rows
    )
    other_rows = collect_request_rows("other", Secret.generate())
    assert not {value for row in first_rows for value in row} & {
        value for row in other_rows for value in row
    }


@pytest.mark.parametrize(
    ("status", "spoil"),
    [
        ("missing", lambda rows: rows[1:]),
        ("repeated", lambda rows: [*rows, rows[0]]),
        ("extra", lambda rows: [*rows, (b"never asked", rows[0].point)]),
        ("extra", lambda rows: [*rows, (None, rows[0].point)]),
        ("malformed", lambda rows: [(rows[0].handle, rows[0].point[:-1]), *rows[1:]]),
        ("malformed", lambda rows: [(rows[0].handle, None), *rows[1:]]),
        ("malformed", lambda rows: [(rows[0].handle, bytes(33)), *rows[1:]]),
    ],
)
def test_invalid_response_is_rejected_without_writing_tokens(
    spark, folder, secret, receiver, status, spoil
):
    rows = evaluate_request(spark.read.parquet(f"{folder}/request"), secret).collect()
    with pytest.raises(ExchangeError, match=status):
        receiver.read_response(create_literal_df(spark, spoil(rows), MESSAGE_SCHEMA))
    assert receiver.read_response(
        create_literal_df(spark, rows[::-1], MESSAGE_SCHEMA)
    ).count() == len(ITEMS)


def test_audit_response_reports_status_per_handle(spark):
    point = bytes(33)
    request_df = create_literal_df(
        spark, [(handle, point) for handle in (b"a", b"b", b"c", b"d")], MESSAGE_SCHEMA
    )
    response_rows = [
        (b"a", point),
        (b"c", point),
        (b"c", point),
        (b"d", b"short"),
        (b"e", point),
    ]
    audit_df = audit_response(
        request_df, create_literal_df(spark, response_rows, MESSAGE_SCHEMA)
    )
    assert pairs(audit_df, "handle", "status") == {
        b"a": "ok",
        b"b": "missing",
        b"c": "repeated",
        b"d": "malformed",
        b"e": "extra",
    }


def test_request_exceeding_max_items_gets_no_response(spark, folder, secret, receiver):
    with pytest.raises(ExchangeError):
        answer_request(
            spark, f"{folder}/request", f"{folder}/response", secret, max_items=11
        )
    assert not Path(f"{folder}/response").exists()
    answer_request(
        spark, f"{folder}/request", f"{folder}/response", secret, max_items=12
    )


def test_invalid_point_or_rejected_request_does_not_block_other_requests(
    spark, folder, secret, receiver
):
    point = receiver.pending().first().point
    rows = [
        (1, 1, b"a", point),
        (1, 1, b"b", b"junk"),
        (2, 1, b"c", point),
        (2, 1, b"d", point),
    ]
    rows += [(2, 2, b"e", point)]
    requests_df = create_literal_df(
        spark, rows, f"receiver_id long, request_id long, {MESSAGE_SCHEMA}"
    )
    requests_df.write.parquet(f"{folder}/many")
    limits_df = create_literal_df(spark, [(2, 1)], "receiver_id long, max_items int")
    report_df = answer_within_limits(
        spark, f"{folder}/many", f"{folder}/answers", secret, limits_df
    )
    assert sorted(report_df.collect()) == [
        (1, 1, 2, "answered", 1),
        (2, 1, 2, "refused", 0),
        (2, 2, 1, "answered", 1),
    ]


def test_batched_receivers_are_unlinkable_and_read_only_their_own_partition(
    spark, folder, secret
):
    probes_df = create_literal_df(
        spark, [(1, "same"), (2, "same")], "receiver_id long, item string"
    )
    batch_receiver = Receiver(
        spark, f"{folder}/both", Secret.generate(), ["receiver_id"]
    )
    batch_receiver.blind(probes_df)
    assert (
        len(set(column(batch_receiver.write_request(f"{folder}/request"), "point")))
        == 2
    )
    answer_request(
        spark, f"{folder}/request", f"{folder}/out", secret, folder_per="receiver_id"
    )

    single_receiver = Receiver(
        spark, f"{folder}/alone", batch_receiver.secret.derive(2)
    )
    single_receiver.blind(create_items_df(spark, ["same"]))
    with pytest.raises(ExchangeError):
        single_receiver.read_response(f"{folder}/out/receiver_id=1")
    tokens_df = single_receiver.read_response(f"{folder}/out/receiver_id=2")
    assert tokens_df.collect() == token_table(probes_df, secret).collect()


def test_curve_operations_use_small_partitions_regardless_of_core_count(
    spark, folder, secret
):
    # Each item is 64 KiB (16 per MiB), and each task writes one file.
    items_df = create_items_df(
        spark, [random.Random(n).randbytes(32_768).hex() for n in range(600)]
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        original_conf = spark.conf.getAll
        session = Receiver(spark, f"{folder}/receiver", Secret.generate())
        blinded_df = session.blind(items_df)
        session.write_request(f"{folder}/request")
        response = answer_request(
            spark, f"{folder}/request", f"{folder}/response", secret
        )
        exchanged_df = session.read_response(response)
        direct_df = token_table(items_df, secret)
        assert spark.conf.getAll == original_conf
    for df in (blinded_df, exchanged_df, direct_df):
        assert max(column(df.groupBy("_metadata.file_name").count(), "count")) <= 32
    assert set(column(exchanged_df, "token")) == set(column(direct_df, "token"))
    assert exchanged_df.count() == 600
