"""Tests for settings announcements and lookups that use only the shards a receiver fetches."""

import json
import shutil
from pathlib import Path

import pytest

from tests.support import column, snapshot_files, pairs, create_records_df
from veiljoin import IndexSettings, publish_index
from veiljoin.errors import ExchangeError
from veiljoin.operators.announcements import (
    Announcement,
    write_announcement,
    write_announcements,
    read_announcement,
    read_announcements,
)
from veiljoin.plans.lookups import exchange_tokens
from veiljoin.plans.partial_fetch import (
    answer_from_shards,
    request_shards,
    serve_shards,
)
from veiljoin.storage.tables import create_literal_df

SETTINGS = IndexSettings(label_width=8, token_bits=96, prefix_len=2)
MESSAGE = {
    "label_width": 8,
    "token_bits": 96,
    "routing": "token",
    "prefix_len": 2,
    "compressed": False,
    "key_count": 300,
}


@pytest.mark.parametrize(
    "change",
    [
        {"label_width": 1025},
        {"label_width": "8"},
        {"prefix_len": True},
        {"key_count": -1},
        {"": 1},
    ],
)
def test_rejects_malformed_and_invalid_announcements(change):
    for message in (
        json.dumps(MESSAGE | change),
        json.dumps(change),
        "[]",
        "{",
        b"\xff",
    ):
        with pytest.raises(ValueError):
            Announcement.parse(message)


def test_malformed_or_missing_announcement_does_not_affect_other_senders(spark, folder):
    schema = "set_id string, label_width int, key_count long"
    senders_df = create_literal_df(spark, [("a/b", 5, 1), ("_c", 0, 2)], schema)
    write_announcements(senders_df, SETTINGS, f"{folder}/messages")
    # Simulate a truncated announcement.
    Path(folder, "messages", "sender-d.json").write_text('{"label_width": ')
    requested_df = create_literal_df(
        spark, [("a/b",), ("_c",), ("d",), ("e",), ("e",)], "set_id string"
    )
    announcements = sorted(
        read_announcements(requested_df, f"{folder}/messages").collect()
    )
    assert [row[:6] for row in announcements] == [
        ("_c", True, False, 0, 96, 2),
        ("a/b", True, True, 5, 96, 2),
        ("d", False, None, None, None, None),
        ("e", False, None, None, None, None),
    ]
    assert [bool(row.refusal) for row in announcements] == [False, False, True, True]


def test_receiver_lookup_uses_only_fetched_shards(spark, folder, secret):
    records_df = create_records_df(spark, {f"item{n}": f"v{n}" for n in range(300)})
    index = publish_index(records_df, f"{folder}/index", secret, SETTINGS)
    write_announcement(index, f"{folder}/settings.json")
    assert json.loads(Path(folder, "settings.json").read_text()) == MESSAGE

    probe_rows = [
        (1, 1, "item1"),
        (1, 1, "item1"),
        (1, 2, "item1"),
        (1, 2, "stranger"),
        (2, 1, ""),
    ]
    probes_df = create_literal_df(
        spark, probe_rows, "receiver_id long, request_id long, item string"
    )
    announcement = read_announcement(spark, f"{folder}/settings.json")
    tokens_df = exchange_tokens(probes_df, secret, ["receiver_id"])
    requested_df = request_shards(tokens_df, announcement, f"{folder}/wanted")
    assert requested_df.columns == ["bucket"]

    partial_index = serve_shards(index, f"{folder}/wanted", f"{folder}/part")
    assert set(partial_index.shards) <= set(column(requested_df, "bucket"))
    assert b"item1" not in b"".join(snapshot_files(partial_index.path).values())
    shutil.rmtree(index.path)
    result_df = answer_from_shards(
        probes_df, tokens_df, announcement, partial_index.path
    ).where("request_id = 2")
    assert pairs(result_df) == {"item1": "v1", "stranger": None}
    assert set(column(result_df, "fetched_share")) == {partial_index.key_count / 300}

    create_literal_df(spark, [("../x",)], "bucket string").write.parquet(
        f"{folder}/odd"
    )
    with pytest.raises(ExchangeError):
        serve_shards(index, f"{folder}/odd", f"{folder}/none")
