"""Tests for sender and receiver data stored as directories of line-delimited text files."""

from pathlib import Path

import pytest

from tests.support import column, pairs
from veiljoin import Secret
from veiljoin.errors import SecretMismatchError
from veiljoin.plans.line_files import (
    SenderCatalog,
    exchange_with_senders,
    match_query_files,
    prepare_senders,
)

SENDER_FILES = {
    "a b+c.csv": "k1, one \r\n\nk2,two,too\nk1,newest",
    "plain.txt": "k1\nk3,stray\n",
    "wide.csv": "k1," + "w" * 1025,
}


def _write_files(folder, files):
    Path(folder).mkdir(exist_ok=True)
    for name, text in files.items():
        Path(folder, name).write_bytes(text.encode())
    return folder


@pytest.fixture
def prepared(spark, folder, secret):
    sender_dir = _write_files(f"{folder}/db", SENDER_FILES)
    catalog = SenderCatalog.open(spark, f"{folder}/cat")
    return prepare_senders(catalog, sender_dir, secret, report_path=f"{folder}/report")


def test_each_file_gets_its_own_settings_and_tokens(spark, folder, prepared):
    catalog, senders_df = prepared
    assert set(senders_df.collect()) == {
        ("a b+c", "labeled", 7, True, 2),
        ("plain", "unlabeled", 0, True, 2),
        ("wide", "labeled", 1025, False, 0),
    }
    assert len(set(column(catalog.entries(), "token"))) == 4
    assert column(spark.read.parquet(f"{folder}/report/refused_files"), "set_id") == [
        "wide"
    ]
    skipped_df = spark.read.parquet(f"{folder}/report/skipped_lines")
    assert pairs(skipped_df, "set_id", "line_no") == {"a b+c": 2}


def test_prepare_senders_reuses_saved_index_and_reads_only_unindexed_files(
    spark, folder, secret, prepared
):
    sender_dir = _write_files(
        f"{folder}/db", {"plain.txt": "edited since", "wide.csv": "k1,mended"}
    )
    catalog, senders_df = prepare_senders(
        SenderCatalog.open(spark, f"{folder}/cat"), sender_dir, secret
    )
    assert pairs(senders_df, "set_id", "key_count") == {
        "a b+c": 2,
        "plain": 2,
        "wide": 1,
    }
    assert prepare_senders(catalog, sender_dir, secret)[0] == catalog
    with pytest.raises(SecretMismatchError):
        prepare_senders(catalog, sender_dir, Secret.generate())
    with pytest.raises(ValueError, match="extension"):
        prepare_senders(catalog, _write_files(sender_dir, {"plain.csv": "k9"}), secret)


def test_matches_are_written_in_query_order_and_invalid_queries_are_reported(
    spark, folder, secret, prepared
):
    queries = {"a b+c.txt": "k2\nk3\nk1\nk2", "plain.txt": "k1,label", "wide.txt": "k1"}
    query_dir = _write_files(f"{folder}/queries", queries)
    exchange = exchange_with_senders(secret)
    match_query_files(
        prepared[0],
        query_dir,
        f"{folder}/out",
        exchange,
        report_path=f"{folder}/refused",
    )
    part_files = sorted(Path(folder).glob("out/*/part-*"))
    assert {file.parent.name for file in part_files} == {"set_id=a b+c"}
    assert (
        "".join(file.read_text() for file in part_files)
        == "k2,two,too\nk1,newest\nk2,two,too\n"
    )
    reject_reasons = pairs(
        spark.read.parquet(f"{folder}/refused"), "set_id", "reject_reason"
    )
    assert reject_reasons == {"plain": "has_labels", "wide": "no_sender"}
    wrong_secret_exchange = exchange_with_senders(Secret.generate())
    with pytest.raises(SecretMismatchError):
        match_query_files(
            prepared[0], query_dir, f"{folder}/none", wrong_secret_exchange
        )
