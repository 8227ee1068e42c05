"""Tests for the index lifecycle: build, update, compaction, reload and crash recovery."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException

from tests.model import digest
from tests.support import (
    create_changes_df,
    column,
    snapshot_files,
    create_items_df,
    fetch_labels,
    pairs,
    create_records_df,
)
from veiljoin import (
    Index,
    IndexSettings,
    Secret,
    apply_changes,
    build_index,
    clear,
    compact,
    contains,
    get_labels,
    remove,
    replace_contents,
    reshard,
    rotate_secret,
    upsert,
)
from veiljoin.errors import (
    MissingItemsError,
    ReadOnlyIndexError,
    StaleVersionError,
    LabelModeMismatchError,
    SecretMismatchError,
)
from veiljoin.functions import oprf
from veiljoin.operators import maintenance
from veiljoin.operators.audits import verify_shards
from veiljoin.operators.lookup import read_decrypted_entries
from veiljoin.operators.sync import sync_to_snapshot
from veiljoin.operators.tokens import token_table
from veiljoin.queries import indexes
from veiljoin.storage import index as index_module
from veiljoin.storage import manifests

LABELED_SETTINGS = IndexSettings(label_width=12)
INITIAL_LABELS = {"first-item": "first-label", "b": "2", "c": ""}
KNOWN_ITEMS = [*INITIAL_LABELS, "d", "e"]


@pytest.fixture
def index(spark, folder, secret):
    return build_index(
        create_records_df(spark, INITIAL_LABELS),
        f"{folder}/index",
        secret,
        LABELED_SETTINGS,
    )


@pytest.mark.parametrize(
    "values",
    [{"label_width": 1025}, {"label_width": -1}, {"routing": "item"}, {"prefix_len": 5}]
    + [{"token_bits": bits} for bits in (72, 84, 136)],
)
def test_out_of_range_settings_are_rejected(values):
    with pytest.raises(ValueError):
        IndexSettings(**values)


def test_shard_names_do_not_depend_on_first_write(spark, folder, secret, monkeypatch):
    monkeypatch.setattr(index_module, "ROWS_PER_FILE", 10**10)
    empty_index = Index.new(spark, folder, secret, LABELED_SETTINGS)
    assert (
        replace_contents(
            empty_index, create_records_df(spark, INITIAL_LABELS), expected_rows=10**10
        ).settings
        == LABELED_SETTINGS
    )


def test_reshard_preserves_data_and_later_changes_use_new_shards(
    spark, folder, secret, index
):
    edited = apply_changes(
        index, create_changes_df(spark, [(5, "remove", "b", None)])
    ).index
    resharded = reshard(Index.open(spark, index.path), 3)
    assert (resharded.settings, resharded.key_count) == (
        replace(LABELED_SETTINGS, prefix_len=3),
        2,
    )
    assert pairs(resharded.latest(), "token", "label_ct") == pairs(
        edited.latest(), "token", "label_ct"
    )
    changes_df = create_changes_df(
        spark, [(4, "upsert", "b", "late"), (6, "upsert", "d", "4")]
    )
    updated = apply_changes(edited.reopen(), changes_df).index
    assert {len(name) for name in updated.shards} == {3}
    assert fetch_labels(updated, secret, KNOWN_ITEMS) == {
        "first-item": "first-label",
        "c": "",
        "d": "4",
    }
    with pytest.raises(ValueError):
        reshard(
            Index.new(
                spark,
                f"{folder}/other",
                secret,
                replace(LABELED_SETTINGS, routing="digest"),
            ),
            2,
        )


def test_stored_index_does_not_leak_items_labels_keys_or_secret(spark, index, secret):
    stored_bytes = b"".join(snapshot_files(index.path).values())
    token_row = token_table(create_items_df(spark, ["first-item"]), secret).first()
    assert token_row.token in stored_bytes
    sensitive_values = [
        b"first-item",
        b"first-label",
        bytes.fromhex(digest("first-item")),
        token_row.label_key,
    ]
    for value in [*sensitive_values, secret.seed]:
        assert value not in stored_bytes and value.hex().encode() not in stored_bytes
    assert {len(ciphertext) for ciphertext in column(index.entries(), "label_ct")} == {
        12 + 12 + 16
    }


def test_invalid_records_are_quarantined_once_with_reject_reason(spark, folder, secret):
    records_df = create_records_df(
        spark, [(None, "x"), ("", "x"), ("a", "fits"), ("a", "\u00e9" * 7)]
    )
    for name in ("first", "rerun"):
        built = build_index(
            records_df,
            f"{folder}/{name}",
            secret,
            LABELED_SETTINGS,
            quarantine=f"{folder}/q",
        )
    reasons = pairs(spark.read.parquet(f"{folder}/q"), "seq", "reject_reason")
    assert reasons == {0: "null_item", 1: "empty_item", 3: "label_too_long"}
    assert fetch_labels(built, secret, ["a"]) == {"a": "fits"}
    truncated = replace_contents(built, records_df, truncate=True)
    assert fetch_labels(truncated, secret, ["a"]) == {"a": "\u00e9" * 6}


def test_build_fails_on_conflicting_labels_without_seq(spark, folder, secret):
    consistent_df = create_records_df(spark, [("a", ""), ("a", None)]).drop("seq")
    assert (
        build_index(consistent_df, f"{folder}/good", secret, LABELED_SETTINGS).key_count
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="no seq"):
        build_index(
            create_records_df(spark, [("a", "1"), ("a", "2")]).drop("seq"),
            folder,
            secret,
            LABELED_SETTINGS,
        )


def test_open_validates_path_and_secret(spark, folder, secret, index):
    with pytest.raises(FileNotFoundError):
        Index.open(spark, f"{folder}/absent", secret)
    with pytest.raises(SecretMismatchError):
        Index.open(spark, index.path, Secret.generate())
    with pytest.raises(FileExistsError):
        Index.new(spark, index.path, secret, LABELED_SETTINGS)
    with pytest.raises(ReadOnlyIndexError):
        clear(Index.open(spark, index.path))
    assert Index.open_or_new(spark, index.path, secret, IndexSettings()) == index
    assert (
        Index.open_or_new(spark, f"{folder}/absent", secret, LABELED_SETTINGS).version
        == 0
    )


def test_label_mode_mismatch_is_rejected(spark, folder, secret, index):
    unlabeled = build_index(
        create_items_df(spark, ["a"]), f"{folder}/set", secret, IndexSettings()
    )
    with pytest.raises(LabelModeMismatchError):
        upsert(unlabeled, create_records_df(spark, INITIAL_LABELS))
    with pytest.raises(LabelModeMismatchError):
        upsert(index, create_items_df(spark, ["a"]))
    with pytest.raises(LabelModeMismatchError):
        get_labels(unlabeled, create_items_df(spark, ["a"]))
    result = upsert(unlabeled, create_items_df(spark, ["a", "a"]))
    assert result.index.version == unlabeled.version
    assert pairs(result.outcomes(), value="outcome") == {"a": "known"}


def test_upsert_writes_only_affected_items_with_fresh_nonces(spark, secret, index):
    original_files = snapshot_files(index.path)
    old_ciphertexts = pairs(index.entries(), "token", "label_ct")
    result = upsert(index, create_records_df(spark, {"b": "2", "d": "4"}))
    assert pairs(result.outcomes(), value="outcome") == {
        "b": "overwritten",
        "d": "inserted",
    }
    assert (result.index.reopen().key_count, result.index.row_count) == (4, 5)
    assert original_files.items() <= snapshot_files(index.path).items()
    new_ciphertexts = pairs(result.index.entries(), "token", "label_ct")
    assert (
        sum(
            new_ciphertexts[token] != ciphertext
            for token, ciphertext in old_ciphertexts.items()
        )
        == 1
    )
    assert fetch_labels(index, secret, KNOWN_ITEMS) == INITIAL_LABELS


def test_strict_reads_and_removals_fail_on_missing_item_without_modifying_index(
    spark, secret, index
):
    with pytest.raises(MissingItemsError):
        get_labels(index, create_items_df(spark, ["b", "d"]))
    with pytest.raises(MissingItemsError):
        remove(index, create_items_df(spark, ["b", "d"]))
    assert index.reopen() == index
    updated = remove(index, create_items_df(spark, ["b", "b"])).index.reopen()
    assert updated.key_count == 2
    membership = pairs(
        contains(updated, create_items_df(spark, ["b", "c", ""])), value="present"
    )
    assert membership == {"b": False, "c": True, "": None}


def test_index_reloads_as_empty_after_removing_all_entries(spark, secret, index):
    empty_index = remove(index, create_items_df(spark, INITIAL_LABELS)).index.reopen()
    assert (
        empty_index.key_count == 0
        and fetch_labels(empty_index, secret, KNOWN_ITEMS) == {}
    )
    purged = compact(empty_index, forget_removals=True)
    assert (
        purged.reopen().shards == {}
        and len(maintenance.list_unreferenced_folders(purged)) == 3
    )
    repopulated = upsert(clear(purged), create_records_df(spark, {"e": "5"})).index
    assert fetch_labels(repopulated, secret, KNOWN_ITEMS) == {"e": "5"}


def test_crash_before_commit_preserves_old_version_and_retry_succeeds(
    spark, secret, index, monkeypatch
):
    def fail_commit(*_, **__):
        raise OSError("simulated stop")

    changes_df = create_changes_df(
        spark, [(1, "remove", "b", None), (2, "upsert", "d", "4")]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(manifests, "commit", fail_commit)
        apply_changes(index, changes_df)
    assert fetch_labels(index.reopen(), secret, KNOWN_ITEMS) == INITIAL_LABELS

    merged = apply_changes(index.reopen(), changes_df).index
    assert fetch_labels(merged, secret, KNOWN_ITEMS) == {
        "first-item": "first-label",
        "c": "",
        "d": "4",
    }
    replayed = apply_changes(merged, changes_df)
    assert replayed.index == merged and set(column(replayed.outcomes(), "outcome")) == {
        "stale"
    }


def test_invalid_changes_are_quarantined_with_reject_reason(spark, folder, index):
    rows = [(1, "UPSERT", "d", ""), (2, "remove", "", ""), (3, "upsert", "d", "x" * 13)]
    changes_df = create_changes_df(spark, [*rows, (None, "upsert", "d", "")])
    assert apply_changes(index, changes_df, quarantine=f"{folder}/q").index == index
    reasons = pairs(spark.read.parquet(f"{folder}/q"), "change_id", "reject_reason")
    assert reasons == {
        1: "unknown_op",
        2: "empty_item",
        3: "label_too_long",
        None: "no_change_id",
    }


def test_numeric_items_are_looked_up_as_strings(spark, index):
    updated = upsert(index, create_records_df(spark, {"7": "", "08": ""})).index
    numeric_df = spark.range(7, 9).withColumnRenamed("id", "item")
    assert pairs(contains(updated, numeric_df), value="present") == {
        "7": True,
        "8": False,
    }


def test_write_from_stale_version_is_rejected(spark, index):
    upsert(index, create_records_df(spark, {"d": "4"}))
    with pytest.raises(StaleVersionError):
        upsert(index, create_records_df(spark, {"e": "5"}))


@pytest.mark.parametrize("routing", ["token", "digest"])
def test_out_of_order_and_duplicate_changes_match_reference_dict(
    spark, folder, secret, monkeypatch, routing
):
    monkeypatch.setattr(maintenance, "MAX_SEGMENTS", 2)
    rng = random.Random(routing)
    items = [f"item{number}" for number in range(300)]
    expected = {item: "built" for item in items[20:]}
    settings = replace(LABELED_SETTINGS, routing=routing, prefix_len=1, token_bits=96)
    index = build_index(create_records_df(spark, expected), folder, secret, settings)

    changes = [
        (n, rng.choice(["upsert", "remove"]), rng.choice(items[:40]), f"v{n}")
        for n in range(90)
    ]
    for _, op, item, label in changes:
        expected.pop(item, None)
        expected |= {item: label} if op == "upsert" else {}
    shuffled_changes = rng.sample(changes + changes[:30], 120)
    for start in range(0, len(shuffled_changes), 24):
        index = apply_changes(
            index, create_changes_df(spark, shuffled_changes[start : start + 24])
        ).index

    assert max(len(shard.segments) for shard in index.shards.values()) <= 2
    for snapshot in (index, compact(index)):
        assert fetch_labels(
            snapshot, secret, items
        ) == expected and snapshot.key_count == len(expected)
        assert set(column(verify_shards(snapshot), "status")) == {"ok"}


def test_rotation_preserves_settings_and_replaces_all_tokens_and_ciphertexts(
    spark, secret, index
):
    new_secret = Secret.generate()
    rotated = rotate_secret(index, new_secret, create_items_df(spark, KNOWN_ITEMS))
    assert Index.open(spark, index.path, new_secret).settings == index.settings
    for column_name in ("token", "label_ct"):
        assert not set(column(index.entries(), column_name)) & set(
            column(rotated.entries(), column_name)
        )
    assert (
        fetch_labels(Index.open(spark, index.path, version=1), secret, KNOWN_ITEMS)
        == INITIAL_LABELS
    )
    with pytest.raises(ValueError):
        rotate_secret(rotated, new_secret, create_items_df(spark, KNOWN_ITEMS))


def test_rotation_preserves_updates_and_tombstones_and_fails_on_missing_items(
    spark, folder, secret
):
    records_df = create_records_df(spark, INITIAL_LABELS)
    new_secret = Secret.generate()
    index = build_index(
        records_df,
        f"{folder}/index",
        secret,
        LABELED_SETTINGS,
        ledger=f"{folder}/ledger",
    )
    changes = [
        (5, "remove", "b", None),
        (6, "upsert", "c", "edited"),
        (7, "upsert", "d", "added"),
    ]
    updated = apply_changes(index, create_changes_df(spark, changes)).index
    with pytest.raises(MissingItemsError):
        rotate_secret(updated, new_secret, records_df)
    rotated = rotate_secret(updated, new_secret)
    expected = {"first-item": "first-label", "c": "edited", "d": "added"}
    assert (
        fetch_labels(rotated, new_secret, KNOWN_ITEMS)
        == pairs(read_decrypted_entries(rotated))
        == expected
    )
    assert (
        apply_changes(
            rotated, create_changes_df(spark, [(4, "upsert", "b", "late")])
        ).index
        == rotated
    )


def test_rotation_job_tokenizes_records_once_per_secret(spark, folder, monkeypatch):
    create_records_df(spark, INITIAL_LABELS).write.parquet(
        f"{folder}/sender_records.parquet"
    )
    create_items_df(spark, KNOWN_ITEMS).write.parquet(f"{folder}/probes.parquet")
    original_keyed_output = oprf.keyed_output
    used_key_ids = []

    def keyed_output_spy(fingerprint, secret, party=None):
        used_key_ids.append(secret.key_id)
        return original_keyed_output(fingerprint, secret, party)

    monkeypatch.setattr(oprf, "keyed_output", keyed_output_spy)
    expected = [
        (
            item,
            item in INITIAL_LABELS,
            False,
            item in INITIAL_LABELS,
            INITIAL_LABELS.get(item),
        )
        for item in KNOWN_ITEMS
    ]
    assert sorted(indexes.rotate_secret(spark, folder).collect()) == sorted(expected)
    assert len(used_key_ids) == len(set(used_key_ids)) == 2


def test_sync_applies_minimal_edits_and_is_idempotent(spark, folder, secret, index):
    target_labels = {"first-item": "first-label", "b": "new", "d": "4"}
    synced, edits_df = sync_to_snapshot(
        index, create_records_df(spark, target_labels), f"{folder}/edits"
    )
    assert sorted(column(edits_df, "action")) == ["insert", "remove", "update"]
    assert (
        fetch_labels(synced, secret, KNOWN_ITEMS) == target_labels
        and synced.key_count == 3
    )
    resynced, edits_df = sync_to_snapshot(
        synced, create_records_df(spark, target_labels), f"{folder}/none"
    )
    assert edits_df.count() == 0 and resynced == synced


@pytest.mark.parametrize("token_bits", [80, 128])
def test_index_with_ledger_tokenizes_only_new_items(spark, folder, secret, token_bits):
    settings = replace(LABELED_SETTINGS, token_bits=token_bits)
    ledger_path = f"{folder}/ledger"
    index = build_index(
        create_records_df(spark, INITIAL_LABELS),
        f"{folder}/i",
        secret,
        settings,
        ledger=ledger_path,
    )
    index, _ = sync_to_snapshot(
        index, create_records_df(spark, {"b": "new", "d": "4"}), f"{folder}/edits"
    )
    target_labels = {"c": "back", "d": "4", "e": "5"}
    index = replace_contents(index, create_records_df(spark, target_labels))

    assert (
        fetch_labels(index, secret, KNOWN_ITEMS)
        == pairs(read_decrypted_entries(index))
        == target_labels
    )
    ledger_df = spark.read.option("recursiveFileLookup", True).parquet(ledger_path)
    assert ledger_df.columns == ["item", "token", "label_key"]
    assert sorted(column(ledger_df, "item")) == sorted(KNOWN_ITEMS)
    with pytest.raises(ValueError, match="without a ledger"):
        read_decrypted_entries(Index.open(spark, index.path, secret))
