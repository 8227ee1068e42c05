"""Tests for staging, building, auditing and repairing digest shards."""

import json
import shutil
from functools import partial
from pathlib import Path

import pytest

from tests.model import bucket
from tests.support import (
    create_changes_df,
    column,
    snapshot_files,
    fetch_labels,
    pairs,
    create_records_df,
)
from veiljoin import Index, apply_changes, build_index, clear, upsert
from veiljoin.operators.audits import verify_shards
from veiljoin.plans import shards, staging
from veiljoin.plans.shards import SHARD_SETTINGS
from veiljoin.queries import tables
from veiljoin.sources.bucket_folders import (
    write_rows_by_bucket,
    read_buckets,
    list_committed_batches,
)
from veiljoin.storage import paths
from veiljoin.storage.tables import create_literal_df

LABELS = {item: item.upper() for item in "abcdefg"}
BATCHED_RECORDS = [
    (1, 9, "a", "old"),
    (1, 1, "b", "kept"),
    (2, 2, "a", "new"),
    (2, 3, None, "x"),
]
BATCHED_RECORDS += [(3, 4, "c", "twice"), (3, 5, "c", "twice")]
BUCKETED_SCHEMA = "bucket string, item string, label string"


@pytest.fixture
def deliveries(spark):
    return create_literal_df(
        spark, BATCHED_RECORDS, "batch_no int, seq long, item string, label string"
    )


def test_staging_resumes_after_failure_without_losing_or_duplicating_rows(
    spark, folder, secret, deliveries, monkeypatch
):
    staging_path = f"{folder}/staging"
    original_create_text = paths.create_text

    def fail_on_second_commit(session, marker, text):
        if list_committed_batches(spark, staging_path):
            raise OSError("simulated stop")
        original_create_text(session, marker, text)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(paths, "create_text", fail_on_second_commit)
        staging.stage_batches(deliveries, staging_path, quarantine=f"{folder}/q")
    assert column(read_buckets(spark, staging_path), "batch_no") == [1, 1]

    counts_df = staging.stage_batches(
        deliveries, staging_path, quarantine=f"{folder}/q"
    )
    assert set(counts_df.collect()) == {
        (bucket("a"), 1, 1, 1),
        (bucket("a"), 2, 1, 2),
        (bucket("b"), 1, 1, 1),
        (bucket("c"), 3, 2, 2),
    }
    assert column(spark.read.parquet(f"{folder}/q"), "seq") == [3]
    for order_col, expected_label in (
        ("seq", "old"),
        ("batch_no", "new"),
        ("batch_no", "new"),
    ):
        output_path = f"{folder}/shards"
        index, _ = shards.build_shards_from_staged(
            spark, staging_path, output_path, secret, order_by=order_col
        )
        assert fetch_labels(index, secret, LABELS) == {
            "a": expected_label,
            "b": "kept",
            "c": "twice",
        }


def test_multi_pass_staging_matches_single_pass(folder, deliveries, monkeypatch):
    single_pass_counts = sorted(
        staging.stage_batches(deliveries, f"{folder}/whole").collect()
    )
    monkeypatch.setattr(staging, "DELIVERIES_PER_PASS", 2)
    assert list(staging.iter_batch_numbers(deliveries)) == [[1, 2], [3]]
    assert (
        sorted(staging.stage_batches(deliveries, f"{folder}/parts").collect())
        == single_pass_counts
    )


def test_job_results_are_unioned_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(tables, "JOBS_PER_PORTION", 2)
    union_df = tables.union_job_results(
        spark, (partial(spark.range, n, n + 1) for n in range(5))
    )
    assert sorted(column(union_df, "id")) == list(range(5))


def test_staging_rejects_non_staging_directory_and_mismatched_prefix_length(
    folder, deliveries
):
    staging.stage_batches(deliveries, f"{folder}/staging", prefix_len=1)
    with pytest.raises(ValueError, match="1 digits"):
        staging.stage_batches(deliveries, f"{folder}/staging", prefix_len=2)
    with pytest.raises(FileExistsError):
        staging.stage_batches(deliveries, folder)


def test_batched_build_resumes_without_rewriting_unaffected_shards(
    spark, folder, secret, deliveries
):
    empty_index = Index.new(spark, folder, secret, SHARD_SETTINGS)
    partial_index = shards.build_shards_in_batches(
        empty_index, deliveries, max_batches=1
    )
    assert fetch_labels(partial_index, secret, LABELS) == {"a": "old", "b": "kept"}
    final_index = shards.build_shards_in_batches(
        Index.open(spark, folder, secret), deliveries
    )
    assert fetch_labels(final_index, secret, LABELS) == {
        "a": "new",
        "b": "kept",
        "c": "twice",
    }
    assert final_index.shards[bucket("b")] == partial_index.shards[bucket("b")]
    assert shards.build_shards_in_batches(final_index, deliveries) == final_index
    assert (
        shards.build_shards_in_batches(
            clear(final_index), deliveries, max_batches=1
        ).key_count
        == 2
    )


def test_late_arriving_batch_adds_items_without_overwriting_labels(
    spark, folder, secret, deliveries
):
    index = Index.new(spark, folder, secret, SHARD_SETTINGS)
    for batch_no in (3, 2, 1):
        index = shards.build_shards_in_batches(
            index, deliveries.where(f"batch_no = {batch_no}")
        )
    assert fetch_labels(index, secret, LABELS) == {
        "a": "new",
        "b": "kept",
        "c": "twice",
    }
    assert shards.build_shards_in_batches(index.reopen(), deliveries) == index


def test_shards_are_built_incrementally_from_csv_files(spark, tmp_path, secret):
    (tmp_path / "one.csv").write_text(
        "item,label,seq\r\na,old,1\r\nb,too long,2\r\nbroken\r\n"
    )
    (tmp_path / "two.csv").write_text("item,label,seq\na,new,3\nc,007,4")
    (tmp_path / "settings.json").write_text(
        json.dumps({"label_width": 4, "token_bits": 96})
    )

    def build_from_csv(filename, prefix_len=1):
        io_paths = tmp_path / filename, f"{tmp_path}/shards"
        settings_file = f"{tmp_path}/settings.json"
        quarantine_path = f"{tmp_path}/q"
        return shards.build_shards_from_csv(
            spark,
            *io_paths,
            secret,
            prefix_len,
            settings_file,
            quarantine=quarantine_path,
        )[0]

    build_from_csv("one.csv")
    updated_index = build_from_csv("two.csv")
    assert build_from_csv("one.csv") == updated_index
    assert fetch_labels(updated_index, secret, LABELS) == {"a": "new", "c": "007"}
    reject_reasons = pairs(spark.read.parquet(f"{tmp_path}/q"), "line", "reject_reason")
    assert reject_reasons == {
        "broken": "wrong_field_count",
        "b,too long,2": "label_too_long",
    }
    with pytest.raises(ValueError, match="other settings"):
        build_from_csv("two.csv", prefix_len=2)


def test_rebucketing_moves_rows_to_correct_bucket_and_is_idempotent(spark, folder):
    rows = [
        (bucket("a"), "a", "1"),
        ("01", "a", "1"),
        ("1d", "b", None),
        ("1f", None, "x"),
    ]
    write_rows_by_bucket(
        create_literal_df(spark, rows, BUCKETED_SCHEMA), f"{folder}/run"
    )
    moved_df = staging.rebucket_staged_rows(
        spark, f"{folder}/run", f"{folder}/fixed", quarantine=f"{folder}/q"
    )
    assert pairs(moved_df, "filed_bucket", "bucket") == {
        "01": bucket("a"),
        "1d": bucket("b"),
    }
    assert sorted(column(read_buckets(spark, f"{folder}/fixed"), "item")) == [
        "a",
        "a",
        "b",
    ]
    assert column(spark.read.parquet(f"{folder}/q"), "filed_bucket") == ["1f"]
    assert (
        staging.rebucket_staged_rows(
            spark, f"{folder}/fixed", f"{folder}/again"
        ).count()
        == 0
    )
    diff_df = staging.diff_folders(spark, f"{folder}/fixed", f"{folder}/again")
    assert column(diff_df, "status") == ["same", "same"]


def _get_latest_file(index, item):
    """Return the shard's latest data file, deleting its .crc file to bypass Hadoop's checksum."""
    file = max(Path(index.path).glob(f"data/*/bucket={bucket(item)}/*/*.parquet"))
    file.with_name(f".{file.name}.crc").unlink()
    return file


def test_audit_detects_missing_and_corrupt_shards_and_repair_rebuilds_only_those(
    spark, folder, secret
):
    records_df = create_records_df(spark, LABELS)
    index = build_index(records_df, folder, secret, SHARD_SETTINGS)
    index = upsert(index, create_records_df(spark, {"e": "E", "f": "F"})).index
    ciphertext = index.entries().where(f"bucket = '{bucket('d')}'").first().label_ct

    # Simulate missing and corrupt data files.
    _get_latest_file(index, "a").unlink()
    _get_latest_file(index, "b").write_bytes(b"junk" * 100)
    _get_latest_file(index, "c").write_bytes(b"")
    tampered_file = _get_latest_file(index, "d")
    tampered_file.write_bytes(
        tampered_file.read_bytes().replace(ciphertext, ciphertext[::-1], 1)
    )
    _get_latest_file(index, "e").unlink()

    files_before_audit = snapshot_files(folder)
    statuses = pairs(verify_shards(index), "bucket", "status")
    assert [statuses[bucket(item)] for item in LABELS] == (
        ["missing", "unreadable", "unreadable", "unreadable", "missing", "ok", "ok"]
    )
    assert snapshot_files(folder) == files_before_audit

    repaired_index, rebuilt_buckets = shards.repair_shards(index, records_df)
    assert rebuilt_buckets == sorted(map(bucket, "abcde"))
    assert all(
        repaired_index.shards[bucket(item)] == index.shards[bucket(item)]
        for item in "fg"
    )
    assert fetch_labels(repaired_index, secret, LABELS) == LABELS
    assert shards.repair_shards(repaired_index, records_df) == (repaired_index, [])


def test_index_is_rebuilt_from_records_and_changelog_after_total_data_loss(
    spark, folder, secret
):
    records_df = create_records_df(spark, LABELS)
    changes_df = create_changes_df(spark, [(1, "upsert", "z", "Z")])
    index = apply_changes(
        build_index(records_df, folder, secret, SHARD_SETTINGS), changes_df
    ).index
    shutil.rmtree(f"{folder}/data")
    assert set(column(verify_shards(index), "status")) == {"missing"}
    restored_index = apply_changes(
        shards.repair_shards(index, records_df)[0], changes_df
    ).index
    assert fetch_labels(restored_index, secret, [*LABELS, "z"]) == LABELS | {"z": "Z"}


@pytest.mark.parametrize("whole_folder", [True, False])
def test_lookup_in_missing_shard_raises_instead_of_returning_miss(
    spark, folder, secret, whole_folder
):
    index = build_index(
        create_records_df(spark, LABELS), folder, secret, SHARD_SETTINGS
    )
    file = _get_latest_file(index, "a")
    file.unlink()
    if whole_folder:
        file.parent.rmdir()
    assert fetch_labels(index, secret, ["b"]) == {"b": "B"}
    with pytest.raises(FileNotFoundError):
        fetch_labels(index, secret, ["a"])


def test_round_trip_failures_are_written_with_expected_and_returned_labels(
    spark, folder, secret
):
    build_index(
        create_records_df(spark, LABELS), f"{folder}/shards", secret, SHARD_SETTINGS
    )
    source_df = create_records_df(spark, {"a": "A", "b": "other", "z": "Z"})
    shards.verify_roundtrip(source_df, f"{folder}/shards", secret, f"{folder}/failures")
    failures_df = spark.read.parquet(f"{folder}/failures")
    report_df = failures_df.select(
        "item", "outcome", "expected_label", "returned_label"
    )
    assert set(report_df.collect()) == {
        ("b", "wrong", "other", "B"),
        ("z", "missing", "Z", None),
    }
