"""Tests for scan and shuffle behavior when joining keys to an index, using Spark scan metrics."""

import re
import shutil
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_changes_df,
    column,
    create_items_df,
    pairs,
    physical_plan,
    get_plan_nodes,
    capture_plans,
    create_records_df,
    get_file_scans,
    session_settings,
)
from veiljoin import (
    Index,
    IndexSettings,
    Secret,
    apply_changes,
    build_index,
    export_index,
    look_up,
    matches,
    remove,
    upsert,
)
from veiljoin.operators import joins, maintenance
from veiljoin.operators.skew import ROWS_PER_SLICE
from veiljoin.operators.tokens import token_table
from veiljoin.storage import index as index_module
from veiljoin.storage.tables import materialize

LABELS = {f"item{number}": f"label{number}" for number in range(400)}
UPDATED_LABELS = {
    item: label for item, label in LABELS.items() if item != "item300"
} | {"item2": "new"}
NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
IGNORE_BAD_FILES = {
    f"spark.sql.files.ignore{kind}Files": "true" for kind in ("Corrupt", "Missing")
}


@pytest.fixture(scope="module", params=["token", "digest"])
def built(request, spark, tmp_path_factory):
    """Build an index with several token ranges per shard, then apply an upsert and a removal."""
    path = str(tmp_path_factory.mktemp("built"))
    settings = IndexSettings(8, 96, request.param)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(index_module, "ROWS_PER_FILE", 8)
        index = build_index(
            create_records_df(spark, LABELS), path, Secret.generate(), settings
        )
    updated = upsert(index, create_records_df(spark, {"item2": "new"})).index
    return remove(updated, create_items_df(spark, ["item300"])).index


@pytest.fixture
def index(built, folder):
    """Copy the shared index to a path with special characters for a test to corrupt or modify."""
    return replace(built, path=shutil.copytree(built.path, f"{folder}/it's a copy"))


def tokens_for(index, items):
    return token_table(create_items_df(index.spark, items), index.secret)


def base_files(index):
    return sorted(Path(index.path).glob("data/segment=v0000000001*/*/*/*.parquet"))


def contains_any_token(file, tokens):
    return not set(tokens).isdisjoint(pq.ParquetFile(file).read()["token"].to_pylist())


def assert_joined_in_place(scan):
    assert scan.name.startswith("Scan parquet") and scan.before_join != scan.later
    assert not [name for name in scan.before_join if "Exchange" in name]
    assert not [name for name in scan.later if "Python" in name or "Arrow" in name]


def test_small_lookup_scans_only_files_in_matching_token_ranges(index):
    tokens_df = tokens_for(index, ["item1", "item2"])
    files = base_files(index)
    lookup_tokens = column(index.addressed(tokens_df), "token")
    unmatched_files = [
        file for file in files if not contains_any_token(file, lookup_tokens)
    ]
    assert len(files) > len(unmatched_files) >= len(files) - 2 > 50
    manifest = max(Path(index.path).glob("manifests/*.json")).read_text()
    assert not any(file.name in manifest for file in files)

    (scan,) = get_file_scans(look_up(tokens_df, index), "label_ct")
    assert_joined_in_place(scan)
    assert 2 <= scan.files <= 4

    for file in unmatched_files:
        file.unlink()
    assert pairs(look_up(tokens_df, index)) == {"item1": "label1", "item2": "new"}
    with pytest.raises(FileNotFoundError):
        look_up(tokens_for(index, LABELS), index)
    with pytest.raises(FileNotFoundError):
        index.entries()


def test_full_range_lookup_shuffles_only_keys_and_matches_without_leaking_tokens(
    spark, built
):
    tokens_df = tokens_for(built, [f"item{number}" for number in range(900)])
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        matched_df = matches(tokens_df, built)
        (scan,) = get_file_scans(matched_df, "label_ct")
    assert_joined_in_place(scan)
    plan = physical_plan(matched_df).lower()
    assert not any(token[:8].hex() in plan for token in column(tokens_df, "token"))
    assert pairs(matched_df) == UPDATED_LABELS


def test_reading_index_with_few_updates_shuffles_only_patches(
    spark, built, monkeypatch
):
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        scans = get_file_scans(built.entries(), "label_ct")
    assert {scan.rows: "Exchange" in scan.later for scan in scans} == {
        2: True,
        400: False,
    }
    entries = sorted(built.entries().collect())
    monkeypatch.setattr(index_module, "MAX_BROADCAST_KEYS", 1)
    assert sorted(built.entries().collect()) == entries and len(entries) == len(
        UPDATED_LABELS
    )


def test_non_broadcast_lookup_uses_bucketed_join_with_partition_pruning(spark, index):
    tokens_df = tokens_for(index, [f"item{number}" for number in range(20)])
    keys_df = materialize(index.addressed(tokens_df).select("bucket", "token"))
    original_conf = spark.conf.getAll
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        matched_df = joins.find_matching_rows(keys_df, index)
    (scan,) = [
        scan for scan in get_file_scans(matched_df, "label_ct") if scan.is_bucketed
    ]
    assert "Exchange" not in scan.later and "SortMergeJoin" in scan.later
    assert "dynamicpruning" in scan.partition_filters
    lookup_tokens = column(keys_df, "token")
    assert scan.files == sum(
        contains_any_token(file, lookup_tokens) for file in base_files(index)
    )
    assert matched_df.count() == 21
    assert spark.conf.getAll == original_conf and spark.catalog.listTables() == []


def test_lookups_and_updates_return_same_results_without_broadcast(
    spark, index, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    # Force a rewrite of updated shards. Their stale rows in the bucketed segment must be ignored.
    monkeypatch.setattr(maintenance, "MAX_SEGMENTS", 1)
    monkeypatch.setattr(maintenance, "FULL_REWRITE_SHARE", 0)
    changes = [
        (1, "remove", "item5", None),
        (2, "upsert", "item300", "back"),
        (3, "remove", "x", None),
    ]
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        updated = apply_changes(index, create_changes_df(spark, changes)).index
        tokens_df = tokens_for(index, [*LABELS, "x", "y"]).selectExpr(
            "*", "explode(array(1, 2)) n"
        )
        result_rows = look_up(tokens_df, updated).collect()
    expected = UPDATED_LABELS | {"item300": "back"} | dict.fromkeys(["item5", "x", "y"])
    assert sorted((row.item, row.label) for row in result_rows) == sorted(
        [*expected.items()] * 2
    )
    assert updated.key_count == 399


def test_large_lookup_uses_single_shuffle_unless_keys_are_skewed(
    spark, built, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    tokens_df = tokens_for(built, [*LABELS, "x"])
    expected = UPDATED_LABELS | {"item300": None, "x": None}
    skew_expr = f"explode(sequence(0, if(item = 'item2', {ROWS_PER_SLICE}, 0)))"
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        uniform_df = look_up(tokens_df, built)
        assert [node.nodeName() for node, _ in get_plan_nodes(uniform_df)].count(
            "Exchange"
        ) == 1
        skewed_df = look_up(tokens_df.selectExpr("*", skew_expr), built).select(
            "item", "label"
        )
        assert "_slice" in physical_plan(skewed_df)
    assert pairs(uniform_df) == expected
    duplicate_rows = [("item2", "new")] * ROWS_PER_SLICE
    assert Counter(skewed_df.collect()) == Counter([*expected.items(), *duplicate_rows])


@pytest.mark.parametrize("most_keys", [0, 10])
def test_missing_or_corrupt_file_raises_despite_session_ignore_settings(
    spark, index, monkeypatch, most_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", most_keys)
    tokens_df = tokens_for(index, ["item1"])
    lookup_tokens = column(index.addressed(tokens_df), "token")
    (file,) = [
        file for file in base_files(index) if contains_any_token(file, lookup_tokens)
    ]
    file.with_name(f".{file.name}.crc").unlink()
    with session_settings(spark, IGNORE_BAD_FILES):
        # Simulate file corruption.
        file.write_bytes(b"junk" * 100)
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            look_up(tokens_df, index).collect()
        for simulate_data_loss in (
            lambda: file.write_bytes(b""),
            file.unlink,
            file.parent.rmdir,
        ):
            simulate_data_loss()
            with pytest.raises(FileNotFoundError):
                look_up(tokens_df, index)


def test_partial_export_rejects_large_lookup_outside_coverage(
    folder, built, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    partial_export = replace(export_index(built, folder), coverage=["0"])
    with pytest.raises(LookupError):
        look_up(tokens_for(built, LABELS), partial_export)


@pytest.fixture(scope="module")
def many_pages(spark, tmp_path_factory):
    """Yield an index of synthetic tokens (about 60 Parquet pages per file) and its source rows."""
    path = str(tmp_path_factory.mktemp("pages"))
    empty_index = Index.new(spark, path, Secret.generate(), IndexSettings(8))
    source_df = spark.range(100_000).selectExpr(
        *(
            "id AS seq",
            "unhex(md5(string(id))) AS token",
            "binary(string(id)) AS label_ct",
        ),
        *("false AS removed", "bigint(NULL) AS change_id", "1 AS key_delta"),
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(index_module, "ROWS_PER_PAGE", 100)
        yield empty_index.commit(
            empty_index.write_segment(empty_index.addressed(source_df), 100_000)
        ), source_df


def test_sparse_lookup_across_all_ranges_reads_only_matching_pages(many_pages):
    index, source_df = many_pages
    keys_df = materialize(
        index.addressed(source_df.where("seq < 99").selectExpr("token", "seq AS own"))
    )
    joined_df = joins.with_stored_values(keys_df, index, ["seq"])
    (scan,) = get_file_scans(joined_df, "seq")
    assert scan.files == len(base_files(index)) == 16
    assert scan.columns == ["token", "seq"] and scan.rows < index.key_count / 6
    assert pairs(joined_df, "own", "stored.seq") == {
        number: number for number in range(99)
    }
    plan = joined_df._jdf.queryExecution().optimizedPlan().toString().lower()
    assert not any(token[:4].hex() in plan for token in column(keys_df, "token"))


def test_upsert_does_not_scan_stored_labels(spark, many_pages):
    index, _ = many_pages
    plans = capture_plans(
        spark, lambda: upsert(index, create_records_df(spark, LABELS), keep_newer=True)
    )
    read_schemas = re.findall("ReadSchema: .*", "\n".join(plans))
    assert (
        "ReadSchema: struct<token:binary,removed:boolean,seq:bigint,change_id:bigint>"
        in read_schemas
    )
    assert not any("label_ct" in line for line in read_schemas)
