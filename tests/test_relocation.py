"""Tests for relocating an index to storage that requires caller-supplied connection options."""

import json
import shutil

import pytest

from tests.support import (
    create_changes_df,
    column,
    snapshot_files,
    create_items_df,
    mount_folder,
    pairs,
    capture_plans,
    create_records_df,
)
from veiljoin import (
    Index,
    IndexSettings,
    apply_changes,
    build_index,
    compact,
    export_index,
    matches,
    relocate_index,
)
from veiljoin.cli import main
from veiljoin.operators import export, joins
from veiljoin.operators.audits import verify_shards
from veiljoin.operators.tokens import token_table
from veiljoin.storage import index as index_module
from veiljoin.storage import manifests

# Fake credential under a config key that Spark does not redact by default.
CREDENTIAL = {"fs.azure.account.key.store.example": "not-a-real-key-456"}


@pytest.fixture
def index(spark, folder, secret):
    records_df = create_records_df(spark, {"a": "1", "b": "2", "c": "3"})
    settings = IndexSettings(4)
    base_index = build_index(records_df, f"{folder}/old", secret, settings)
    return apply_changes(
        base_index, create_changes_df(spark, [(5, "remove", "b", None)])
    ).index


@pytest.mark.parametrize("is_large", [False, True])
def test_relocated_index_supports_reads_and_writes_only_with_connection_options(
    spark, folder, secret, index, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(index_module, "ROWS_PER_FILE", 3)
        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    root, options = mount_folder(f"{folder}/store", "vault")
    uri, options = f"{root}/index", options | CREDENTIAL
    tokens_df = token_table(create_items_df(spark, "abcd"), secret)
    files_before = snapshot_files(index.path)

    def relocate_and_update():
        relocated_index = relocate_index(index, uri, options)
        assert snapshot_files(index.path) == files_before
        assert (
            relocated_index.version,
            relocated_index.state,
            relocated_index.settings,
        ) == (2, index.state, index.settings)
        assert sorted(relocated_index.latest().collect()) == sorted(
            index.latest().collect()
        )
        shutil.rmtree(index.path)

        changes_df = create_changes_df(
            spark, [(4, "upsert", "b", "late"), (6, "upsert", "d", "4")]
        )
        updated_index = apply_changes(
            Index.open(spark, uri, secret, options=options), changes_df
        ).index
        assert pairs(matches(tokens_df, updated_index.reopen())) == {
            "a": "1",
            "c": "3",
            "d": "4",
        }
        assert set(column(verify_shards(updated_index), "status")) == {"ok"}
        assert export_index(compact(updated_index), f"{folder}/export").key_count == 3

    plans = capture_plans(spark, relocate_and_update)
    debug_output = repr(
        [plans, Index.open(spark, uri, options=options), spark.conf.getAll]
    )
    for value in CREDENTIAL.values():
        assert value not in debug_output and value.encode() not in b"".join(
            snapshot_files(folder).values()
        )
    with pytest.raises(Exception, match="Empty Mount table"):
        Index.open(spark, uri, secret)


def test_interrupted_or_corrupt_copy_cannot_be_opened_and_retry_succeeds(
    spark, folder, index, monkeypatch
):
    def fail_commit(*_, **__):
        raise OSError("simulated stop")

    def copy_with_corrupt_row(original, copy):
        rows_df = original.latest().selectExpr("*", "int(NOT removed) AS key_delta")
        return copy.write_segment(rows_df.replace(5, 6, "change_id"), 3)

    uri = f"file://{folder}/new"
    for fault in [
        (manifests, "commit", fail_commit),
        (export, "_copy_rows", copy_with_corrupt_row),
    ]:
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="stop|differs"
        ):
            patch.setattr(*fault)
            relocate_index(index, uri)
        with pytest.raises(FileNotFoundError):
            Index.open(spark, uri)
    relocated_index = relocate_index(index, uri)
    assert (
        relocated_index.key_count == 2 and relocate_index(index, uri) == relocated_index
    )
    with pytest.raises(FileExistsError):
        relocate_index(index.at(1), uri)
    with pytest.raises(ValueError, match="scheme"):
        relocate_index(index, f"{folder}/no-uri")


def test_cli_reads_connection_options_from_file(tmp_path, index):
    root, options = mount_folder(f"{tmp_path}/store", "shelf")
    (options_file := tmp_path / "options.json").write_text(json.dumps(options))
    output_args = [f"--output={root}/index", f"--output-options={options_file}"]
    assert main(["relocate", f"--index={index.path}", *output_args]) == 0
    assert (
        main(["verify", f"--index={root}/index", f"--index-options={options_file}"])
        == 0
    )
