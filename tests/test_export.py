"""Tests for exporting an index to receivers and updating exports with deltas."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_changes_df,
    column,
    create_items_df,
    fetch_labels,
    pairs,
    create_records_df,
    get_file_scans,
)
from veiljoin import (
    IndexSettings,
    Secret,
    apply_changes,
    apply_delta,
    build_index,
    compact,
    export_index,
    publish_index,
    replace_contents,
    write_delta,
)
from veiljoin.errors import StaleVersionError, SecretMismatchError
from veiljoin.operators.export import (
    diff_indexes,
    get_required_buckets,
    try_apply_delta,
    save_copy,
)
from veiljoin.operators.lookup import diff_index_items
from veiljoin.operators.tokens import token_table

LABELS = {f"item{number}": f"label{number}" for number in range(40)}
CHANGES = [
    (1, "remove", "item1", None),
    (2, "upsert", "item2", "label2"),
    (3, "upsert", "new", "fresh"),
    (4, "remove", "never held", None),
]


@pytest.fixture(params=["token", "digest"])
def index(request, spark, folder, secret):
    settings = IndexSettings(label_width=8, routing=request.param, prefix_len=1)
    return build_index(
        create_records_df(spark, LABELS), f"{folder}/index", secret, settings
    )


def _data_files(index):
    return [
        pq.ParquetFile(file) for file in Path(index.path).glob("data/*/*/*/*.parquet")
    ]


def test_export_is_partitioned_and_sorted_by_token_without_history(
    spark, folder, index
):
    export = export_index(
        apply_changes(index, create_changes_df(spark, CHANGES)).index,
        f"{folder}/export",
    )
    assert export.key_count == export.row_count == 40
    assert all(
        row.token.hex().startswith(row.bucket) for row in export.entries().collect()
    )
    for file_data in (file.read().to_pydict() for file in _data_files(export)):
        assert not {"seq", "change_id"} & set(file_data) and not any(
            file_data["removed"]
        )
        assert file_data["token"] == sorted(file_data["token"])


def test_applying_delta_to_old_export_matches_new_export(spark, folder, index):
    old_export = export_index(index, f"{folder}/old")
    updated = compact(apply_changes(index, create_changes_df(spark, CHANGES)).index)
    delta_df = write_delta(index, updated, f"{folder}/delta")
    assert delta_df.columns == ["action", "token", "label_ct"]
    assert sorted(column(delta_df, "action")) == ["added", "removed", "rewritten"]

    patched = apply_delta(old_export, f"{folder}/delta")
    new_export = export_index(updated, f"{folder}/new")
    assert pairs(patched.entries(), "token", "label_ct") == pairs(
        new_export.entries(), "token", "label_ct"
    )
    assert patched.key_count == new_export.key_count
    assert apply_delta(patched, f"{folder}/delta") == patched


def test_diffing_export_versions_scans_each_row_once(spark, folder, secret):
    records_df = create_records_df(spark, LABELS)
    ledger_path = f"{folder}/ledger"
    index_v1 = build_index(
        records_df, f"{folder}/index", secret, IndexSettings(8), ledger=ledger_path
    )
    index_v2 = apply_changes(
        index_v1, create_changes_df(spark, [*CHANGES, (5, "upsert", "brief", "x")])
    ).index
    index_v3 = apply_changes(
        index_v2, create_changes_df(spark, [(6, "remove", "brief", None)])
    ).index
    initial_export = final_export = export_index(index_v1, f"{folder}/copy")
    for delta_number, version_pair in enumerate(
        [(index_v1, index_v2), (index_v2, index_v3)], start=1
    ):
        write_delta(*version_pair, f"{folder}/deltas", delta_number)
        final_export = apply_delta(final_export, f"{folder}/deltas", delta_number)

    expected = {item: ("kept", label) for item, label in LABELS.items()}
    expected |= {"item1": ("removed", None), "item2": ("rewritten", "label2")}
    expected |= {"new": ("added", "fresh")}
    for export in (
        final_export,
        compact(final_export),
        export_index(index_v3, f"{folder}/fresh"),
    ):
        diff_rows = diff_index_items(index_v3, initial_export, export).collect()
        assert sorted(diff_rows) == sorted(
            (item, *values) for item, values in expected.items()
        )
    scans = get_file_scans(
        diff_index_items(index_v3, initial_export, final_export), "label_ct"
    )
    assert sum(scan.rows for scan in scans) == final_export.row_count


def test_deltas_support_full_replacement_and_apply_only_in_order(
    spark, folder, secret, index
):
    export = export_index(index, f"{folder}/export", token_bits=80)
    index_v2 = replace_contents(index, create_records_df(spark, {"only": "one"}))
    index_v3 = replace_contents(index_v2, create_records_df(spark, {"other": "one"}))
    write_delta(index, index_v2, f"{folder}/1-2")
    write_delta(index_v2, index_v3, f"{folder}/2-3")
    with pytest.raises(StaleVersionError):
        apply_delta(export, f"{folder}/2-3")
    current = apply_delta(apply_delta(export, f"{folder}/1-2"), f"{folder}/2-3")
    assert fetch_labels(current, secret, [*LABELS, "only", "other"]) == {"other": "one"}
    assert current.key_count == 1
    rejections = [
        try_apply_delta(current, f"{folder}/{name}") for name in ("1-2", "2-3")
    ]
    assert [returned_export for returned_export, _ in rejections] == [current, current]
    assert (
        "does not start from" in rejections[0][1]
        and "already applied" in rejections[1][1]
    )


def test_delta_between_separate_builds_is_not_treated_as_already_applied(
    spark, folder, secret
):
    old_index, new_index = (
        publish_index(
            create_records_df(spark, {name: "x"}),
            f"{folder}/{name}",
            secret,
            IndexSettings(8),
        )
        for name in ("old", "new")
    )
    write_delta(old_index, new_index, f"{folder}/delta")
    assert fetch_labels(
        apply_delta(old_index, f"{folder}/delta"), secret, ["old", "new"]
    ) == {"new": "x"}


def test_incomplete_delta_is_rejected(spark, folder, index):
    export = export_index(index, f"{folder}/export")
    write_delta(
        index,
        apply_changes(index, create_changes_df(spark, CHANGES)).index,
        f"{folder}/delta",
    )
    max(
        Path(folder).glob("delta/*/*.parquet"), key=lambda file: file.stat().st_size
    ).unlink()
    with pytest.raises(FileNotFoundError):
        apply_delta(export, f"{folder}/delta")


def test_partial_export_allows_lookups_only_in_exported_buckets(spark, folder, secret):
    full_index = publish_index(
        create_records_df(spark, LABELS), f"{folder}/whole", secret, IndexSettings(8)
    )
    required_buckets = get_required_buckets(
        token_table(create_items_df(spark, ["item3", "absent"]), secret), full_index
    )
    partial_export = export_index(
        full_index, f"{folder}/part", buckets=required_buckets
    )
    assert partial_export.key_count < full_index.key_count
    assert fetch_labels(partial_export, secret, ["item3", "absent"]) == {
        "item3": "label3"
    }
    with pytest.raises(LookupError):
        fetch_labels(partial_export, secret, LABELS)


def test_copies_respect_secret_token_width_and_compression(spark, folder, secret):
    records_df = create_records_df(spark, LABELS)
    settings = IndexSettings(8, token_bits=96)
    index = build_index(records_df, f"{folder}/index", secret, settings)
    compressed_copy = save_copy(index, f"{folder}/packed", compressed=True)
    for snapshot, codec in ((index, "UNCOMPRESSED"), (compressed_copy, "ZSTD")):
        assert {
            f.metadata.row_group(0).column(0).compression for f in _data_files(snapshot)
        } == {
            codec,
        }
    for bits in (72, 128):
        with pytest.raises(ValueError):
            export_index(index, f"{folder}/export", token_bits=bits)
    with pytest.raises(SecretMismatchError):
        diff_indexes(
            index,
            build_index(records_df, f"{folder}/other", Secret.generate(), settings),
        )
