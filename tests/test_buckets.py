"""Tests for hashing, bucketing, row numbering, binning and user functions on skewed data."""

import random
from bisect import bisect_left
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests import model
from tests.support import (
    assert_same_rows,
    column,
    create_items_df,
    pairs,
    physical_plan,
    get_plan_nodes,
    create_records_df,
    session_settings,
)
from veiljoin.errors import InvalidRecordsError
from veiljoin.operators import binning, buckets, pages, user_functions
from veiljoin.operators.audits import collision_report
from veiljoin.operators.records import validate_records
from veiljoin.queries.records import map_buckets
from veiljoin.sources.bucket_folders import BucketTree, write_buckets
from veiljoin.storage.tables import create_literal_df

ITEMS = ["hot"] * 3000 + [f"item{i}" for i in range(1500)]


@pytest.fixture(scope="module")
def records(spark):
    return create_records_df(
        spark, [(item, None) for item in random.Random(0).sample(ITEMS, len(ITEMS))]
    )


def test_digest_is_16_byte_blake2b(spark):
    hashed_df = buckets.assign_buckets(
        create_items_df(spark, ["item", "", None]), prefix_len=3
    )
    assert hashed_df.collect() == [("item", "7c5c10f0934f2cdaaa9adf86cb961a74", "7c5")]


def test_strict_validation_fails_on_any_rejected_record(spark):
    assert (
        validate_records(create_records_df(spark, {" ": None}), 1, strict=True).count()
        == 1
    )
    with pytest.raises(InvalidRecordsError, match="label_too_long"):
        validate_records(create_records_df(spark, {"a": "\u00e9"}), 1, strict=True)


@pytest.mark.parametrize("pick", ["", "0g", "0' OR '1", 256, -1])
def test_filter_buckets_rejects_invalid_selector(records, pick):
    with pytest.raises(ValueError):
        buckets.filter_buckets(records, [pick])


def _stored_keys(files):
    return [
        (row["hash_item"], row["seq"])
        for f in files
        for row in pq.read_table(f).to_pylist()
    ]


def test_skewed_bucket_is_written_by_multiple_tasks_and_stays_sorted(records, folder):
    write_buckets(records, f"{folder}/out", prefix_len=1)
    assert (
        len(list(Path(folder).glob(f"out/bucket={model.digest('hot')[0]}/*.parquet")))
        > 1
    )
    keys = _stored_keys(sorted(Path(folder).glob("out/*/*.parquet")))
    assert keys == sorted(keys) and len(keys) == len(ITEMS)


def test_sort_by_digest_sorts_globally_and_splits_hot_key_across_files(
    spark, records, folder
):
    # AQE coalesces range partitions of a few kilobytes. Disable that to mimic realistic sizes.
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sorted_df = buckets.sort_by_digest(records, f"{folder}/out")
    files = sorted(Path(folder).glob("out/*.parquet"))
    assert max(pq.read_metadata(file).num_rows for file in files) < 1500
    keys = _stored_keys(files)
    assert keys == sorted(keys)
    assert pairs(sorted_df, "seq", "position") == {
        seq: rank for rank, (_, seq) in enumerate(keys, 1)
    }


def test_first_by_digest_hashes_once_for_both_sort_orders(spark, records):
    rows = [(model.digest(row.item), row.seq) for row in records.collect()]
    sorted_rows = {
        "asc": sorted(rows),
        "desc": sorted(rows, key=lambda row: (-int(row[0], 16), row[1])),
    }
    expected = [
        (order, rank, seq)
        for order in sorted_rows
        for rank, (_, seq) in enumerate(sorted_rows[order][:2000], 1)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        preview_df = buckets.first_by_digest(records.coalesce(1), 2000)
        assert physical_plan(preview_df).count("ArrowEvalPython") == 1
        assert_same_rows(
            preview_df.select("direction", "position", "seq").collect(), expected
        )


def test_pack_pages_fills_pages_in_digest_order(records):
    expected = [
        (item, bucket, *divmod(position, 7))
        for bucket, items in model.group_by(
            set(ITEMS), lambda item: model.digest(item)[0]
        ).items()
        for position, item in enumerate(sorted(items, key=model.digest))
    ]
    assert_same_rows(pages.pack_pages(records, 7, prefix_len=1).collect(), expected)


@pytest.mark.parametrize("capacity", [1, 100])
def test_adaptive_buckets_split_to_required_depth(records, capacity):
    expected = list(
        model.split_until_fit([model.digest(item) for item in ITEMS], capacity)
    )
    prefixes = buckets.adaptive_prefixes(records, capacity)
    assert_same_rows(
        buckets.adaptive_bucket_loads(prefixes, capacity).collect(), expected
    )
    counts_df = (
        buckets.assign_adaptive_buckets(records, prefixes).groupBy("prefix").count()
    )
    assert_same_rows(counts_df.collect(), [row[:2] for row in expected])
    assert capacity > 1 or max(len(prefix) for prefix, *_ in expected) > 4


@pytest.mark.parametrize("folder_levels", [1, 2])
def test_bucket_tree_reads_any_node_by_path(spark, folder, folder_levels):
    items = ITEMS[2990:3060]
    tree = BucketTree.write(
        create_items_df(spark, items), f"{folder}/tree", 3, folder_levels
    )
    digest = model.digest("hot")
    for node in ("", digest[:2], f"{digest[:2]}/{digest[2:4]}/{digest[4:6]}", "1d/01"):
        expected = [
            item
            for item in items
            if model.digest(item).startswith(node.replace("/", ""))
        ]
        assert sorted(column(tree.read(node), "item")) == sorted(expected)
    with pytest.raises(ValueError):
        tree.read("abc")


def test_collisions_at_small_bit_widths_match_brute_force(spark, records):
    probe_items = {f"item{i}" for i in range(1400, 2400)}
    widths = (8, 12, 16, 20, 128)
    for selected_widths in (widths, widths[2:]):
        report = collision_report(
            records, create_items_df(spark, probe_items), selected_widths
        ).collect()
        assert_same_rows(
            report,
            [
                model.compute_collision_stats(set(ITEMS), probe_items, bits)
                for bits in selected_widths
            ],
        )
        assert sum(row.false_matches for row in report) > 0


def test_collision_report_does_not_explode_items_by_width(spark):
    sender_items, probe_items = (
        {f"item{n}" for n in range(*bounds)}
        for bounds in [(300_000,), (295_000, 310_000)]
    )
    widths = (12, 16, 24, 24, 128)
    report_df = collision_report(
        create_items_df(spark, sender_items),
        create_items_df(spark, probe_items),
        widths,
    )
    row_metrics = [
        node.metrics().get("numOutputRows") for node, _ in get_plan_nodes(report_df)
    ]
    assert (
        max(metric.get().value() for metric in row_metrics if metric.isDefined())
        <= 315_000
    )
    assert_same_rows(
        report_df.collect(),
        [
            model.compute_collision_stats(sender_items, probe_items, bits)
            for bits in widths
        ],
    )


def test_equal_width_bins_assign_constant_values_to_first_bin(spark):
    df = create_literal_df(spark, [(5.0,), (5.0,), (None,)], "x double")
    counts = pairs(binning.equal_width_bins(df, "x", 3), "bin", "row_count")
    assert counts == {0: 2, 1: 0, 2: 0}


def test_supervised_bins_recover_known_thresholds_and_predict_holdout_rows(spark):
    rng = random.Random(1)
    points = [rng.uniform(0, 100) for _ in range(12_000)]
    rows = [(x, rng.random() < (0.9 if 30 < x <= 70 else 0.1)) for x in points]
    train_df = create_literal_df(spark, rows[:8000], "x double, y boolean")
    holdout_rows = rows[8000:]

    bounds = binning.supervised_bounds(train_df, "x", F.col("y"))
    assert bounds == pytest.approx([30, 70, 100], abs=1.5)
    bins = binning.count_in_bins(train_df, "x", bounds, hits=F.count_if("y")).collect()
    predictions = [row.hits * 2 > row.row_count for row in sorted(bins)]
    correct_count = sum(
        predictions[bisect_left(bounds[:-1], x)] == y for x, y in holdout_rows
    )
    assert correct_count / len(holdout_rows) > 0.87


@pytest.mark.parametrize("seed", range(4))
def test_target_independent_of_feature_produces_single_bin(spark, seed):
    df = spark.range(100_000).selectExpr(
        "double(id) AS x", f"pmod(hash(id, {seed}), 3) = 0 AS y"
    )
    assert binning.supervised_bounds(df, "x", F.col("y")) == [99_999]


@pytest.mark.parametrize("in_halves", [False, True])
def test_map_buckets_finalizes_each_bucket_once_with_all_records(records, in_halves):
    def aggregate_partial(bucket, batch):
        assert batch.column_names == ["item", "label", "seq"]
        partition_id = TaskContext.get().partitionId()
        return pa.table({"seqs": [batch["seq"].to_pylist()], "task": [partition_id]})

    def aggregate_final(bucket, batches):
        rows = [row for batch in batches for row in batch.to_pylist()]
        seqs = sorted(seq for row in rows for seq in row.get("seqs") or [row["seq"]])
        yield {
            "bucket": bucket,
            "seqs": seqs,
            "tasks": len({row.get("task") for row in rows}),
        }

    partial_kwargs = (
        {"partial": aggregate_partial, "partial_schema": "seqs array<long>, task int"}
        if in_halves
        else {}
    )
    schema = "bucket string, seqs array<long>, tasks int"
    result = user_functions.map_buckets(
        records, aggregate_final, schema, prefix_len=1, **partial_kwargs
    ).collect()
    expected = model.group_by(
        records.collect(), lambda row: model.digest(row.item)[0]
    ).items()
    assert_same_rows(
        [r[:2] for r in result], [(b, sorted(r.seq for r in v)) for b, v in expected]
    )
    assert (max(result, key=lambda row: len(row.seqs)).tasks > 1) == in_halves


def test_bucket_profile_deduplicates_items_across_batches(spark, odd_dir):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        model.verify("map_buckets", map_buckets(spark, odd_dir).toArrow(), odd_dir)


def test_filter_rows_returns_matching_rows_unchanged(records):
    filtered_df = user_functions.filter_rows(
        records, lambda row: row["item"].endswith("99")
    )
    assert_same_rows(filtered_df.collect(), records.where("item LIKE '%99'").collect())
