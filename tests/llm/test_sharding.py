from collections import Counter
from functools import reduce
from struct import pack

import numpy as np
import xxhash

from tests.llm.corpus import (
    assert_extra_columns_kept,
    create_docs_df,
    edge_case_rows,
    with_conflicting_columns,
)
from veiljoin.llm import sharding, tables
from veiljoin.llm.sharding import fisher_yates, write_shuffled_shards


def assert_balanced_and_contiguous(rows, n_shards):
    sizes = [
        len(rows) // n_shards + (shard < len(rows) % n_shards)
        for shard in range(n_shards)
    ]
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_every_permutation_is_equally_likely():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(24_000))
    assert (
        len(counts) == 24 and 880 < min(counts.values()) <= max(counts.values()) < 1120
    )


def test_order_is_random_and_depends_on_seed_not_partitioning(spark, folder):
    docs = spark.range(2003).selectExpr("id AS doc_id", "repeat('x', id % 50) AS text")

    def get_shuffled_ids(name, n_partitions, seed):
        repartitioned_df = docs.repartition(n_partitions)
        shuffled_df = write_shuffled_shards(
            repartitioned_df, f"{folder}/{name}", 16, seed, bucket_bytes=9000
        )
        rows = shuffled_df.orderBy("shard", "slot").collect()
        assert_balanced_and_contiguous(rows, 16)
        return [row.doc_id for row in rows]

    ids = get_shuffled_ids("first", 1, 7)
    assert sorted(ids) == list(range(2003))
    assert abs(np.corrcoef(ids, range(2003))[0, 1]) < 0.08
    assert 0.46 < np.mean(np.diff(ids) > 0) < 0.54
    assert get_shuffled_ids("again", 5, 7) == ids != get_shuffled_ids("other", 5, 8)


def test_order_matches_reference_two_pass_shuffle(spark, folder):
    def spark_xxhash64(*parts):
        """Hash multiple values as Spark does, using each hash as the seed for the next."""
        return reduce(lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42)

    def get_shuffle_key(doc_id, text):
        content_hash = spark_xxhash64(
            pack("<q", doc_id), text.encode(), bytes(4), bytes(4)
        )
        key = spark_xxhash64(
            pack("<q", 7), pack("<q", doc_id), pack("<Q", content_hash), bytes(8)
        )
        return key - (key >> 63 << 64)

    rows = [(n, "x" * (n % 30)) for n in range(500)]
    n_buckets = sum(len(text) + 128 for _, text in rows) // 9000 + 1
    expected = []
    for bucket in range(n_buckets):
        bucket_rows = sorted(
            (get_shuffle_key(*row), row[0])
            for row in rows
            if get_shuffle_key(*row) % n_buckets == bucket
        )
        swap_indices = np.random.default_rng([7, bucket]).integers(
            range(len(bucket_rows)), len(bucket_rows)
        )
        for i, j in enumerate(swap_indices):
            bucket_rows[i], bucket_rows[j] = bucket_rows[j], bucket_rows[i]
        expected += [doc_id for _, doc_id in bucket_rows]
    shuffled_df = write_shuffled_shards(
        create_docs_df(spark, rows), f"{folder}/out", 6, 7, bucket_bytes=9000
    )
    assert [
        row.doc_id for row in shuffled_df.orderBy("shard", "slot").collect()
    ] == expected


def test_preserves_edge_case_rows_and_distributes_duplicates_evenly(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(sharding, "_BUCKETS_PER_BLOCK", 4)
    rows = (
        edge_case_rows()
        + [(n, "text") for n in range(600)]
        + [(5, "the same row")] * 600
    )
    docs = with_conflicting_columns(create_docs_df(spark, rows)).selectExpr(
        "*", "'x' shard", "map(1, 2) m"
    )
    stored = write_shuffled_shards(
        docs, f"{folder}/shards", 8, bucket_bytes=8000
    ).collect()
    assert Counter(row[:2] for row in stored) == Counter(rows)
    assert_balanced_and_contiguous(stored, 8)
    assert_extra_columns_kept(stored)
    duplicates_per_shard = Counter(
        row.shard for row in stored if row.text == "the same row"
    )
    assert len(duplicates_per_shard) == 8 and max(duplicates_per_shard.values()) < 100


def test_fewer_rows_than_shards_and_empty_input(spark, folder):
    for size in (3, 0):
        stored = write_shuffled_shards(
            create_docs_df(spark, ["a"] * size), f"{folder}/{size}"
        ).collect()
        assert sorted((row.shard, row.slot) for row in stored) == [
            (n, 0) for n in range(size)
        ]
