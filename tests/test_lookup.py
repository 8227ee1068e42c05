"""End-to-end tests for private lookups and intersections."""

import struct
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.model import digest
from tests.support import (
    column,
    create_items_df,
    pairs,
    physical_plan,
    create_records_df,
)
from veiljoin import IndexSettings, Secret, look_up, matches, misses, publish_index
from veiljoin.errors import SecretMismatchError
from veiljoin.operators.records import latest_per_item
from veiljoin.operators.tokens import tokenize
from veiljoin.plans import lookups
from veiljoin.plans.lookups import (
    exchange_tokens,
    lookup_values,
    private_intersect,
    private_lookup,
)
from veiljoin.plans.shards import SHARD_SETTINGS
from veiljoin.sources.memory import probes_from_memory
from veiljoin.storage.tables import create_literal_df

LABELS = {f"item{i}": f"label{i}" for i in range(400)}


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    secret = Secret.generate()
    path = str(tmp_path_factory.mktemp("published"))
    return (
        publish_index(create_records_df(spark, LABELS), path, secret, SHARD_SETTINGS),
        secret,
    )


def test_lookup_unpads_labels_and_distinguishes_item_from_its_digest(spark):
    labels = {"item": "9 letters", digest("item"): "ten bytes!", "other": "0012"}
    probes_df = create_items_df(spark, [*labels, "unknown", "Item"])
    assert (
        pairs(
            private_lookup(create_records_df(spark, labels), probes_df, label_width=10)
        )
        == labels
    )


@pytest.mark.parametrize(
    ("held", "asked", "hits"),
    [
        (0, 0, 0),
        (0, 1, 0),
        (1, 0, 0),
        (1, 1, 1),
        (10, 5, 2),
        (500, 100, 100),
        (4000, 1000, 999),
    ],
)
def test_binary_lookup_returns_exact_intersection(
    spark, folder, secret, held, asked, hits
):
    labels = {
        struct.pack("<qq", n, n): bytes((n + offset) % 256 for offset in range(10))
        for n in range(held)
    }
    probe_items = [struct.pack("<qq", n, n if n < hits else ~n) for n in range(asked)]
    records_df = create_literal_df(
        spark, list(labels.items()), "item binary, label binary"
    )
    index = publish_index(records_df, folder, secret, IndexSettings(label_width=10))
    tokens_df = exchange_tokens(
        create_literal_df(spark, [(item,) for item in probe_items], "item binary"),
        secret,
    )
    assert pairs(matches(tokens_df, index, binary=True)) == {
        item: labels[item] for item in probe_items[:hits]
    }
    assert sorted(column(misses(tokens_df, index), "item")) == sorted(
        probe_items[hits:]
    )


def test_tokens_from_different_secret_raise_instead_of_returning_misses(
    spark, published
):
    index, _ = published
    stale_df = exchange_tokens(create_items_df(spark, ["item1"]), Secret.generate())
    for tokens_df in (stale_df, spark.read.parquet(*stale_df.inputFiles())):
        with pytest.raises(SecretMismatchError):
            misses(tokens_df, index)
    assert column(look_up(stale_df, index, allow_stale=True), "found") == [False]


def test_numeric_items_match_their_decimal_strings(spark):
    sender_df = spark.range(5, 9).withColumnRenamed("id", "item")
    assert column(
        private_intersect(sender_df, create_items_df(spark, ["7", "007", "9"])), "item"
    ) == ["7"]


def test_typed_values_round_trip_through_label_encoding(spark):
    schema = "key long, cost decimal(9, 3), day date, tags array<string>, note string, zero double"
    rows = [(1, Decimal("1.500"), date(2025, 3, 3), ["a", None], "nul\0kept", -0.0)]
    rows += [(2, None, None, None, None, None)]
    source_df = create_literal_df(spark, rows, schema)
    result_df = lookup_values(
        source_df, "key", source_df.columns[1:], create_items_df(spark, ["1", "2", "3"])
    )
    assert repr(sorted(map(tuple, result_df.collect()))) == repr(
        [(str(k), *rest) for k, *rest in rows]
    )


@pytest.mark.parametrize(
    "wrap",
    [
        list,
        tuple,
        np.array,
        pd.Series,
        pa.array,
        lambda items: pd.DataFrame({"item": items}),
    ]
    + [
        lambda items: pa.table({"item": items}),
        lambda items: [{"item": item} for item in items],
    ],
)
def test_probes_from_memory_accepts_supported_containers(spark, wrap):
    items = ["007", "N/A", "007"]
    assert probes_from_memory(spark, wrap(items)).collect() == list(enumerate(items))
    empty_df = probes_from_memory(spark, wrap([]))
    assert (
        empty_df.dtypes == [("position", "int"), ("item", "string")]
        and empty_df.count() == 0
    )


def test_lookup_items_returns_one_row_per_position_and_handles_empty_input(published):
    index, secret = published
    result_df = lookups.lookup_items(
        ["item1", None, "item1"], index, lookups.local_exchange(secret)
    )
    hit = ("item1", True, "label1")
    assert sorted(result_df.collect()) == [(0, *hit), (1, None, False, None), (2, *hit)]
    assert (
        lookups.lookup_items([], index, lookups.local_exchange(secret)).collect() == []
    )


def test_unlabeled_items_are_deduplicated_without_sort(spark):
    assert "Sort" not in physical_plan(latest_per_item(create_items_df(spark, LABELS)))


def test_query_plan_has_single_oprf_udf_and_does_not_leak_secret(spark, secret):
    tokenized_df = tokenize(create_records_df(spark, LABELS), secret)
    joined_df = tokenized_df.join(
        create_literal_df(spark, [(b"t",)], "token binary"), "token"
    )
    assert physical_plan(joined_df).count("ArrowEvalPython") == 1
    plans = joined_df._jdf.queryExecution().toString().lower()
    assert secret.seed.hex()[:16] not in plans
