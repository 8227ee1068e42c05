"""Tests for merging reply packages."""

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import pairs
from veiljoin.operators.replies import merge_packages
from veiljoin.storage.tables import create_literal_df

SCHEMA = (
    "package_id long, query_id long, probe_count int, "
    "slots array<struct<found: boolean, label: string>>"
)
HIT, MISS = (True, "hit"), (False, None)


def test_merge_reports_skipped_packages_and_ignores_duplicates(spark, folder):
    rows = [
        (1, 7, 2, [HIT, MISS]),
        (1, 7, 2, [HIT, MISS]),
        (2, 7, 2, [HIT]),
        (3, 7, 2, None),
    ]
    packages_df = create_literal_df(spark, rows, SCHEMA)
    merged_df = merge_packages(
        packages_df, strict=True, skipped_path=f"{folder}/skipped"
    )
    assert sorted(merged_df.collect()) == [
        (7, 0, 1, "match", "hit"),
        (7, 1, 0, "miss", None),
    ]
    reject_reasons = pairs(
        spark.read.parquet(f"{folder}/skipped"), "package_id", "reject_reason"
    )
    assert reject_reasons == {2: "wrong_slot_count", 3: "no_slots"}


def test_multiple_hits_are_flagged_as_conflict_and_fail_strict_merge(spark):
    packages_df = create_literal_df(spark, [(1, 7, 1, [HIT]), (2, 7, 1, [HIT])], SCHEMA)
    assert merge_packages(packages_df).collect() == [(7, 0, 2, "conflict", None)]
    with pytest.raises(SparkRuntimeException, match="more than one part"):
        merge_packages(packages_df, strict=True).collect()
