"""Building, probing and updating a stored membership filter of the sender's items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veiljoin.operators.membership import MembershipFilter, estimate_distinct_items
from veiljoin.queries.tables import load, union_all
from veiljoin.storage.scratch import scratch_path


def _load_items(
    spark: SparkSession, data_dir: str, table: str, where: str = "true"
) -> DataFrame:
    return load(spark, data_dir, table).where(where).select("item")


def _with_exact_membership(
    results: DataFrame, flag_col: str, items: DataFrame
) -> DataFrame:
    """Add a boolean column for exact membership in ``items`` to the filter's results."""
    flagged = results.join(
        items.distinct().withColumn(flag_col, F.lit(True)), "item", "left"
    )
    return flagged.fillna({flag_col: False}).select("item", flag_col, "maybe")


def membership_filter_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the filter, incrementally add new items from upserts, and test every known item."""
    members = _load_items(spark, data_dir, "sender_records")
    upserts = _load_items(spark, data_dir, "sender_changes", "op = 'upsert'")
    path = scratch_path(spark, "filter")
    expected_items = estimate_distinct_items(union_all(members, upserts))
    MembershipFilter.build(members, path, expected_items=expected_items)
    new_items = upserts.distinct().join(members.distinct(), "item", "left_anti")
    MembershipFilter.open(spark, path).add(new_items, members=None)

    all_items = union_all(members, _load_items(spark, data_dir, "sender_changes"))
    results = MembershipFilter.open(spark, path).test(all_items)
    return _with_exact_membership(results, "member", union_all(members, upserts))


def membership_filter_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out probe items that are definitely absent, then verify the candidates exactly."""
    members = _load_items(spark, data_dir, "sender_records")
    path = scratch_path(spark, "filter")
    MembershipFilter.build(members, path)
    return MembershipFilter.open(spark, path).confirm(
        _load_items(spark, data_dir, "probes"), members
    )


def membership_filter_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log's removals to the filter, then test every original member."""
    members = _load_items(spark, data_dir, "sender_records")
    path = scratch_path(spark, "filter")
    removals = _load_items(spark, data_dir, "sender_changes", "op = 'remove'")
    MembershipFilter.build(members, path).remove(removals, members)
    return _with_exact_membership(
        MembershipFilter.open(spark, path).test(members), "removed", removals
    )
