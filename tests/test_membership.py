"""Tests for the persisted membership filter."""

import pytest

from tests.support import column, snapshot_files, create_items_df
from veiljoin.operators import membership
from veiljoin.operators.membership import MembershipFilter


def _create_members_df(spark, start, stop):
    return spark.range(start, stop).selectExpr("'member-' || id AS item")


def test_filter_matches_reported_false_positive_rate_and_is_compact(spark, folder):
    member_filter = MembershipFilter.build(
        _create_members_df(spark, 0, 100_000), folder
    )
    assert member_filter.member_count == 100_000
    assert (
        member_filter.test(_create_members_df(spark, 0, 100_000))
        .where("NOT maybe")
        .count()
        == 0
    )
    false_positives = (
        member_filter.test(_create_members_df(spark, 100_000, 300_000))
        .where("maybe")
        .count()
    )
    assert false_positives / 200_000 == pytest.approx(
        member_filter.false_positive_rate, rel=0.3
    )
    assert member_filter.false_positive_rate < 0.002
    content = b"".join(snapshot_files(folder).values())
    assert len(content) < 4 * 100_000 and b"member-1" not in content


@pytest.mark.parametrize("max_segments", [1, 32])
def test_remove_preserves_other_members_in_same_slot(
    spark, folder, monkeypatch, max_segments
):
    monkeypatch.setattr(membership, "MAX_SEGMENTS", max_segments)
    members_df = _create_members_df(spark, 0, 200)
    overloaded_filter = MembershipFilter.build(
        members_df, folder, expected_items=8, tag_bits=4
    )
    overloaded_filter.remove(
        _create_members_df(spark, 3, 500).unionAll(_create_members_df(spark, 3, 50)),
        members_df,
    )
    reduced_filter = MembershipFilter.open(spark, folder)
    assert reduced_filter.member_count == 3
    assert all(column(reduced_filter.test(_create_members_df(spark, 0, 3)), "maybe"))
    empty_filter = reduced_filter.remove(members_df, _create_members_df(spark, 0, 3))
    assert empty_filter.member_count == 0 and not any(
        column(empty_filter.test(members_df), "maybe")
    )
    assert len(empty_filter.segments) == min(3, max_segments)


def test_member_added_twice_counts_once_and_can_be_removed(spark, folder):
    members_df = create_items_df(spark, "ab")
    additions_df = create_items_df(spark, "ac")
    extended_filter = MembershipFilter.build(
        members_df, folder, expected_items=1000
    ).add(additions_df, members_df)
    assert extended_filter.member_count == 3
    reduced_filter = extended_filter.remove(
        create_items_df(spark, "a"), members_df.union(additions_df)
    )
    assert sorted(reduced_filter.test(additions_df).collect()) == [
        ("a", False),
        ("c", True),
    ]


def test_add_does_not_modify_existing_files(spark, folder):
    MembershipFilter.build(create_items_df(spark, []), folder, expected_items=10)
    files_before = snapshot_files(folder)
    extended_filter = MembershipFilter.open(spark, folder).add(
        create_items_df(spark, ["a", "a", "", None]), None
    )
    assert files_before.items() <= snapshot_files(folder).items()
    assert extended_filter.member_count == 1 and extended_filter.test(
        create_items_df(spark, ["a"])
    ).collect() == [("a", True)]
    with pytest.raises(FileExistsError):
        MembershipFilter.build(create_items_df(spark, ["a"]), folder)
