"""Tests that the salted join matches a regular join and spreads hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, session_settings
from veiljoin.operators.skew import salted_join

SHUFFLE_ONLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module")
def sides(spark):
    key_expr = "CASE WHEN id < 4000 THEN 0 WHEN id < 5000 THEN 1 WHEN id >= 6000 THEN id END AS key"
    lookup_df = spark.range(0, 8000, 2).selectExpr("id AS key", "-id AS value")
    return spark.range(0, 8000, numPartitions=32).selectExpr("id", key_expr), lookup_df


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(sides, how):
    skewed_df, lookup_df = sides
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how, rows_per_slice=100)
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", how).collect()
    )


def test_supports_different_join_key_types_and_map_columns(sides):
    skewed_df, lookup_df = sides
    int_key_df = skewed_df.selectExpr("id", "CAST(key AS INT) AS key")
    expected = skewed_df.join(lookup_df, "key", "left").select("id", "value").collect()
    for left_df in (
        int_key_df,
        int_key_df.withColumn("tags", F.create_map("id", "key")),
    ):
        joined_df = salted_join(left_df, lookup_df, ["key"], rows_per_slice=100)
        assert_same_rows(joined_df.select("id", "value").collect(), expected)


@pytest.mark.parametrize("columns", [["id", "key"], ["key"]])
def test_hot_key_is_spread_across_partitions(spark, sides, columns):
    with session_settings(spark, SHUFFLE_ONLY):
        joined_df = salted_join(
            sides[0].select(columns), sides[1], ["key"], rows_per_slice=100
        )
        by_partition = joined_df.select(
            F.spark_partition_id().alias("task"), "value"
        ).groupBy("task")
        assert (
            max(
                row[1]
                for row in by_partition.agg(F.count("*"), F.sum("value")).collect()
            )
            < 2400
        )


def test_rejects_outer_join_that_preserves_replicated_side(sides):
    with pytest.raises(ValueError):
        salted_join(*sides, ["key"], "full_outer")
