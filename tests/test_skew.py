"""Hot key detection uses a bounded number of probes, and lookup joins return the same rows as a plain join."""

import pytest
from pyspark.sql import functions as F

from storepulse.operators.skew import (
    MAX_BROADCAST_BYTES_CONF,
    choose_split_points,
    build_hot_key_filter,
    lookup_join,
    salted_join,
)
from tests.support import get_physical_plan, collect_rows, session_settings

NO_AUTO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_skewed_rows(spark, num_rows: int):
    """Build a DataFrame in which key 0 and the null key each account for a third of the rows."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(num_rows).withColumn("key", key)


def names(spark, key_limit: int):
    return spark.range(0, key_limit, 2).select(
        F.col("id").alias("key"), F.lpad(F.hex("id"), 76, "x").alias("name")
    )


def test_hot_key_filter_matches_only_hot_keys(spark):
    skewed_df = make_skewed_rows(spark, 600_000)
    assert set(
        collect_rows(
            skewed_df.where(build_hot_key_filter(skewed_df, ["key"]))
            .select("key")
            .distinct()
        )
    ) == {(0,), (None,)}
    assert build_hot_key_filter(skewed_df, ["id"]) is None


@pytest.mark.usefixtures("large_input_plans")
def test_split_point_count_does_not_grow_with_input_size(spark):
    small_input_splits, large_input_splits = (
        len(choose_split_points(spark.range(num_rows), [], [F.col("id")]))
        for num_rows in (5_000, 500_000)
    )
    assert small_input_splits == large_input_splits


@pytest.mark.usefixtures("large_input_plans")
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    skewed_df = make_skewed_rows(spark, 900)
    lookup_df = names(spark, 900)
    assert collect_rows(
        lookup_join(skewed_df, lookup_df, ["key"], how)
    ) == collect_rows(skewed_df.join(lookup_df, ["key"], how))


def test_salting_distributes_hot_key_across_partitions(spark):
    skewed_df = make_skewed_rows(spark, 600_000)
    joined_df = salted_join(
        skewed_df, names(spark, 100), ["key"], build_hot_key_filter(skewed_df, ["key"])
    )
    with session_settings(
        spark, NO_AUTO_BROADCAST_CONFIG | {"spark.sql.adaptive.enabled": "false"}
    ):
        partition_sizes = collect_rows(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes)[0] < 100_000


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1000, True), (999, False)])
def test_lookup_table_is_broadcast_only_within_size_limit(spark, limit, is_broadcast):
    with session_settings(
        spark, NO_AUTO_BROADCAST_CONFIG | {MAX_BROADCAST_BYTES_CONF: str(limit)}
    ):
        joined_df = lookup_join(make_skewed_rows(spark, 100), names(spark, 20), ["key"])
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
