"""Validate sketch estimates, bitmap counts and salted aggregations against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storepulse.functions.bits import bit_offset
from storepulse.operators.sketches import (
    build_bloom_filters,
    find_frequent_items,
    probe_bloom_filters,
)
from storepulse.plans.traffic import count_bitmap_visitors
from storepulse.queries import (
    items,
    items_sql,
    orders,
    orders_sql,
    traffic,
    traffic_sql,
)
from storepulse.sources.tables import SHOP_EVENTS
from tests.support import (
    assert_matches_sql,
    run_duckdb_query,
    make_df,
    numbered,
    collect_rows,
)


@pytest.fixture(params=["large_sample_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_bit_offsets(spark):
    ids_df = make_df(spark, "id bigint", [(7,), (-9223372036854775807,), (1386072,)])
    assert collect_rows(ids_df.select(bit_offset(F.col("id")))) == Counter(
        [(55,), (264402397,), (506989027,)]
    )


def test_bitmap_counts_colliding_users_once(spark):
    views_df = make_df(
        spark,
        SHOP_EVENTS.schema,
        numbered((user, 1, 1, "pv", 0) for user in (1386072, 3000800, 7)),
    )
    assert collect_rows(count_bitmap_visitors(views_df), "cnt") == Counter([(2,)])


def test_small_bitmap_saturates(spark):
    views_df = make_df(
        spark,
        SHOP_EVENTS.schema,
        numbered((user, 1, 1, "pv", 0) for user in range(5000)),
    )
    assert collect_rows(count_bitmap_visitors(views_df, size_log2=7), "cnt") == Counter(
        [(128,)]
    )


def test_salted_partial_counts_sum_to_hourly_views(spark, data_dir):
    partials_df = traffic.pv_salted_partials(spark, data_dir)
    assert set(collect_rows(partials_df, "salt")) == {(salt,) for salt in range(10)}
    totals_df = partials_df.groupBy(F.lit("pv").alias("metric"), "window_end").agg(
        F.sum("cnt").alias("cnt")
    )
    assert_matches_sql(totals_df, traffic_sql.HOURLY_VIEWS, data_dir)


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    estimates = {
        (row.day, row.item_id): row
        for row in items.heavy_hitter_items(spark, data_dir).collect()
    }
    for day, item, views, day_views in run_duckdb_query(
        data_dir, items_sql.EXACT_DAILY_ITEM_VIEWS
    ):
        if row := estimates.pop((day, item), None):
            assert views >= 0.004 * day_views
            assert abs(row.est_views - views) <= 0.001 * day_views
            assert row.day_views == day_views
        else:
            assert views < 0.005 * day_views
    assert not estimates


def test_finds_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    item = F.when(bucket < 5, -1).when(bucket < 8, -2).otherwise(F.col("id"))
    df = spark.range(1_000_000).select(F.lit(0).alias("group"), item.alias("item"))
    (heavy_hitter,) = find_frequent_items(
        df, "group", "item", share=0.005, error=0.001
    ).collect()
    assert heavy_hitter.item == -1
    assert abs(heavy_hitter.estimate - 5000) <= 1000


def test_latency_quantiles_are_within_rank_error(spark, data_dir):
    estimates = {
        row.day: row for row in orders.pay_latency_quantiles(spark, data_dir).collect()
    }
    latencies_by_day = dict(run_duckdb_query(data_dir, orders_sql.SORTED_LATENCIES))
    assert estimates.keys() == latencies_by_day.keys()
    for day, latencies in latencies_by_day.items():
        row, n = estimates[day], len(latencies)
        assert row.n_orders == n
        for quantile, value in ((0.5, row.p50_s), (0.9, row.p90_s), (0.99, row.p99_s)):
            ranks = range(
                bisect_left(latencies, value) + 1, bisect_right(latencies, value) + 1
            )
            assert any(abs(rank - quantile * n) <= 0.002 * n + 1 for rank in ranks)


def test_merged_sketches_approximate_daily_and_weekly_visitors(spark, data_dir):
    estimates = {
        row.day: row for row in traffic.uv_sketch_rollup(spark, data_dir).collect()
    }
    for day, hours, day_visitors, week_visitors in run_duckdb_query(
        data_dir, traffic_sql.EXACT_DAY_AND_WEEK_VISITORS
    ):
        row = estimates.pop(day)
        assert row.n_hours == hours
        assert row.day_visitors == pytest.approx(day_visitors, rel=0.03)
        assert row.week_visitors == pytest.approx(week_visitors, rel=0.03)
    assert not estimates


def test_sliding_window_sketches_approximate_visitors(spark, data_dir):
    estimates_df = traffic.uv_approx_sliding(spark, data_dir).withColumn(
        "window_end", F.unix_micros("window_end")
    )
    estimates = {
        (end, category): (views, visitors)
        for end, category, views, visitors in collect_rows(estimates_df)
    }
    exact_sql = f"SELECT * REPLACE (epoch_us(window_end) AS window_end) FROM ({traffic_sql.EXACT_CATEGORY_VISITORS})"
    for end, category, views, visitors in run_duckdb_query(data_dir, exact_sql):
        actual_views, estimated_visitors = estimates.pop((end, category))
        assert actual_views == views
        assert abs(estimated_visitors - visitors) <= 0.05 * visitors + 1
    assert not estimates


def test_returning_visitors_are_within_false_positive_bound(spark, data_dir, tmp_path):
    estimates = {
        row.day: row
        for row in traffic.returning_visitors_filter(
            spark, data_dir, str(tmp_path)
        ).collect()
    }
    for day, visitors, returning in run_duckdb_query(
        data_dir, traffic_sql.EXACT_RETURNING_VISITORS
    ):
        row = estimates.pop(day)
        assert row.visitors == visitors
        assert (
            returning
            <= row.returning_est
            <= returning + 0.02 * (visitors - returning) + 1
        )
    assert not estimates
    assert "user_id" not in spark.read.parquet(f"{tmp_path}/daily-filters").columns


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark):
    filters_df = build_bloom_filters(
        spark.range(50_000).withColumn("group", F.lit(0)), "group", "id"
    )
    candidates_df = spark.range(100_000).withColumn("group", F.explode(F.lit([0, 1])))
    positives_df = probe_bloom_filters(candidates_df, filters_df, "group", "id").where(
        "is_member"
    )
    positive_counts = collect_rows(positives_df.select("group", F.col("id") < 50_000))
    assert positive_counts.pop((0, True)) == 50_000
    assert positive_counts.pop((0, False)) < 150
    assert not positive_counts
