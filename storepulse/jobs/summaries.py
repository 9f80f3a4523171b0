"""Stored HyperLogLog sketches and Bloom filters for estimating visitor metrics without rereading events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.times import HOUR, STORE_TIMEZONE, to_local_date, period_end
from storepulse.operators.sketches import build_bloom_filters, probe_bloom_filters
from storepulse.plans.traffic import filter_known_user_views, visitor_sketch
from storepulse.sources.sinks import cluster_by_day, write_table

_DAYS_PER_WEEK = 7


def write_hourly_sketches(
    events: DataFrame, path: str, zone: str = STORE_TIMEZONE
) -> DataFrame:
    """Write one bounded-size visitor sketch per hour, and return ``(day, window_end, sketch)`` read back from storage."""
    views_by_hour = filter_known_user_views(events).groupBy(
        to_local_date("ts", zone).alias("day"),
        period_end("ts", HOUR).alias("window_end"),
    )
    return write_table(views_by_hour.agg(visitor_sketch()), path)


def estimate_visitors_from_sketches(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day unique visitors by merging hourly sketches."""
    is_same_day = F.col("days_later") == 0
    return (
        hourly_sketches.groupBy("day")
        .agg(F.count("*").alias("hours"), F.hll_union_agg("sketch").alias("sketch"))
        .withColumn("days_later", F.explode(F.lit(list(range(_DAYS_PER_WEEK)))))
        .groupBy(F.date_add("day", "days_later").alias("day"))
        .agg(
            F.max(F.when(is_same_day, F.col("hours"))).cast("int").alias("n_hours"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_visitors"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_visitors"),
        )
        .where(F.col("n_hours").isNotNull())
    )


def write_daily_bloom_filters(visitors: DataFrame, path: str) -> DataFrame:
    """Write and return one Bloom filter per day from distinct ``(day, user_id)`` rows. No user ids are stored."""
    return write_table(
        cluster_by_day(build_bloom_filters(visitors, "day", "user_id"), "day"),
        path,
        ["day"],
    )


def estimate_returning_visitors(visitors: DataFrame, filters: DataFrame) -> DataFrame:
    """Count each day's visitors and those matching the previous day's Bloom filter. There are no false negatives."""
    previous_day_filters = filters.withColumn("day", F.date_add("day", 1))
    return (
        probe_bloom_filters(visitors, previous_day_filters, "day", "user_id")
        .groupBy("day")
        .agg(
            F.count("*").alias("visitors"),
            F.count_if("is_member").alias("returning_est"),
        )
    )
