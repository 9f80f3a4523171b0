"""Profiling of out-of-order and late events, used to choose watermark delays."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.times import HOUR, to_micros, micros_between, period_end
from storepulse.operators.joins import tagged_union
from storepulse.operators.lateness import (
    IN_ORDER_DELAY,
    is_too_late,
    with_max_prior_ts,
    with_watermark,
)
from storepulse.operators.windows import Windows
from storepulse.plans.traffic import TRAILING_HOUR_WINDOWS

LAG_BUCKET_SECONDS = (1, 3, 60, 900)


def find_out_of_order_events(events: DataFrame) -> DataFrame:
    """Return events older than an earlier arrival, with their lag and whether their hourly window had closed."""
    return (
        with_max_prior_ts(events.select("seq", "ts").where(F.col("ts").isNotNull()))
        .where(F.col("ts") < F.col("latest_ts"))
        .withColumn("lag_us", micros_between("ts", "latest_ts"))
        .withColumn("hour_closed", F.col("latest_ts") >= period_end("ts", HOUR))
    )


def find_late_events(
    events: DataFrame,
    windows: Windows = TRAILING_HOUR_WINDOWS,
    watermark_delay: timedelta = IN_ORDER_DELAY,
    allowed_lateness: timedelta = timedelta(0),
) -> DataFrame:
    """Return the events that a streaming job with these settings would drop from all windows, with their watermark."""
    return with_watermark(events, watermark_delay).where(
        is_too_late(windows, allowed_lateness)
    )


def profile_event_lag(streams: dict[str, DataFrame]) -> DataFrame:
    """Build a histogram per stream of how far each event lags behind the maximum event time seen before it."""
    lag_us = F.when(
        F.col("ts").isNotNull(), F.greatest(micros_between("ts", "latest_ts"), F.lit(0))
    )
    bucket = F.when(F.col("lag_us").isNull(), "no_time").when(
        F.col("lag_us") == 0, "in_order"
    )
    for seconds in LAG_BUCKET_SECONDS:
        bucket = bucket.when(
            F.col("lag_us") <= to_micros(timedelta(seconds=seconds)), f"to_{seconds}s"
        )
    bucket = bucket.otherwise(f"over_{LAG_BUCKET_SECONDS[-1]}s")

    all_events = tagged_union(
        **{name: events.select("seq", "ts") for name, events in streams.items()}
    )
    return (
        with_max_prior_ts(all_events, ["side"])
        .withColumn("lag_us", lag_us)
        .groupBy(F.col("side").alias("stream_name"), bucket.alias("bucket"))
        .agg(F.count("*").alias("cnt"), F.max("lag_us").alias("max_lag_us"))
    )
