"""Streaming jobs that enforce the daily click cap. Late clicks always count towards their event date."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.times import STORE_TIMEZONE
from storepulse.operators.lateness import IN_ORDER_DELAY
from storepulse.operators.windows import Windows, count_by_pane, window_totals
from storepulse.plans import ads
from storepulse.plans.traffic import TRAILING_HOUR_WINDOWS
from storepulse.sources.log_formats import AD_CLICK
from storepulse.sources.sinks import UpsertTable, read_days
from storepulse.sources.tables import AD_CLICK_EVENTS
from storepulse.streaming.inputs import (
    for_each_log_batch,
    require_arrival_order,
    stream_table,
)
from storepulse.streaming.job import BACKLOG_OPTIONS, RunOptions, StreamJob
from storepulse.streaming.results import WindowResultSink
from storepulse.streaming.state import KeyedState

PROVINCE_SCHEMA = "province string, window_end timestamp, cnt bigint"
FIRST_WARNING_SCHEMA = (
    "user_id bigint, ad_id bigint, day date, warn_seq bigint, warn_ts timestamp"
)
BLACKLIST_SCHEMA = f"{FIRST_WARNING_SCHEMA}, dropped bigint"


def clicks_by_province(
    spark: SparkSession,
    source: str,
    output: str,
    cap: int = ads.CLICK_CAP,
    zone: str = STORE_TIMEZONE,
    windows: Windows = TRAILING_HOUR_WINDOWS,
    warn_once: bool = False,
    delay: timedelta = IN_ORDER_DELAY,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Write capped ad click counts per province and closed window to ``counts``, and warnings to ``black-user``."""
    pinned_params = {
        "cap": cap,
        "zone": zone,
        "windows": windows,
        "warn_once": warn_once,
    }
    job = StreamJob(spark, "clicks_by_province", output, options, **pinned_params)
    aggregate_panes = partial(window_totals, windows=windows, keys=["province"])
    sink = WindowResultSink(
        job, "counts", PROVINCE_SCHEMA, windows, delay, aggregate_panes
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        clicks = job.spool("clicks", ads.prepare_clicks(events, zone).drop("city"))
        numbered_clicks = job.spool(
            "numbered", _assign_click_numbers(job, clicks, batch_id)
        )
        job.append(
            ads.WARNING_OUTPUT,
            ads.build_cap_warnings(numbered_clicks, cap, warn_once),
            batch_id,
        )
        allowed_clicks = numbered_clicks.where(F.col("click_no") <= cap)
        sink.add_panes(
            count_by_pane(allowed_clicks, windows, ["province"]),
            allowed_clicks,
            batch_id,
        )

    for_each_log_batch(
        job, {AD_CLICK: source}, require_arrival_order(job, process_batch)
    )
    job.run()
    return job.read("counts", PROVINCE_SCHEMA)


def click_blacklist(
    spark: SparkSession,
    source: str,
    output: str,
    cap: int = ads.CLICK_CAP,
    zone: str = STORE_TIMEZONE,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Warn once in ``black-user`` per user, ad and day over the cap; upsert dropped-click counts into ``blacklist``."""
    job = StreamJob(spark, "click_blacklist", output, options, cap=cap, zone=zone)
    blacklist = UpsertTable(
        spark, job.path("blacklist"), BLACKLIST_SCHEMA, ads.USER_AD_DAY_KEYS, "day"
    )

    def process_batch(clicks: DataFrame, batch_id: int) -> None:
        dropped = job.spool(
            "dropped",
            _assign_click_numbers(job, clicks, batch_id).where(F.col("click_no") > cap),
        )
        first_dropped = dropped.where(F.col("click_no") == cap + 1).select(
            *ads.USER_AD_DAY_KEYS,
            F.col("seq").alias("warn_seq"),
            F.col("ts").alias("warn_ts"),
            ads.format_cap_message(cap),
        )
        job.append(ads.WARNING_OUTPUT, first_dropped, batch_id, "day")
        warnings = read_days(
            job.path(ads.WARNING_OUTPUT), FIRST_WARNING_SCHEMA, "day", dropped
        )
        dropped_counts = dropped.groupBy(*ads.USER_AD_DAY_KEYS).agg(
            (F.max("click_no") - cap).alias("dropped")
        )
        updates = warnings.join(dropped_counts, list(ads.USER_AD_DAY_KEYS))
        job.echo("blacklist", updates)
        blacklist.upsert(updates)

    events = stream_table(job, AD_CLICK_EVENTS, source).drop("province", "city")
    job.for_each_batch(
        "clicks",
        ads.prepare_clicks(events, zone),
        require_arrival_order(job, process_batch),
    )
    job.run()
    return blacklist.read()


def _assign_click_numbers(
    job: StreamJob, clicks: DataFrame, batch_id: int
) -> DataFrame:
    """Update the daily click counters and number the micro-batch's clicks, continuing from previous batches."""
    counters = KeyedState(
        job, "clicks", "user_id bigint, ad_id bigint, day date", "clicks bigint"
    )
    updated = counters.update(
        ads.count_daily_clicks(clicks), batch_id, clicks=F.sum("clicks")
    )
    return ads.number_clicks_incrementally(
        clicks, updated.select(*ads.USER_AD_DAY_KEYS, "previous.clicks").dropna()
    )
