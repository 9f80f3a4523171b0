"""Streaming jobs that count app promotion events."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.lateness import IN_ORDER_DELAY
from storepulse.operators.windows import Windows, count_by_pane, window_totals
from storepulse.plans.marketing import (
    CHANNEL_KEYS,
    PROMO_WINDOWS,
    label_as_total,
    exclude_uninstalls,
)
from storepulse.sources.tables import PROMO_EVENTS
from storepulse.streaming.inputs import stream_table
from storepulse.streaming.job import BACKLOG_OPTIONS, RunOptions, StreamJob
from storepulse.streaming.results import WindowResultSink

COUNT_SCHEMA = "channel string, behavior string, window_end timestamp, cnt bigint"


def promotions_by_channel(
    spark: SparkSession,
    source: str,
    output: str,
    windows: Windows = PROMO_WINDOWS,
    delay: timedelta = IN_ORDER_DELAY,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Write promotion event counts per channel, behaviour and closed window to ``counts``, excluding uninstalls."""
    job = StreamJob(spark, "promotions_by_channel", output, options, windows=windows)
    return _count_per_window(job, _stream_promo_events(job, source), windows, delay)


def promotion_totals(
    spark: SparkSession,
    source: str,
    output: str,
    windows: Windows = PROMO_WINDOWS,
    delay: timedelta = IN_ORDER_DELAY,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Write promotion event counts across all channels per closed window to ``counts``, excluding uninstalls."""
    job = StreamJob(spark, "promotion_totals", output, options, windows=windows)
    return _count_per_window(
        job, label_as_total(_stream_promo_events(job, source)), windows, delay
    )


def _stream_promo_events(job: StreamJob, source: str) -> DataFrame:
    return exclude_uninstalls(
        stream_table(job, PROMO_EVENTS, source, usable=F.col("ts").isNotNull())
    )


def _count_per_window(
    job: StreamJob, promo_events: DataFrame, windows: Windows, delay: timedelta
) -> DataFrame:
    aggregate_panes = partial(window_totals, windows=windows, keys=CHANNEL_KEYS)
    sink = WindowResultSink(
        job, "counts", COUNT_SCHEMA, windows, delay, aggregate_panes
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        sink.add_panes(count_by_pane(events, windows, CHANNEL_KEYS), events, batch_id)

    job.for_each_batch("events", promo_events, process_batch)
    job.run()
    return job.read("counts", COUNT_SCHEMA)
