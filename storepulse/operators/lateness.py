"""Per-row watermarks computed from the arrival order ``seq``.

Spark's built-in watermark advances once per micro-batch, so which rows are late depends on batch boundaries.
These functions compare each row with all earlier arrivals, so the result depends only on the data.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.times import add_duration
from storepulse.operators.sequences import KeyedSequences
from storepulse.operators.windows import Windows

# Watermark delay for streams expected in event-time order. It keeps events with equal timestamps from being late.
IN_ORDER_DELAY = timedelta(milliseconds=1)


def with_max_prior_ts(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``latest_ts``, the maximum ``ts`` among earlier arrivals with the same keys."""
    return (
        KeyedSequences.of(events, keys, ["seq"])
        .preceding("latest_ts", F.max, F.col("ts"))
        .rows()
    )


def with_watermark(
    events: DataFrame, delay: timedelta, prior_max_ts_us: int | None = None
) -> DataFrame:
    """Add ``watermark_ts``: the maximum ``ts`` of earlier arrivals minus ``delay``, or null for the first arrival.

    ``prior_max_ts_us`` is the maximum event time, in epoch microseconds, of any input that preceded these rows.
    """
    max_ts = F.greatest(
        "latest_ts", F.timestamp_micros(F.lit(prior_max_ts_us).cast("bigint"))
    )
    return (
        with_max_prior_ts(events)
        .withColumn("watermark_ts", add_duration(max_ts, -delay))
        .drop("latest_ts")
    )


def first_open_window(windows: Windows, allowed_lateness: timedelta) -> Column:
    """Return a row's first open window, where windows stay open for ``allowed_lateness`` after they end."""
    return F.greatest(
        windows.first("ts"),
        windows.first(add_duration("watermark_ts", -allowed_lateness)),
    )


def is_too_late(windows: Windows, allowed_lateness: timedelta) -> Column:
    """Return whether all of a row's windows had closed when it arrived."""
    return first_open_window(windows, allowed_lateness) > windows.last("ts")


def count_accepted_by_pane(
    events: DataFrame, windows: Windows, key: str, allowed_lateness: timedelta
) -> DataFrame:
    """Count watermarked events per key and pane, limiting each event to the windows still open when it arrived."""
    return (
        events.where(~is_too_late(windows, allowed_lateness))
        .groupBy(
            key,
            first_open_window(windows, allowed_lateness).alias("first_window"),
            windows.last("ts").alias("last_window"),
        )
        .agg(F.count("*").alias("cnt"))
    )
