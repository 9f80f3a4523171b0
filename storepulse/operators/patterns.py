"""Per-key event pattern matching and sessionization. ``ts`` is the event time and ``seq`` is the arrival order."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.times import to_micros, micros_between, period_index
from storepulse.operators.sequences import KeyedSequences

ARRIVAL_ORDER_COLUMNS = ("seq",)
EVENT_TIME_ORDER_COLUMNS = ("ts", "seq")


def find_consecutive_matches(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    condition: Column,
    length: int,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Find every run of ``length`` consecutive events per key that satisfy ``condition``. Runs may overlap.

    Any non-matching event breaks a run. Returns the keys, the last event's ``seq``, ``first_ts``, ``last_ts`` and
    the array ``run``, which holds the ``seq``, ``ts`` and ``extra_cols`` of each event in order.
    """
    if length < 1:
        raise ValueError("a run has at least one event")
    event_cols = ["seq", "ts", *extra_cols, "matches"]
    flagged = events.select(*keys, "seq", "ts", *extra_cols, condition.alias("matches"))
    lag_offsets = {f"back_{lag}": -lag for lag in range(length - 1, 0, -1)}
    runs = (
        KeyedSequences.of(flagged, keys, order_by)
        .neighbours(event_cols, **lag_offsets)
        .rows()
    )
    run_events = [*map(F.col, lag_offsets), F.struct(*event_cols)]
    for event in run_events:
        runs = runs.where(event["matches"])
    return runs.select(
        *keys,
        F.array(*run_events).alias("run"),
        "seq",
        run_events[0]["ts"].alias("first_ts"),
        F.col("ts").alias("last_ts"),
    )


def match_followed_by(
    events: DataFrame,
    keys: Sequence[str],
    first: Column,
    then: Column,
    within: timedelta,
) -> DataFrame:
    """For each event matching ``first``, find the timestamp of the key's next event matching ``then``.

    Returns the keys, ``seq``, ``ts`` and ``followed_ts``, which is null unless that event occurs less than
    ``within`` later. Intervening events are skipped, and several events can match the same following event.
    """
    candidates = events.where(first | then).select(
        *keys, "seq", "ts", first.alias("is_first"), then.alias("is_then")
    )
    is_within_limit = micros_between("ts", "next_ts") < to_micros(within)
    return (
        KeyedSequences.of(candidates, keys, EVENT_TIME_ORDER_COLUMNS)
        .following("next_ts", F.min, F.when(F.col("is_then"), F.col("ts")))
        .rows()
        .where("is_first")
        .select(
            *keys,
            "seq",
            "ts",
            F.when(is_within_limit, F.col("next_ts")).alias("followed_ts"),
        )
    )


def build_partial_sessions(
    events: DataFrame, key: str, gap: timedelta, **aggregations: Column
) -> DataFrame:
    """Pre-aggregate each key's events into time buckets of length ``gap``; events in a bucket always share a session.

    Even a hot key contributes at most one partial session per bucket to :func:`merge_sessions`.
    """
    return (
        events.groupBy(key, period_index("ts", gap).alias("period"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .drop("period")
    )


def merge_sessions(partial_sessions: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge each key's partial sessions that are at most ``gap`` apart, and sum their metrics."""
    metric_cols = [
        name
        for name in partial_sessions.columns
        if name not in (key, "first_ts", "last_ts")
    ]
    window_duration_us = micros_between("first_ts", "last_ts") + to_micros(gap)
    window_duration = F.make_interval(
        secs=window_duration_us.cast("decimal(18, 0)") / 1_000_000
    )
    return (
        partial_sessions.groupBy(key, F.session_window("first_ts", window_duration))
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *(F.sum(name).alias(name) for name in metric_cols),
        )
        .drop("session_window")
    )
