"""Sliding-window aggregates whose shuffle size does not grow with the number of windows per event.

Spark's ``window(ts, size, slide)`` copies every event into each of its windows before aggregating, which is
720 copies for a one-hour window with a five-second slide. This module aggregates in three stages instead:

* **panes**: events of a key that fall in the same windows, aggregated to one row. Windows are indexed by their
  end time, and a pane stores its inclusive range as ``first_window`` and ``last_window``.
* **spans**: ranges of consecutive windows over which a key's totals are constant, computed with a running sum.
* **windows**: one row per window, exploded from the spans without another shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.times import (
    floor_div,
    to_micros,
    period_end,
    period_index,
    add_duration,
)

WINDOW_RANGE_COLUMNS = ("first_window", "last_window")
WINDOW_RANGE_SCHEMA = "first_window bigint, last_window bigint"

# Running sums restart after this many window lengths, which bounds the rows per key that one task processes.
_WINDOW_LENGTHS_PER_BLOCK = 8


@dataclass(frozen=True)
class Windows:
    """Sliding windows ``[end - size, end)`` that end at multiples of ``slide`` since the epoch."""

    size: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.size:
            raise ValueError(
                "a window's slide must be positive and no longer than its size"
            )

    @property
    def per_event(self) -> int:
        """The maximum number of windows that contain a single event."""
        return -(-self.size // self.slide)

    def first(self, ts: Column | str) -> Column:
        """Return the index of the first window that ends after ``ts``."""
        return period_index(ts, self.slide) + 1

    def first_after(self, epoch_us: int) -> int:
        """Return the same index as :meth:`first`, for a scalar timestamp in epoch microseconds."""
        return epoch_us // to_micros(self.slide) + 1

    def last(self, ts: Column | str) -> Column:
        """Return the index of the last window that contains ``ts``."""
        return period_index(add_duration(ts, self.size), self.slide)

    def end(self, window_index: Column) -> Column:
        """Return the exclusive end timestamp of the window with the given index."""
        return F.timestamp_micros(window_index * to_micros(self.slide))

    def assign(self, events: DataFrame) -> DataFrame:
        """Add the indexes of the first and last window that contain each event's ``ts``."""
        return events.withColumns(
            {"first_window": self.first("ts"), "last_window": self.last("ts")}
        )


def count_by_pane(
    events: DataFrame, windows: Windows, keys: Sequence[str]
) -> DataFrame:
    """Count events per key and pane, as ``cnt``."""
    return (
        windows.assign(events)
        .groupBy(*keys, *WINDOW_RANGE_COLUMNS)
        .agg(F.count("*").alias("cnt"))
    )


def sum_into_spans(
    panes: DataFrame,
    windows: Windows,
    keys: Sequence[str],
    measures: Sequence[str] = ("cnt",),
) -> DataFrame:
    """Sum the overlapping panes of each key into non-overlapping spans.

    A pane's measures are added to the running total at its first window and subtracted after its last. They must be
    non-negative integers; spans in which all measures are zero are dropped.
    """
    block_length = windows.per_event * _WINDOW_LENGTHS_PER_BLOCK
    first_window = F.col("first_window")
    last_window = F.col("last_window")
    first_block = floor_div(first_window, block_length)
    last_block = floor_div(last_window, block_length)

    def make_delta(block: Column, window_index: Column, sign: int) -> Column:
        return F.struct(
            block.alias("block"), window_index.alias("at"), F.lit(sign).alias("sign")
        )

    start_delta = make_delta(first_block, first_window, 1)
    end_delta = make_delta(last_block, last_window + 1, -1)
    block_boundary = last_block * block_length
    boundary_deltas = make_delta(first_block, block_boundary, -1), make_delta(
        last_block, block_boundary, 1
    )
    deltas = F.when(
        first_block == last_block, F.array(start_delta, end_delta)
    ).otherwise(F.array(start_delta, *boundary_deltas, end_delta))

    block_window = Window.partitionBy(*keys, "block").orderBy("at")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        panes.select(*keys, *measures, F.inline(deltas))
        .select(
            *keys,
            F.col("at").alias("first_window"),
            (F.lead("at").over(block_window) - 1).alias("last_window"),
            *(
                F.sum(F.col(name) * F.col("sign")).over(cumulative_window).alias(name)
                for name in measures
            ),
        )
        .where(
            (first_window <= last_window) & (sum(F.col(name) for name in measures) > 0)
        )
    )


def explode_windows(spans: DataFrame, windows: Windows) -> DataFrame:
    """Explode each span or pane into one row per window, identified by ``window_end``."""
    return (
        spans.withColumn("window_end", F.explode(F.sequence(*WINDOW_RANGE_COLUMNS)))
        .withColumn("window_end", windows.end(F.col("window_end")))
        .drop(*WINDOW_RANGE_COLUMNS)
    )


def window_totals(panes: DataFrame, windows: Windows, keys: Sequence[str]) -> DataFrame:
    """Sum pane counts into ``(*keys, window_end, cnt)``, with one row per key and non-empty window."""
    return explode_windows(sum_into_spans(panes, windows, keys), windows).select(
        *keys, "window_end", "cnt"
    )


def count_by_tumbling_window(
    events: DataFrame, size: timedelta, keys: Sequence[Column | str] = ()
) -> DataFrame:
    """Count events per key and tumbling window, as ``(*keys, window_end, cnt)``."""
    timestamped_events = events.where(F.col("ts").isNotNull())
    return timestamped_events.groupBy(
        *keys, period_end("ts", size).alias("window_end")
    ).agg(F.count("*").alias("cnt"))


def count_by_sliding_window(
    events: DataFrame, windows: Windows, keys: Sequence[str] = ()
) -> DataFrame:
    """Count events per key and sliding window, as ``(*keys, window_end, cnt)``."""
    return window_totals(count_by_pane(events, windows, keys), windows, keys)


def roll_up_spans(
    spans: DataFrame, windows: Windows, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Roll up finer-grained spans by summing each measure expression per ``keys`` and window."""
    span_totals = spans.groupBy(*keys, *WINDOW_RANGE_COLUMNS).agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    return (
        explode_windows(span_totals, windows)
        .groupBy(*keys, "window_end")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def count_distinct_by_sliding_window(
    events: DataFrame, windows: Windows, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact distinct count of non-null ``value_col`` values, as ``(*keys, window_end, cnt)``."""
    group_cols = [*keys, value_col]
    panes = count_by_pane(
        events.where(F.col(value_col).isNotNull()), windows, group_cols
    )
    return roll_up_spans(
        sum_into_spans(panes, windows, group_cols), windows, keys, cnt=F.lit(1)
    )
