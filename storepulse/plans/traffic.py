"""Site traffic metrics from behaviour events: page views, unique visitors and sessions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.bits import BITMAP_SIZE_LOG2, HASH_MULTIPLIER, bit_offset
from storepulse.functions.times import HOUR, STORE_TIMEZONE, to_local_date, period_end
from storepulse.operators.patterns import build_partial_sessions
from storepulse.operators.sequences import KeyedSequences
from storepulse.operators.sketches import build_bitmap_words
from storepulse.operators.windows import (
    WINDOW_RANGE_COLUMNS,
    Windows,
    explode_windows,
    count_distinct_by_sliding_window,
    count_by_tumbling_window,
)
from storepulse.sources.storage import checkpoint_to_shared_dir

VIEW = "pv"
BUY = "buy"

TRAILING_HOUR_WINDOWS = Windows(size=HOUR, slide=timedelta(minutes=5))
SESSION_GAP = timedelta(minutes=30)
BITMAP_SIZES_LOG2 = (6, 12, 18, 24, 29)

# 2^14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
SKETCH_SIZE_LOG2 = 14


def filter_views(events: DataFrame) -> DataFrame:
    """Return page views with a non-null timestamp. The ``behavior`` value must match exactly."""
    return events.where((F.col("behavior") == VIEW) & F.col("ts").isNotNull())


def filter_known_user_views(events: DataFrame) -> DataFrame:
    """Return page views with a non-null ``user_id``."""
    return filter_views(events).where(F.col("user_id").isNotNull())


def with_metric_label(counts: DataFrame, metric: str) -> DataFrame:
    """Add a metric label to per-window counts, returning ``(metric, window_end, cnt)``."""
    return counts.select(F.lit(metric).alias("metric"), "window_end", "cnt")


def count_views(events: DataFrame, window_size: timedelta = HOUR) -> DataFrame:
    """Count page views per tumbling window."""
    return with_metric_label(
        count_by_tumbling_window(filter_views(events), window_size), "pv"
    )


def count_salted_views(
    events: DataFrame, window_size: timedelta = HOUR, num_salts: int = 10
) -> DataFrame:
    """Count page views per window and salt, for consumers that use sharded counters. The salt is deterministic."""
    salt = F.pmod(F.xxhash64("seq"), F.lit(num_salts)).cast("int")
    return count_by_tumbling_window(
        filter_views(events), window_size, [salt.alias("salt")]
    )


def count_visitors(events: DataFrame, window_size: timedelta = HOUR) -> DataFrame:
    """Return the exact unique visitor count per tumbling window."""
    return with_metric_label(
        _get_window_visitors(events, window_size)
        .groupBy("window_end")
        .agg(F.count("*").alias("cnt")),
        "uv",
    )


def count_sliding_visitors(
    events: DataFrame, windows: Windows = TRAILING_HOUR_WINDOWS
) -> DataFrame:
    """Return the exact unique visitor count per sliding window."""
    return count_distinct_by_sliding_window(
        filter_views(events), windows, "user_id"
    ).withColumnRenamed("cnt", "visitors")


def count_bitmap_visitors(
    events: DataFrame,
    window_size: timedelta = HOUR,
    size_log2: int = BITMAP_SIZE_LOG2,
    multiplier: int = HASH_MULTIPLIER,
) -> DataFrame:
    """Estimate unique visitors per window from a bitmap's set bits. Users whose hashes collide are counted once."""
    offsets = _get_window_visitors(events, window_size).withColumn(
        "offset", bit_offset(F.col("user_id"), size_log2, multiplier)
    )
    bitmap_words = build_bitmap_words(offsets, ["window_end"], "offset")
    return with_metric_label(
        bitmap_words.groupBy("window_end").agg(F.sum(F.bit_count("bits")).alias("cnt")),
        "uv",
    )


def compute_running_visitor_counts(
    events: DataFrame,
    window_size: timedelta = HOUR,
    size_log2: int = BITMAP_SIZE_LOG2,
    multiplier: int = HASH_MULTIPLIER,
) -> DataFrame:
    """Return one row per view that sets a new bit in its window's bitmap, with the running count of set bits."""
    offset = bit_offset(F.col("user_id"), size_log2, multiplier).alias("bit_offset")
    first_seq = F.min("seq").alias("seq")
    first_view_per_user = (
        filter_known_user_views(events)
        .groupBy(_window_end(window_size), "user_id")
        .agg(first_seq)
    )
    first_view_per_bit = checkpoint_to_shared_dir(
        first_view_per_user.groupBy("window_end", offset).agg(first_seq)
    )
    running_counts = (
        KeyedSequences.of(first_view_per_bit, ["window_end"], ["seq"])
        .numbered("cnt")
        .rows()
    )
    return running_counts.select("window_end", "cnt", "seq", "bit_offset")


def evaluate_bitmap_sizes(
    events: DataFrame, sizes_log2: Sequence[int] = BITMAP_SIZES_LOG2
) -> DataFrame:
    """Compare exact and bitmap visitor counts per hour and bitmap size, with the undercount rate from hash collisions."""
    num_bits = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("size_log2"))
    return (
        _get_window_visitors(events, HOUR)
        .select(
            "window_end", bit_offset(F.col("user_id"), max(sizes_log2)).alias("offset")
        )
        .withColumn("size_log2", F.explode(F.lit(list(sizes_log2))))
        .groupBy("window_end", "size_log2")
        .agg(
            F.count("*").alias("visitors"),
            F.count_distinct(F.col("offset") % num_bits).alias("bitmap_cnt"),
        )
        .withColumn(
            "undercount", (F.col("visitors") - F.col("bitmap_cnt")) / F.col("visitors")
        )
    )


def count_views_by_hour_and_user(events: DataFrame) -> DataFrame:
    """Pre-aggregate to ``(window_end, user_id, views)``, a grain that can be merged into exact view and visitor counts."""
    return (
        filter_views(events)
        .groupBy(_window_end(HOUR), "user_id")
        .agg(F.count("*").alias("views"))
    )


def traffic_aggregates() -> list[Column]:
    """Return the ``views`` and ``visitors`` aggregates for the output of :func:`count_views_by_hour_and_user`."""
    return [
        F.sum("views").alias("views"),
        F.count_distinct("user_id").alias("visitors"),
    ]


def roll_up_traffic(events: DataFrame, timezone: str = STORE_TIMEZONE) -> DataFrame:
    """Roll up views and exact unique visitors by hour, by local day and overall."""
    grain = (
        F.when(F.grouping("day") == 1, "all")
        .when(F.grouping("window_end") == 1, "day")
        .otherwise("hour")
    )
    return (
        filter_views(events)
        .groupBy(
            to_local_date("ts", timezone).alias("day"), _window_end(HOUR), "user_id"
        )
        .agg(F.count("*").alias("views"))
        .rollup("day", "window_end")
        .agg(grain.alias("grain"), *traffic_aggregates())
        .select("grain", "day", "window_end", "views", "visitors")
    )


def get_daily_visitors(events: DataFrame, timezone: str = STORE_TIMEZONE) -> DataFrame:
    """Return the distinct ``(day, user_id)`` pairs from page views."""
    return (
        filter_known_user_views(events)
        .select(to_local_date("ts", timezone).alias("day"), "user_id")
        .distinct()
    )


def compute_cohort_retention(
    events: DataFrame, timezone: str = STORE_TIMEZONE
) -> DataFrame:
    """Compute daily visitors and retention rate per cohort, where a user's cohort is the day of their first view."""
    return (
        get_daily_visitors(events, timezone)
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("cohort_day", "day")
        .agg(F.count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", F.col("visitors") / F.col("cohort_size"))
    )


def visitor_sketch() -> Column:
    """Return the ``sketch`` aggregate, a mergeable HyperLogLog sketch of ``user_id``."""
    return F.hll_sketch_agg("user_id", SKETCH_SIZE_LOG2).alias("sketch")


def build_category_pane_sketches(events: DataFrame, windows: Windows) -> DataFrame:
    """Compute the view count and visitor sketch per category and pane."""
    panes = windows.assign(filter_known_user_views(events)).groupBy(
        "category_id", *WINDOW_RANGE_COLUMNS
    )
    return panes.agg(F.count("*").alias("views"), visitor_sketch())


def estimated_category_visitors(panes: DataFrame, windows: Windows) -> DataFrame:
    """Merge panes into exact view counts and approximate unique visitors per sliding window and category."""
    visitors = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors")
    return (
        explode_windows(panes, windows)
        .groupBy("window_end", "category_id")
        .agg(F.sum("views").alias("views"), visitors)
    )


def build_partial_visits(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Build partial user sessions with event, view and purchase counts, as input to ``merge_sessions``."""
    return build_partial_sessions(
        events,
        "user_id",
        gap,
        n_events=F.count("*"),
        views=F.count_if(F.col("behavior") == VIEW),
        buys=F.count_if(F.col("behavior") == BUY),
    )


def _window_end(window_size: timedelta) -> Column:
    return period_end("ts", window_size).alias("window_end")


def _get_window_visitors(events: DataFrame, window_size: timedelta) -> DataFrame:
    return (
        filter_known_user_views(events)
        .select(_window_end(window_size), "user_id")
        .distinct()
    )
