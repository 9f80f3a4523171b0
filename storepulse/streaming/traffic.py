"""Streaming jobs for site traffic: page views, visitors, the dashboard, sessionization and deduplication."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.bits import BITMAP_SIZE_LOG2, HASH_MULTIPLIER, bit_offset
from storepulse.functions.times import HOUR, period_index, add_duration, to_utc_date
from storepulse.operators.lateness import IN_ORDER_DELAY
from storepulse.operators.patterns import merge_sessions
from storepulse.operators.sketches import build_bitmap_words
from storepulse.operators.windows import WINDOW_RANGE_SCHEMA, Windows
from storepulse.plans import traffic
from storepulse.sources.log_formats import BEHAVIOR
from storepulse.sources.sinks import (
    UpsertTable,
    build_null_safe_condition,
    with_event_date,
)
from storepulse.sources.storage import cached
from storepulse.sources.tables import SHOP_EVENTS
from storepulse.streaming.aggregates import (
    WindowTable,
    aggregate_with_new_flag,
    deduplicate_with_aggregates,
    tumbling_window,
    window_end,
)
from storepulse.streaming.inputs import (
    require_arrival_order,
    stream_log_events,
    stream_table,
)
from storepulse.streaming.job import BACKLOG_OPTIONS, RunOptions, StreamJob
from storepulse.streaming.results import Results, WindowResultSink
from storepulse.streaming.state import UNBOUNDED_DURATION, KeyedState, BatchScope

METRIC_SCHEMA = "metric string, window_end timestamp, cnt bigint"
DASHBOARD_SCHEMA = "window_end timestamp, views bigint, visitors bigint, top_item_id bigint, top_item_views bigint"
CATEGORY_VISITORS_SCHEMA = (
    "window_end timestamp, category_id bigint, views bigint, visitors bigint"
)
SESSION_SCHEMA = "user_id bigint, first_ts timestamp, last_ts timestamp, n_events bigint, views bigint, buys bigint"

_BITMAP_WORD_SCHEMA = "window_end timestamp, word bigint, bits bigint, window_no bigint"


def page_views(
    spark: SparkSession,
    source: str,
    output: str,
    size: timedelta = HOUR,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Count page views per tumbling window of a behaviour log and upsert them into the ``views`` table."""
    job = StreamJob(spark, "page_views", output, options, size=size)
    totals_table = WindowTable(job, "views", METRIC_SCHEMA)
    views = traffic.filter_views(stream_log_events(job, BEHAVIOR, source))
    counts = (
        views.groupBy(tumbling_window(size))
        .agg(F.count("*").alias("cnt"))
        .select(window_end(), "cnt")
    )
    job.for_each_batch(
        "views",
        traffic.with_metric_label(counts, "pv"),
        lambda batch_df, _: totals_table.upsert(batch_df),
    )
    job.run()
    return totals_table.read()


def unique_visitors(
    spark: SparkSession,
    source: str,
    output: str,
    size: timedelta = HOUR,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Maintain exact distinct visitor counts per tumbling window of a behaviour log in the ``visitors`` table."""
    job = StreamJob(spark, "unique_visitors", output, options, size=size)
    totals_table = WindowTable(job, "visitors", METRIC_SCHEMA)

    def count_new_visitors(new_visitors: DataFrame, batch_id: int) -> None:
        increments = new_visitors.groupBy(window_end()).agg(F.count("*").alias("cnt"))
        totals_table.upsert(
            traffic.with_metric_label(
                totals_table.accumulate(increments, batch_id, cnt=F.sum("cnt")), "uv"
            )
        )

    views = traffic.filter_views(stream_log_events(job, BEHAVIOR, source))
    job.for_each_batch(
        "visitors",
        deduplicate_with_aggregates(views, [tumbling_window(size), "user_id"]),
        count_new_visitors,
    )
    job.run()
    return totals_table.read()


def bitmap_visitors(
    spark: SparkSession,
    source: str,
    output: str,
    size: timedelta = HOUR,
    size_log2: int = BITMAP_SIZE_LOG2,
    multiplier: int = HASH_MULTIPLIER,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Maintain a running visitor count per window in the ``visitors`` table, using a bitmap of ``2^size_log2`` bits.

    State per window is bounded by the bitmap size, regardless of user count. Users that hash to the same bit are
    counted once. Setting a bit is idempotent, so a micro-batch can safely be replayed.
    """
    pinned_settings = {
        "size": size,
        "size_log2": size_log2,
        "multiplier": multiplier,
        "state": _BITMAP_WORD_SCHEMA,
    }
    job = StreamJob(spark, "bitmap_visitors", output, options, **pinned_settings)
    totals_table = WindowTable(job, "visitors", METRIC_SCHEMA)
    key_columns = ["window_end", "word"]
    bitmap_table = UpsertTable(
        spark, job.path("state/visitors"), _BITMAP_WORD_SCHEMA, key_columns, "window_no"
    )

    def set_and_count_bits(batch_df: DataFrame, _: int) -> None:
        offsets = batch_df.distinct().withColumn(
            "offset", bit_offset(F.col("user_id"), size_log2, multiplier)
        )
        words = build_bitmap_words(offsets, ["window_end"], "offset")
        with cached(
            words.withColumn("window_no", period_index("window_end", size))
        ) as batch_words:
            combined = batch_words.unionByName(
                bitmap_table.read_days_of(batch_words).join(
                    batch_words, key_columns, "left_semi"
                )
            )
            bitmap_table.upsert(
                combined.groupBy(*key_columns, "window_no").agg(
                    F.bit_or("bits").alias("bits")
                )
            )
            counts = (
                bitmap_table.read_days_of(batch_words)
                .groupBy("window_end")
                .agg(F.sum(F.bit_count("bits")).alias("cnt"))
            )
            totals_table.upsert(traffic.with_metric_label(counts, "uv"))

    views = traffic.filter_views(stream_log_events(job, BEHAVIOR, source))
    viewers = views.select(tumbling_window(size), "user_id").select(
        window_end(), "user_id"
    )
    job.for_each_batch("visitors", viewers, set_and_count_bits)
    job.run()
    return totals_table.read()


def traffic_dashboard(
    spark: SparkSession, source: str, output: str, options: RunOptions = BACKLOG_OPTIONS
) -> DataFrame:
    """Maintain hourly views, exact visitor counts and the most viewed item in the ``dashboard`` table.

    A single aggregation counts per hour, per user and per item, so the metrics in a row are always consistent.
    """
    job = StreamJob(spark, "traffic_dashboard", output, options)
    dashboard = WindowTable(job, "dashboard", DASHBOARD_SCHEMA)

    def upsert_dashboard(batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = {
            "views": F.max("views"),
            "visitors": F.sum("visitors"),
            "leader": F.min("leader"),
        }
        partial_aggs = batch_df.groupBy("window_end").agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        top_item_columns = {
            "top_item_id": F.col("leader.id"),
            "top_item_views": -F.col("leader.minus_cnt"),
        }
        dashboard.upsert(
            dashboard.accumulate(partial_aggs, batch_id, **agg_exprs)
            .withColumns(top_item_columns)
            .drop("leader")
        )

    views = traffic.filter_views(stream_table(job, SHOP_EVENTS, source)).withColumn(
        "hour", F.lit(0).cast("bigint")
    )
    unpivoted = views.unpivot("ts", ["hour", "user_id", "item_id"], "per", "id")
    counts = aggregate_with_new_flag(
        unpivoted, [tumbling_window(HOUR), "per", "id"], F.count("*").alias("cnt")
    )
    is_user, is_item = (
        (F.col("per") == name) & F.col("id").isNotNull()
        for name in ("user_id", "item_id")
    )
    # Drop the grouping keys here. A micro-batch that is still partitioned by them misses the cache when a plan uses
    # it twice, and the whole state update would run again.
    metrics = counts.select(
        window_end(),
        F.when(F.col("per") == "hour", F.col("cnt")).alias("views"),
        (is_user & F.col("is_new")).cast("bigint").alias("visitors"),
        F.when(is_item, F.struct((-F.col("cnt")).alias("minus_cnt"), "id")).alias(
            "leader"
        ),
    )
    job.for_each_batch("dashboard", metrics, upsert_dashboard)
    job.run()
    return dashboard.read()


def category_visitors(
    spark: SparkSession,
    source: str,
    output: str,
    windows: Windows = traffic.TRAILING_HOUR_WINDOWS,
    delay: timedelta = IN_ORDER_DELAY,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Write each category's views and approximate distinct visitors per closed sliding window to ``visitors``.

    The state is one bounded-size HyperLogLog sketch per category and pane.
    """
    job = StreamJob(spark, "category_visitors", output, options, windows=windows)
    aggregate_panes = partial(traffic.estimated_category_visitors, windows=windows)
    sink = WindowResultSink(
        job, "visitors", CATEGORY_VISITORS_SCHEMA, windows, delay, aggregate_panes
    )
    pane_key_schema = f"category_id bigint, {WINDOW_RANGE_SCHEMA}, event_date date"
    sketch_state = KeyedState(
        job, "sketches", pane_key_schema, "views bigint, sketch binary"
    )

    def process_batch(views: DataFrame, batch_id: int) -> None:
        panes = traffic.build_category_pane_sketches(views, windows).withColumn(
            "event_date", to_utc_date(sink.pane_time)
        )
        updated_panes = sketch_state.update(
            panes, batch_id, views=F.sum("views"), sketch=F.hll_union_agg("sketch")
        )
        read_panes = partial(sketch_state.within, time=sink.pane_time)
        sink.revise(
            BatchScope.of(updated_panes, sink.pane_time), read_panes, views, batch_id
        )

    job.for_each_batch(
        "events",
        traffic.filter_known_user_views(stream_table(job, SHOP_EVENTS, source)),
        process_batch,
    )
    job.run()
    return job.read("visitors", CATEGORY_VISITORS_SCHEMA)


def user_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    gap: timedelta = traffic.SESSION_GAP,
    delay: timedelta = IN_ORDER_DELAY,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Write each user's sessions to ``sessions``. A session ends when the user is inactive for more than ``gap``."""
    job = StreamJob(spark, "user_sessions", output, options, gap=gap)
    sink = Results(
        job,
        ["sessions"],
        SESSION_SCHEMA,
        F.col("last_ts"),
        add_duration("last_ts", gap),
        delay,
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        partial_sessions = job.spool(
            "fragments", traffic.build_partial_visits(events, gap)
        )

        def extend_sessions(sessions: DataFrame) -> DataFrame:
            return merge_sessions(
                sessions.unionByName(partial_sessions), "user_id", gap
            )

        sink.revise(
            BatchScope.of(partial_sessions, "first_ts", "user_id").widened(
                gap, UNBOUNDED_DURATION
            ),
            extend_sessions,
            events,
            batch_id,
        )

    job.for_each_batch(
        "events",
        stream_table(job, SHOP_EVENTS, source).dropna(subset=["user_id", "ts"]),
        process_batch,
    )
    job.run()
    return job.read("sessions", SESSION_SCHEMA)


def deduplicate_behavior(
    spark: SparkSession, source: str, output: str, options: RunOptions = BACKLOG_OPTIONS
) -> DataFrame:
    """Append the first occurrence of each behaviour record to ``events``, partitioned by event date.

    Rows without a timestamp are quarantined. The output table doubles as the deduplication state. A duplicate has
    the same event time as its original, so each micro-batch is checked only against the time range it spans, and
    duplicates are detected no matter how late they arrive.
    """
    job = StreamJob(spark, "deduplicate_behavior", output, options)
    dedup_keys = ["user_id", "item_id", "category_id", "behavior", "ts", "event_date"]
    stored_schema = f"{SHOP_EVENTS.schema}, event_date date, batch bigint"

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        scope = BatchScope.of(batch_df, "ts")
        existing = scope.restrict(
            scope.read_days(job, "events", stored_schema), "ts"
        ).where(F.col("batch") < batch_id)
        deduplicated = batch_df.groupBy(*dedup_keys).agg(F.min("seq").alias("seq"))
        new_records = deduplicated.join(
            existing,
            build_null_safe_condition(deduplicated, existing, dedup_keys),
            "left_anti",
        )
        job.append("events", new_records, batch_id, "event_date")

    valid_events = stream_table(
        job, SHOP_EVENTS, source, usable=F.col("ts").isNotNull()
    )
    job.for_each_batch(
        "events",
        with_event_date(valid_events),
        require_arrival_order(job, append_new_records),
    )
    job.run()
    return job.read("events", SHOP_EVENTS.schema)
