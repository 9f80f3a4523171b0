"""Streaming leaderboards of the most viewed items."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.lateness import IN_ORDER_DELAY
from storepulse.operators.ranking import RANK_KEY_COLUMNS, apply_changelog, leaderboards
from storepulse.operators.windows import Windows
from storepulse.plans import items
from storepulse.plans.traffic import TRAILING_HOUR_WINDOWS
from storepulse.sources.log_formats import BEHAVIOR
from storepulse.sources.sinks import with_window_date
from storepulse.sources.topics import DEFAULT_TOPIC, Subscription
from storepulse.streaming.inputs import for_each_log_batch, for_each_topic_batch
from storepulse.streaming.job import (
    BACKLOG_OPTIONS,
    BatchHandler,
    RunOptions,
    StreamJob,
)
from storepulse.streaming.results import ReportSpec, WindowResultSink
from storepulse.streaming.state import BatchHistory, KeyedState

CHANGELOG_SCHEMA = "change_no bigint, is_add boolean, item_id bigint, cnt bigint, window_end timestamp, row_num int"

CONTINUOUS_OPTIONS = RunOptions(live=True, every=timedelta(seconds=10))


def hot_items(
    spark: SparkSession,
    source: str,
    output: str,
    windows: Windows = TRAILING_HOUR_WINDOWS,
    top: int = items.TOP_ITEMS,
    delay: timedelta = IN_ORDER_DELAY,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Read a behaviour log and write the most viewed items per closed window to ``rankings`` and ``reports``."""
    job = StreamJob(spark, "hot_items", output, options, windows=windows, top=top)
    for_each_log_batch(
        job, {BEHAVIOR: source}, _rank_closed_windows(job, windows, top, delay)
    )
    job.run()
    return job.read("rankings", items.ITEM_BOARD_SCHEMA)


def hot_items_from_topic(
    spark: SparkSession,
    source: str,
    output: str,
    topic: str = DEFAULT_TOPIC,
    windows: Windows = TRAILING_HOUR_WINDOWS,
    top: int = items.TOP_ITEMS,
    delay: timedelta = IN_ORDER_DELAY,
    from_latest: bool = False,
    client_options: dict[str, str] | None = None,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Consume a topic and write the most viewed items per closed window to ``rankings`` and ``reports``."""
    job = StreamJob(
        spark,
        "hot_items_from_topic",
        output,
        options,
        topic=topic,
        windows=windows,
        top=top,
    )
    subscription = Subscription(topic, from_latest, client_options)
    for_each_topic_batch(
        job, source, subscription, _rank_closed_windows(job, windows, top, delay)
    )
    job.run()
    return job.read("rankings", items.ITEM_BOARD_SCHEMA)


def tail_hot_items(
    spark: SparkSession,
    source: str,
    output: str,
    topic: str = DEFAULT_TOPIC,
    windows: Windows = TRAILING_HOUR_WINDOWS,
    top: int = items.TOP_ITEMS,
    delay: timedelta = IN_ORDER_DELAY,
    client_options: dict[str, str] | None = None,
    options: RunOptions = CONTINUOUS_OPTIONS,
) -> DataFrame:
    """Run the item leaderboard job from a topic's latest offsets until stopped."""
    run_from_latest = partial(
        hot_items_from_topic,
        from_latest=True,
        client_options=client_options,
        options=options,
    )
    return run_from_latest(spark, source, output, topic, windows, top, delay)


def hot_items_changelog(
    spark: SparkSession,
    source: str,
    output: str,
    windows: Windows = TRAILING_HOUR_WINDOWS,
    top: int = items.TOP_ITEMS,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Rank the items in a behaviour log with SQL and write every ranking change to ``changelog``.

    Returns the current rankings, obtained by applying the add and retract records in ``change_no`` order.
    The state holds the view counts per item and pane, and the current entry at each rank.
    """
    job = StreamJob(
        spark, "hot_items_changelog", output, options, windows=windows, top=top
    )
    pane_history = BatchHistory(
        job, items.ITEM_PANE_SCHEMA, windows.end(F.col("last_window"))
    )
    rank_key_schema = "window_end timestamp, row_num int, window_date date"
    rank_state = KeyedState(
        job, "boards", rank_key_schema, "entry struct<minus_cnt bigint, item_id bigint>"
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        batch_range = pane_history.add(
            items.count_panes_in_sql(events, windows, view="behavior_stream"), batch_id
        )
        affected_range = batch_range.widened(before=windows.size)
        rankings = items.rank_panes_in_sql(
            pane_history.within(affected_range.widened(after=windows.size)),
            windows,
            top,
        )
        entry = F.struct((-F.col("cnt")).alias("minus_cnt"), "item_id").alias("entry")
        ranks = with_window_date(
            rankings.where(affected_range.covers("window_end")).select(
                *RANK_KEY_COLUMNS, entry
            )
        )
        # Counts only increase, so the new entry at a rank always sorts before the old one.
        updated_ranks = rank_state.update(ranks, batch_id, entry=F.min("entry"))
        job.append(
            "changelog", _to_changelog(updated_ranks, batch_id), batch_id, "window_date"
        )

    for_each_log_batch(job, {BEHAVIOR: source}, process_batch)
    job.run()
    return apply_changelog(job.read("changelog", CHANGELOG_SCHEMA).drop("change_no"))


def _to_changelog(ranks: DataFrame, batch_id: int) -> DataFrame:
    """For each rank that changed, emit a retract record for any previous entry and an add record for the new one."""
    entry = F.when(F.col("is_add"), F.col("entry")).otherwise(F.col("previous.entry"))
    changed_ranks = ranks.where(~F.col("entry").eqNullSafe(F.col("previous.entry")))
    return (
        changed_ranks.withColumn("is_add", F.explode(F.lit([False, True])))
        .where(entry.isNotNull())
        .select(
            "is_add",
            entry.item_id.alias("item_id"),
            (-entry.minus_cnt).alias("cnt"),
            *RANK_KEY_COLUMNS,
            "window_date"
        )
        .withColumn("change_no", 2 * batch_id + F.col("is_add").cast("bigint"))
        .sortWithinPartitions("window_date", "change_no", *RANK_KEY_COLUMNS)
    )


def _rank_closed_windows(
    job: StreamJob, windows: Windows, top: int, delay: timedelta
) -> BatchHandler:
    rank_items = partial(leaderboards, windows=windows, key="item_id", n=top)
    report_spec = ReportSpec(items.item_reports)
    sink = WindowResultSink(
        job,
        "rankings",
        items.ITEM_BOARD_SCHEMA,
        windows,
        delay,
        rank_items,
        report_spec,
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        sink.add_panes(
            items.count_item_views_by_pane(events, windows),
            items.item_views(events),
            batch_id,
        )

    return process_batch
