"""Item view analytics: view counts, top-N leaderboards and derived metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.times import (
    HOUR,
    STORE_TIMEZONE,
    to_local_date,
    to_micros,
    period_end,
    period_index,
)
from storepulse.operators.patterns import match_followed_by
from storepulse.operators.ranking import (
    leaderboards,
    rank_spans,
    format_ranking_reports,
    top_n,
)
from storepulse.operators.sketches import find_frequent_items
from storepulse.operators.shortlists import prune_top_n_candidates
from storepulse.operators.skew import lookup_join
from storepulse.operators.windows import (
    WINDOW_RANGE_COLUMNS,
    WINDOW_RANGE_SCHEMA,
    Windows,
    count_by_pane,
    sum_into_spans,
    window_totals,
)
from storepulse.plans.traffic import BUY, TRAILING_HOUR_WINDOWS, VIEW, filter_views

TOP_ITEMS = 5
BUY_WITHIN = timedelta(minutes=15)

ITEM_PANE_SCHEMA = f"item_id bigint, {WINDOW_RANGE_SCHEMA}, cnt bigint"
ITEM_BOARD_SCHEMA = "window_end timestamp, row_num int, item_id bigint, cnt bigint"

# These queries mirror operators.windows: aggregate views into panes, sum panes into spans of windows with equal
# counts, and explode only the spans into windows. Sizes and slides are in microseconds.
COUNT_PANES_SQL = """
    SELECT item_id,
        (us - pmod(us, :slide)) div :slide + 1 AS first_window,
        (us + :size - pmod(us + :size, :slide)) div :slide AS last_window,
        count(*) AS cnt
    FROM (SELECT *, unix_micros(ts) AS us FROM IDENTIFIER(:view))
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
"""

_SPANS_SQL = """
    SELECT * FROM (
        SELECT item_id, edge AS first_window, lead(edge) OVER in_order - 1 AS last_window,
            sum(step) OVER in_order AS cnt
        FROM (SELECT item_id, stack(2, first_window, cnt, last_window + 1, -cnt) AS (edge, step) FROM {panes})
        WINDOW in_order AS (PARTITION BY item_id ORDER BY edge)
    )
    WHERE first_window <= last_window AND cnt > 0
"""

_EACH_WINDOW_SQL = """
    SELECT item_id, timestamp_micros(window_no * :slide) AS window_end, cnt
    FROM ({spans}) LATERAL VIEW explode(sequence(first_window, last_window)) AS window_no
"""

_CONTENDING_SPANS_SQL = f"""
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY first_window, last_window ORDER BY cnt DESC, item_id) AS place
        FROM ({_SPANS_SQL})
    )
    WHERE place <= :n
"""

RANK_COUNTS_SQL = """
    SELECT item_id, cnt, window_end, row_num
    FROM (
        SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num
        FROM {counts}
    )
    WHERE row_num <= :n
"""

# Ranking sorts all of a task's rows before applying the limit, so prune rows that cannot reach the top n first. A hash
# aggregate picks up to n items per window and count. The n-th best of those is the window's threshold (`bar`): any row
# below it is outranked by at least n items. There is at most one threshold row per window, regardless of data volume.
_LEADING_COUNTS_SQL = """
    SELECT min(item_id) AS item_id, window_end, cnt
    FROM {counts}
    GROUP BY window_end, cnt, pmod(hash(item_id), greatest(:n, 1))
"""

_BARS_SQL = f"SELECT * FROM ({RANK_COUNTS_SQL.format(counts=f'({_LEADING_COUNTS_SQL})')}) WHERE row_num = :n"

_CONTENDING_COUNTS_SQL = f"""
    SELECT /*+ BROADCAST(bar) */ own.item_id, own.window_end, own.cnt
    FROM {{counts}} AS own LEFT JOIN ({_BARS_SQL}) AS bar ON own.window_end = bar.window_end
    WHERE (own.cnt < bar.cnt OR own.cnt = bar.cnt AND own.item_id > bar.item_id) IS NOT TRUE
"""

SUM_PANES_SQL = _EACH_WINDOW_SQL.format(spans=_SPANS_SQL)
RANK_PANES_SQL = RANK_COUNTS_SQL.format(
    counts=f"({_EACH_WINDOW_SQL.format(spans=_CONTENDING_SPANS_SQL)})"
)


def item_views(events: DataFrame) -> DataFrame:
    """Return the page views with a non-null ``item_id``."""
    return filter_views(events).where(F.col("item_id").isNotNull())


def count_item_views_by_pane(
    events: DataFrame, windows: Windows = TRAILING_HOUR_WINDOWS
) -> DataFrame:
    """Count views per item and pane."""
    return count_by_pane(item_views(events), windows, ["item_id"])


def count_item_views(
    events: DataFrame, windows: Windows = TRAILING_HOUR_WINDOWS
) -> DataFrame:
    """Count views per item and sliding window."""
    return window_totals(
        count_item_views_by_pane(events, windows), windows, ["item_id"]
    )


def hot_items(
    events: DataFrame, windows: Windows = TRAILING_HOUR_WINDOWS, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the ``n`` most viewed items per sliding window, breaking ties by ascending ``item_id``."""
    return leaderboards(
        count_item_views_by_pane(events, windows), windows, "item_id", n
    )


def filter_top_n_candidate_views(
    events: DataFrame, windows: Windows = TRAILING_HOUR_WINDOWS, n: int = TOP_ITEMS
) -> DataFrame:
    """Prune views of items that cannot reach the top ``n``.

    The result of :func:`hot_items` with the same ``windows`` and ``n`` is unchanged.
    """
    return prune_top_n_candidates(item_views(events), windows, "item_id", n)


def item_reports(boards: DataFrame) -> DataFrame:
    """Format item leaderboards as one text report per window."""
    return format_ranking_reports(
        boards, "item_id", key_label="item", count_label="views"
    )


def register_behavior_view(events: DataFrame, view: str = "behavior") -> DataFrame:
    """Register ``item_id``, ``behavior`` and ``ts`` of a table or stream as a temporary view, and return the view."""
    events.select("item_id", "behavior", "ts").createOrReplaceTempView(view)
    return events.sparkSession.table(view)


def count_panes_in_sql(
    events: DataFrame, windows: Windows = TRAILING_HOUR_WINDOWS, view: str = "behavior"
) -> DataFrame:
    """Compute :func:`count_item_views_by_pane` in SQL over a temporary view."""
    return _run_behavior_sql(COUNT_PANES_SQL, events, windows, view)


def count_views_in_sql(
    events: DataFrame, windows: Windows = TRAILING_HOUR_WINDOWS, view: str = "behavior"
) -> DataFrame:
    """Compute :func:`count_item_views` in SQL over a temporary view."""
    return _run_behavior_sql(
        SUM_PANES_SQL.format(panes=f"({COUNT_PANES_SQL})"), events, windows, view
    )


def hot_items_in_sql(
    events: DataFrame,
    windows: Windows = TRAILING_HOUR_WINDOWS,
    n: int = TOP_ITEMS,
    view: str = "behavior",
) -> DataFrame:
    """Compute :func:`hot_items` as one nested SQL query over a temporary view."""
    return _run_behavior_sql(
        RANK_PANES_SQL.format(panes=f"({COUNT_PANES_SQL})"), events, windows, view, n=n
    )


def rank_panes_in_sql(
    panes: DataFrame, windows: Windows = TRAILING_HOUR_WINDOWS, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the top ``n`` items per window from the output of :func:`count_item_views_by_pane`, using SQL."""
    return panes.sparkSession.sql(
        RANK_PANES_SQL, {"slide": to_micros(windows.slide), "n": n}, panes=panes
    )


def rank_counts_in_sql(counts: DataFrame, n: int = TOP_ITEMS) -> DataFrame:
    """Return the top ``n`` items per window from ``(item_id, window_end, cnt)`` rows, using SQL."""
    query = RANK_COUNTS_SQL.format(counts=f"({_CONTENDING_COUNTS_SQL})")
    return counts.sparkSession.sql(query, {"n": n}, counts=counts)


def rank_items_by_category(
    events: DataFrame, size: timedelta = HOUR, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the top ``n`` items per tumbling window and category (including null), with their share of its views."""
    group_key = F.struct(
        period_end("ts", size).alias("window_end"), "category_id"
    ).alias("group")
    counts = (
        item_views(events).groupBy(group_key, "item_id").agg(F.count("*").alias("cnt"))
    )
    totals = counts.groupBy("group").agg(F.sum("cnt").alias("total"))
    return (
        top_n(counts, ["group"], [F.desc("cnt"), "item_id"], n)
        .join(totals, "group")
        .select(
            "group.*",
            "row_num",
            "item_id",
            "cnt",
            (F.col("cnt") / F.col("total")).alias("view_share"),
        )
    )


def find_trending_items(
    events: DataFrame, windows: Windows = TRAILING_HOUR_WINDOWS, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the top ``n`` items per window by increase in views over the preceding non-overlapping window."""
    if windows.size % windows.slide:
        raise ValueError("the window size must be a multiple of its slide")
    as_previous = F.col("as_previous")
    current_and_previous_panes = (
        count_item_views_by_pane(events, windows)
        .withColumn("as_previous", F.explode(F.lit([0, 1])))
        .select(
            "item_id",
            *(
                (F.col(bound) + as_previous * windows.per_event).alias(bound)
                for bound in WINDOW_RANGE_COLUMNS
            ),
            (F.col("cnt") * (1 - as_previous)).alias("cnt"),
            (F.col("cnt") * as_previous).alias("prev_cnt"),
        )
    )
    trending_spans = (
        sum_into_spans(
            current_and_previous_panes, windows, ["item_id"], ["cnt", "prev_cnt"]
        )
        .withColumn("gain", F.col("cnt") - F.col("prev_cnt"))
        .where(F.col("gain") > 0)
    )
    ranked = rank_spans(trending_spans, windows, "item_id", n, score="gain")
    return ranked.select("window_end", "row_num", "item_id", "cnt", "prev_cnt", "gain")


def find_leaderboard_streaks(
    boards: DataFrame, windows: Windows = TRAILING_HOUR_WINDOWS
) -> DataFrame:
    """Return one row per item and run of consecutive windows on the leaderboard (gaps and islands)."""
    appearance_number = F.row_number().over(
        Window.partitionBy("item_id").orderBy("window_end")
    )
    return (
        boards.withColumn(
            "streak", period_index("window_end", windows.slide) - appearance_number
        )
        .groupBy("item_id", "streak")
        .agg(
            F.min("window_end").alias("first_end"),
            F.max("window_end").alias("last_end"),
            F.count("*").alias("n_windows"),
            F.min("row_num").alias("best_place"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("streak")
    )


def exclude_blacklisted_users(
    events: DataFrame, blacklist: DataFrame, zone: str = STORE_TIMEZONE
) -> DataFrame:
    """Drop events whose user and local date match a ``(user_id, day)`` row in ``blacklist``."""
    join_keys = ["user_id", "day"]
    events_with_day = events.withColumn("day", to_local_date("ts", zone))
    return lookup_join(
        events_with_day, blacklist.select(*join_keys).distinct(), join_keys, "left_anti"
    ).select(*events.columns)


def compute_view_to_buy_conversion(
    events: DataFrame, within: timedelta = BUY_WITHIN
) -> DataFrame:
    """Compute each item's rate of views followed by a purchase by the same user in less than ``within``."""
    behavior = F.col("behavior")
    valid_events = events.dropna(subset=["user_id", "item_id", "ts"])
    return (
        match_followed_by(
            valid_events,
            ["user_id", "item_id"],
            first=behavior == VIEW,
            then=behavior == BUY,
            within=within,
        )
        .groupBy("item_id")
        .agg(F.count("*").alias("views"), F.count("followed_ts").alias("converted"))
        .withColumn("rate", F.col("converted") / F.col("views"))
    )


def find_heavy_hitters(
    events: DataFrame,
    share: float = 0.005,
    error: float = 0.001,
    zone: str = STORE_TIMEZONE,
) -> DataFrame:
    """Find items with at least ``share`` of a day's views, using a sketch accurate to ``error`` of the daily total."""
    views_with_day = item_views(events).withColumn("day", to_local_date("ts", zone))
    frequent_items = find_frequent_items(views_with_day, "day", "item_id", share, error)
    return frequent_items.withColumnsRenamed(
        {"estimate": "est_views", "total": "day_views"}
    )


def _run_behavior_sql(
    query: str, events: DataFrame, windows: Windows, view: str, **extra_args: int
) -> DataFrame:
    register_behavior_view(events, view)
    args = {
        "view": view,
        "size": to_micros(windows.size),
        "slide": to_micros(windows.slide),
        **extra_args,
    }
    return events.sparkSession.sql(query, args)
