"""DuckDB SQL equivalents of the queries in :mod:`storepulse.queries.traffic`."""

from storepulse.queries.shared_sql import (
    BIT_OFFSET_SQL,
    HOUR_END_SQL,
    SHOP_DATE_SQL,
    count_per_window,
    select_valid_log_events,
    assign_sliding_windows,
    rank_top_n,
    select_events,
)

_EVENTS = select_events("shop_events")
_VIEWS = f"(SELECT *, {HOUR_END_SQL} AS window_end, {SHOP_DATE_SQL} AS day FROM {_EVENTS} WHERE behavior = 'pv')"
_USER_VIEWS = f"(SELECT *, {BIT_OFFSET_SQL} AS bit_offset FROM {_VIEWS} WHERE user_id IS NOT NULL)"


def _build_hourly_metric_sql(events: str, metric: str, count_expr: str) -> str:
    return f"""
        SELECT '{metric}' AS metric, {HOUR_END_SQL} AS window_end, {count_expr} AS cnt
        FROM {events} WHERE behavior = 'pv' GROUP BY ALL HAVING cnt > 0
    """


PAGE_VIEWS = f"SELECT * FROM {_EVENTS} WHERE behavior = 'pv'"
HOURLY_BEHAVIORS = f"SELECT behavior, {HOUR_END_SQL} AS window_end, count(*) AS cnt FROM {_EVENTS} GROUP BY ALL"
SLIDING_BEHAVIORS = (
    f"SELECT * FROM {count_per_window(assign_sliding_windows(_EVENTS), 'behavior')}"
)
HOURLY_CATEGORY_VIEWS = f"SELECT * FROM {count_per_window(_VIEWS, 'category_id')}"

HOURLY_VIEWS = _build_hourly_metric_sql(_EVENTS, "pv", "count(*)")
HOURLY_VISITORS = _build_hourly_metric_sql(_EVENTS, "uv", "count(DISTINCT user_id)")
HOURLY_SET_BITS = _build_hourly_metric_sql(
    _EVENTS, "uv", f"count(DISTINCT {BIT_OFFSET_SQL})"
)
LOG_HOURLY_VIEWS = _build_hourly_metric_sql(
    select_valid_log_events("behavior"), "pv", "count(*)"
)
LOG_HOURLY_VISITORS = _build_hourly_metric_sql(
    select_valid_log_events("behavior"), "uv", "count(DISTINCT user_id)"
)
LOG_HOURLY_SET_BITS = _build_hourly_metric_sql(
    select_valid_log_events("behavior"), "uv", f"count(DISTINCT {BIT_OFFSET_SQL})"
)

SLIDING_VISITORS = f"""
    SELECT window_end, count(DISTINCT user_id) AS visitors
    FROM {assign_sliding_windows(_EVENTS)} WHERE behavior = 'pv' AND user_id IS NOT NULL GROUP BY ALL
"""

RUNNING_VISITORS = f"""
    SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY seq) AS cnt, seq, bit_offset
    FROM (SELECT window_end, bit_offset, min(seq) AS seq FROM {_USER_VIEWS} GROUP BY ALL)
"""

BITMAP_SIZING = f"""
    SELECT window_end, size_log2, count(DISTINCT user_id) AS visitors,
           count(DISTINCT bit_offset % (1 << size_log2)) AS bitmap_cnt, (visitors - bitmap_cnt) / visitors AS undercount
    FROM (SELECT *, unnest([6, 12, 18, 24, 29]) AS size_log2 FROM {_USER_VIEWS}) GROUP BY window_end, size_log2
"""

TRAFFIC_ROLLUP = f"""
    SELECT 'hour' AS grain, day, window_end, count(*) AS views, count(DISTINCT user_id) AS visitors
    FROM {_VIEWS} GROUP BY ALL
    UNION ALL SELECT 'day', day, NULL, count(*), count(DISTINCT user_id) FROM {_VIEWS} GROUP BY day
    UNION ALL SELECT 'all', NULL, NULL, count(*), count(DISTINCT user_id) FROM {_VIEWS} HAVING count(*) > 0
"""

RETENTION = f"""
    WITH cohorts AS (
        SELECT user_id, min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS cohort_size
        FROM {_USER_VIEWS} GROUP BY user_id
    )
    SELECT cohort_day, day, count(DISTINCT user_id) AS visitors, cohort_size, visitors / cohort_size AS retention
    FROM {_USER_VIEWS} JOIN cohorts USING (user_id) GROUP BY cohort_day, day, cohort_size
"""

_TOP_ITEMS = rank_top_n(
    count_per_window(f"(FROM {_VIEWS} WHERE item_id IS NOT NULL)", "item_id"),
    "item_id",
    1,
)
DASHBOARD = f"""
    SELECT window_end, views, visitors, item_id AS top_item_id, cnt AS top_item_views
    FROM (SELECT window_end, count(*) AS views, count(DISTINCT user_id) AS visitors FROM {_VIEWS} GROUP BY ALL)
    LEFT JOIN {_TOP_ITEMS} USING (window_end)
"""

SESSIONS = f"""
    WITH marked AS (
        SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 1800 SECOND, true) AS starts
        FROM {_EVENTS} WHERE user_id IS NOT NULL
    )
    SELECT user_id, first_ts, max(ts) AS last_ts, count(*) AS n_events, count(*) FILTER (behavior = 'pv') AS views,
           count(*) FILTER (behavior = 'buy') AS buys
    FROM (SELECT *, max(ts) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts) AS first_ts FROM marked)
    GROUP BY ALL
"""

DEDUPLICATED_EVENTS = f"SELECT min(seq) AS seq, user_id, item_id, category_id, behavior, ts FROM {_EVENTS} GROUP BY ALL"

# Exact baselines for the approximate, sketch-based queries.

EXACT_CATEGORY_VISITORS = f"""
    SELECT window_end, category_id, count(*) AS views, count(DISTINCT user_id) AS visitors
    FROM {assign_sliding_windows(_EVENTS)} WHERE behavior = 'pv' AND user_id IS NOT NULL GROUP BY ALL
"""

EXACT_DAY_AND_WEEK_VISITORS = f"""
    WITH views AS (FROM {_VIEWS} WHERE user_id IS NOT NULL)
    SELECT day, count(DISTINCT window_end) AS n_hours, count(DISTINCT user_id) AS day_visitors,
           (SELECT count(DISTINCT user_id) FROM views WHERE day BETWEEN v.day - 6 AND v.day) AS week_visitors
    FROM views AS v GROUP BY day
"""

EXACT_RETURNING_VISITORS = f"""
    WITH visits AS (SELECT DISTINCT day, user_id FROM {_VIEWS} WHERE user_id IS NOT NULL)
    SELECT today.day, count(*) AS visitors, count(eve.user_id) AS returned
    FROM visits AS today LEFT JOIN visits AS eve ON eve.user_id = today.user_id AND eve.day = today.day - 1
    GROUP BY today.day
"""
