"""DuckDB SQL equivalents of the queries in :mod:`storepulse.queries.items`."""

from storepulse.queries.loading_sql import TOPIC_EVENTS
from storepulse.queries.shared_sql import (
    HOUR_END_SQL,
    SHOP_DATE_SQL,
    diff_rankings,
    format_ranking_reports,
    count_per_window,
    select_valid_log_events,
    assign_sliding_windows,
    rank_top_n,
    select_events,
)

_EVENTS = select_events("shop_events")


def view_counts_sql(events: str) -> str:
    """Build SQL that counts views per item and one-hour sliding window."""
    return count_per_window(
        assign_sliding_windows(
            f"(FROM {events} WHERE behavior = 'pv' AND item_id IS NOT NULL)"
        ),
        "item_id",
    )


def rankings_sql(events: str) -> str:
    """Build SQL that ranks the five most viewed items in each one-hour sliding window."""
    return f"(SELECT window_end, row_num, item_id, cnt FROM {rank_top_n(view_counts_sql(events), 'item_id', 5)})"


BEHAVIOR_VIEW = (
    f"SELECT item_id, behavior, ts FROM {select_events('shop_events', 'true')}"
)
ITEM_VIEWS = f"SELECT * FROM {view_counts_sql(_EVENTS)}"
HOT_ITEMS = f"SELECT * FROM {rankings_sql(_EVENTS)}"
DELIVERED_HOT_ITEMS = (
    f"SELECT * FROM {rankings_sql(select_valid_log_events('behavior'))}"
)
TOPIC_HOT_ITEMS = f"SELECT * FROM {rankings_sql(f'({TOPIC_EVENTS})')}"
REPORTS = format_ranking_reports(rankings_sql(_EVENTS), "item_id", "item")
CHANGELOG = diff_rankings(rankings_sql(_EVENTS), "item_id", 300)

STREAKS = f"""
    WITH marked AS (
        SELECT *, lag(window_end) OVER by_item IS DISTINCT FROM window_end - INTERVAL 5 MINUTE AS starts
        FROM {rankings_sql(_EVENTS)} WINDOW by_item AS (PARTITION BY item_id ORDER BY window_end)
    ), assigned AS (
        SELECT *, max(window_end) FILTER (starts) OVER (PARTITION BY item_id ORDER BY window_end) AS first_end
        FROM marked
    )
    SELECT item_id, first_end, max(window_end) AS last_end, count(*) AS n_windows, min(row_num) AS best_place,
           max(cnt) AS peak_cnt
    FROM assigned GROUP BY ALL
"""

HOT_ITEMS_BY_CATEGORY = f"""
    WITH counts AS (
        SELECT {HOUR_END_SQL} AS window_end, category_id, item_id, count(*) AS cnt
        FROM {_EVENTS} WHERE behavior = 'pv' AND item_id IS NOT NULL GROUP BY ALL
    ), shares AS (SELECT *, cnt / sum(cnt) OVER (PARTITION BY window_end, category_id) AS view_share FROM counts)
    SELECT window_end, category_id, row_num, item_id, cnt, view_share
    FROM {rank_top_n("shares", "item_id", 5, within="window_end, category_id")}
"""

HOT_ITEMS_WITHOUT_FRAUD = f"""
    WITH barred AS (
        SELECT user_id, ad_id, {SHOP_DATE_SQL} AS day FROM {select_events("ad_click_events")}
        WHERE ad_id IS NOT NULL GROUP BY ALL HAVING count(*) > 100
    ), clean AS (FROM (SELECT *, {SHOP_DATE_SQL} AS day FROM {_EVENTS}) ANTI JOIN barred USING (user_id, day))
    SELECT * FROM {rankings_sql("clean")}
"""

TRENDING_ITEMS = f"""
    WITH counts AS {view_counts_sql(_EVENTS)}, gains AS (
        SELECT now.*, coalesce(past.cnt, 0) AS prev_cnt, now.cnt - prev_cnt AS gain
        FROM counts AS now LEFT JOIN counts AS past
            ON past.item_id = now.item_id AND past.window_end = now.window_end - INTERVAL 1 HOUR
        WHERE gain > 0
    )
    SELECT window_end, row_num, item_id, cnt, prev_cnt, gain FROM {rank_top_n("gains", "item_id", 5, score="gain")}
"""

VIEW_TO_BUY = f"""
    WITH events AS (FROM {_EVENTS} WHERE user_id IS NOT NULL AND item_id IS NOT NULL), judged AS (
        SELECT item_id, EXISTS (
            FROM events AS b
            WHERE b.behavior = 'buy' AND b.user_id = v.user_id AND b.item_id = v.item_id
              AND (b.ts, b.seq) > (v.ts, v.seq) AND b.ts < v.ts + INTERVAL 900 SECOND
        ) AS converts
        FROM events AS v WHERE behavior = 'pv'
    )
    SELECT item_id, count(*) AS views, count(*) FILTER (converts) AS converted, converted / views AS rate
    FROM judged GROUP BY item_id
"""

# Exact counts for the values that the heavy-hitter sketch estimates.
EXACT_DAILY_ITEM_VIEWS = f"""
    SELECT {SHOP_DATE_SQL} AS day, item_id, count(*) AS views, sum(count(*)) OVER (PARTITION BY day) AS day_views
    FROM {_EVENTS} WHERE behavior = 'pv' AND item_id IS NOT NULL GROUP BY day, item_id
"""

CO_PURCHASED_ITEMS = """
    WITH baskets AS (
        SELECT user_id, item_id, count(*) OVER (PARTITION BY item_id) AS buyers
        FROM (SELECT DISTINCT user_id, item_id FROM shop_events WHERE behavior = 'buy' AND ts IS NOT NULL)
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    )
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS both_buyers, count(*) / a.buyers AS confidence,
           count(*) / a.buyers * (SELECT count(DISTINCT user_id) FROM baskets) / b.buyers AS lift,
           CAST(row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id) AS INT) AS row_num
    FROM baskets AS a JOIN baskets AS b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id, a.buyers, b.buyers QUALIFY row_num <= 5
"""
