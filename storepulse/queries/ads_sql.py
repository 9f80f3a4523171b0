"""DuckDB reference queries for :mod:`storepulse.queries.ads`."""

from storepulse.queries.shared_sql import (
    SHOP_DATE_SQL,
    count_per_window,
    select_valid_log_events,
    assign_sliding_windows,
    rank_top_n,
    select_events,
)


def _numbered_clicks_sql(clicks: str) -> str:
    return f"""(
        SELECT *, {SHOP_DATE_SQL} AS day, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY seq) AS click_no,
               row_number() OVER (PARTITION BY user_id, ad_id ORDER BY seq) AS lifetime_no
        FROM {clicks} WHERE user_id IS NOT NULL AND ad_id IS NOT NULL
    )"""


def _passed_counts_sql(numbered_clicks: str, keys: str) -> str:
    return count_per_window(
        assign_sliding_windows(f"(FROM {numbered_clicks} WHERE click_no <= 100)"), keys
    )


_CLICKS = _numbered_clicks_sql(select_events("ad_click_events"))

PASSED_CLICKS = f"SELECT seq, user_id, ad_id, province, city, ts, click_no FROM {_CLICKS} WHERE click_no <= 100"
PROVINCE_COUNTS = f"SELECT * FROM {_passed_counts_sql(_CLICKS, 'province')}"
DELIVERED_PROVINCE_COUNTS = f"SELECT * FROM {_passed_counts_sql(_numbered_clicks_sql(select_valid_log_events('ad_click')), 'province')}"

WARNINGS = f"""
    SELECT seq, user_id, ad_id, ts, click_no, 'click over 100times.' AS message FROM {_CLICKS} WHERE click_no > 100
"""

BLACKLIST = f"""
    SELECT user_id, ad_id, day, min(seq) AS warn_seq, arg_min(ts, seq) AS warn_ts, count(*) AS dropped
    FROM {_CLICKS} WHERE click_no > 100 GROUP BY ALL
"""

LIFETIME_WARNINGS = f"""
    SELECT user_id, ad_id, min(seq) AS warn_seq, arg_min(ts, seq) AS warn_ts, count(*) AS dropped,
           max(click_no) > 100 AS over_daily_cap
    FROM {_CLICKS} WHERE lifetime_no > 100 GROUP BY ALL
"""

FRAUD_IMPACT = f"""
    SELECT ad_id, day, count(*) FILTER (click_no <= 100) AS passed, count(*) FILTER (click_no > 100) AS dropped,
           count(DISTINCT user_id) AS clickers, count(*) FILTER (click_no = 101) AS offenders,
           dropped / count(*) AS dropped_share
    FROM {_CLICKS} GROUP BY ad_id, day
"""

TOP_ADS_BY_PROVINCE = f"""
    SELECT window_end, province, row_num, ad_id, cnt
    FROM {rank_top_n(_passed_counts_sql(_CLICKS, "province, ad_id"), "ad_id", 5, within="window_end, province")}
"""

ATTRIBUTED_PURCHASES = f"""
    SELECT b.seq, b.user_id, b.item_id, b.ts, c.seq AS click_seq, c.ad_id, c.province, c.ts AS click_ts
    FROM {select_events("shop_events", "behavior = 'buy' AND ts IS NOT NULL")} AS b
    LEFT JOIN {_numbered_clicks_sql(select_events("ad_click_events"))} AS c
        ON c.user_id = b.user_id AND c.click_no <= 100 AND c.ts <= b.ts AND c.ts > b.ts - INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.ts DESC, c.seq DESC) = 1
"""
