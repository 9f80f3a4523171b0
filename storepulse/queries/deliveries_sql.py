"""DuckDB reference queries for :mod:`storepulse.queries.deliveries`, fully recomputed from historical and new data."""

from storepulse.queries import items_sql, orders_sql, payments_sql
from storepulse.queries.shared_sql import (
    HOUR_END_SQL,
    LOG_FIELDS,
    SHOP_DATE_SQL,
    select_valid_log_events,
    select_events,
)

_BEHAVIOR = f"""(
    SELECT *, false AS is_new FROM {select_events("shop_events")} UNION ALL SELECT *, true FROM {select_valid_log_events("behavior")}
)"""
_ORDER_EVENTS = (
    f"(FROM {orders_sql.EVENTS} UNION ALL FROM {select_valid_log_events('order')})"
)

MERGED_TRAFFIC = f"""
    SELECT {HOUR_END_SQL} AS window_end, count(*) AS views, count(DISTINCT user_id) AS visitors,
           CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS row_action
    FROM {_BEHAVIOR} WHERE behavior = 'pv' GROUP BY 1
"""

RESTATED_RANKS = f"""
    WITH a AS {items_sql.rankings_sql(select_events("shop_events"))}, b AS {items_sql.rankings_sql(_BEHAVIOR)}
    SELECT window_end, row_num, a.item_id AS old_item_id, a.cnt AS old_cnt, b.item_id, b.cnt
    FROM a FULL JOIN b USING (window_end, row_num)
    WHERE a.item_id IS DISTINCT FROM b.item_id OR a.cnt IS DISTINCT FROM b.cnt
"""

MERGED_STATUSES = f"""
    SELECT order_id, a.status AS old_status, b.status, b.create_ts, b.pay_ts
    FROM {orders_sql.statuses_sql(orders_sql.EVENTS)} AS a
    FULL JOIN {orders_sql.statuses_sql(_ORDER_EVENTS)} AS b USING (order_id)
"""

CARRIED_OVER_OUTCOMES = f"""
    WITH leftovers AS (
        SELECT replace(status, 'unmatched_', '') AS side, coalesce(pay_seq, receipt_seq) AS seq
        FROM {payments_sql.outcomes_sql(payments_sql.STORED_ENTRIES)} WHERE status <> 'matched'
    ), carried AS (
        SELECT * REPLACE (nullif(tx_id, '') AS tx_id) FROM {payments_sql.STORED_ENTRIES} SEMI JOIN leftovers USING (side, seq)
        UNION ALL BY NAME FROM {payments_sql.DELIVERED_ENTRIES}
    )
    SELECT tx_id, status, pay_source, pay_seq, receipt_source, receipt_seq FROM {payments_sql.outcomes_sql("carried")}
"""

_ALL_LINES = " UNION ALL BY NAME ".join(
    f"SELECT *, '{name}' AS log FROM {select_valid_log_events(name)}"
    for name in LOG_FIELDS
)

DAILY_REPORT = f"""
    WITH lines AS MATERIALIZED (
        SELECT *, {SHOP_DATE_SQL} AS day, row_number() OVER (PARTITION BY user_id, ad_id, day) AS click_no
        FROM ({_ALL_LINES})
    )
    SELECT day, count(*) AS n_lines, count(*) FILTER (behavior = 'pv') AS views,
           count(DISTINCT user_id) FILTER (behavior = 'pv') AS visitors,
           count(*) FILTER (http_method = 'GET' AND NOT regexp_matches(url, '[.](css|js|png|ico)$')) AS page_requests,
           count(*) FILTER (log = 'ad_click' AND click_no <= 100) AS billable_clicks,
           count(*) FILTER (login_state = 'fail') AS failed_logins,
           count(*) FILTER (event_type = 'create') AS creates,
           count(*) FILTER (event_type = 'create' AND NOT is_paid) AS timeouts,
           count(tx_id) FILTER (log = 'order') AS payments,
           count(*) FILTER (log = 'order' AND has_receipt) AS confirmed
    FROM (
        SELECT *,
            EXISTS (FROM lines AS p WHERE p.order_id = l.order_id AND p.event_type = 'pay'
                    AND (p.ts, p.seq) > (l.ts, l.seq) AND p.ts < l.ts + INTERVAL 900 SECOND) AS is_paid,
            EXISTS (FROM lines AS r WHERE r.tx_id = l.tx_id AND r.log = 'receipt'
                    AND r.ts BETWEEN l.ts - INTERVAL 3 SECOND AND l.ts + INTERVAL 5 SECOND) AS has_receipt
        FROM lines AS l
    )
    GROUP BY day
"""
