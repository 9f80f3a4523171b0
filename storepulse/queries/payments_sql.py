"""DuckDB SQL equivalents of the queries in :mod:`storepulse.queries.payments`."""

from storepulse.queries import orders_sql
from storepulse.queries.shared_sql import (
    SHOP_DATE_SQL,
    select_valid_log_events,
    select_events,
)

_PAIR_COLUMNS = "pay_seq, order_id, pay_ts, receipt_seq, pay_channel, receipt_ts"


def entries_sql(order_events: str, receipts: str, source: str) -> str:
    """Build SQL that unions payments and receipts, tagging each row with its source name."""
    return f"""(
        SELECT 'pay' AS side, seq, tx_id, ts, order_id, '{source}' AS source FROM {order_events} WHERE tx_id <> ''
        UNION ALL BY NAME SELECT 'receipt' AS side, seq, tx_id, ts, pay_channel, '{source}' AS source FROM {receipts}
    )"""


def outcomes_sql(entries: str, tolerance: str = "5 SECOND") -> str:
    """Build SQL for matched and unmatched entries, greedily pairing adjacent payments and receipts in time order."""
    return f"""(
        WITH linked AS (
            SELECT *, row_number() OVER w AS place,
                   tx_id <> '' AND side <> lag(side) OVER w AND ts <= lag(ts) OVER w + INTERVAL {tolerance} AS links
            FROM {entries} WINDOW w AS (PARTITION BY tx_id ORDER BY ts, side, source DESC, seq)
        ), chained AS (
            SELECT *, max(place) FILTER (links IS NOT TRUE) OVER (PARTITION BY tx_id ORDER BY place) AS chain
            FROM linked
        )
        SELECT tx_id, CASE WHEN count(*) = 2 THEN 'matched' ELSE 'unmatched_' || min(side) END AS status,
               min(seq) FILTER (side = 'pay') AS pay_seq, min(seq) FILTER (side = 'receipt') AS receipt_seq,
               min(ts) FILTER (side = 'pay') AS pay_ts, min(ts) FILTER (side = 'receipt') AS receipt_ts,
               min(source) FILTER (side = 'pay') AS pay_source, min(source) FILTER (side = 'receipt') AS receipt_source,
               min(order_id) AS order_id, min(pay_channel) AS pay_channel,
               (epoch_us(receipt_ts) - epoch_us(pay_ts)) / 1e6 AS gap_s
        FROM chained GROUP BY tx_id, chain, (place - chain) // 2
    )"""


def _interval_join_sql(entries: str) -> str:
    return f"""
        WITH book AS {entries}
        SELECT p.tx_id, p.seq AS pay_seq, p.order_id, p.ts AS pay_ts, r.seq AS receipt_seq, r.pay_channel,
               r.ts AS receipt_ts
        FROM book AS p JOIN book AS r ON r.tx_id = p.tx_id
        WHERE p.side = 'pay' AND r.side = 'receipt'
          AND r.ts BETWEEN p.ts - INTERVAL 3 SECOND AND p.ts + INTERVAL 5 SECOND
    """


STORED_ENTRIES = entries_sql(
    select_events("order_events"), select_events("pay_receipts"), "stored"
)
DELIVERED_ENTRIES = entries_sql(
    select_valid_log_events("order"), select_valid_log_events("receipt"), "new"
)

PAYMENTS = f"SELECT * FROM {select_events('order_events')} WHERE tx_id <> ''"
ENTRIES = f"SELECT * EXCLUDE (source) FROM {STORED_ENTRIES}"
INTERVAL_JOINED_RECEIPTS = _interval_join_sql(STORED_ENTRIES)
DELIVERED_INTERVAL_JOINED_RECEIPTS = _interval_join_sql(DELIVERED_ENTRIES)
PAIRS = f"SELECT tx_id, status, {_PAIR_COLUMNS} FROM {outcomes_sql(STORED_ENTRIES)} WHERE status = 'matched'"
DELIVERED_OUTCOMES = (
    f"SELECT tx_id, status, {_PAIR_COLUMNS} FROM {outcomes_sql(DELIVERED_ENTRIES)}"
)
OUTCOMES_WITHOUT_LIMIT = f"SELECT tx_id, status, pay_seq, receipt_seq, gap_s FROM {outcomes_sql(STORED_ENTRIES, '20000 YEAR')}"

UNMATCHED_PAYMENTS = f"""
    SELECT pay_seq AS seq, order_id, tx_id, pay_ts AS ts,
           (SELECT count(*) FROM {STORED_ENTRIES} AS e WHERE e.side = 'receipt' AND e.tx_id = o.tx_id) AS receipts_with_id
    FROM {outcomes_sql(STORED_ENTRIES)} AS o WHERE status = 'unmatched_pay'
"""

UNMATCHED_RECEIPTS = f"""
    SELECT receipt_seq AS seq, tx_id, pay_channel, receipt_ts AS ts,
           (SELECT count(*) FROM {STORED_ENTRIES} AS e WHERE e.side = 'pay' AND e.tx_id = o.tx_id) AS payments_with_id
    FROM {outcomes_sql(STORED_ENTRIES)} AS o WHERE status = 'unmatched_receipt'
"""

DAILY_STATEMENT = f"""
    SELECT {SHOP_DATE_SQL} AS day, status, pay_channel, count(*) AS cnt, avg(gap_s) AS mean_gap_s
    FROM (SELECT *, coalesce(pay_ts, receipt_ts) AS ts FROM {outcomes_sql(STORED_ENTRIES)}) GROUP BY ALL
"""

TIMELINE = f"""
    SELECT side, seq, tx_id, row_number() OVER (PARTITION BY tx_id ORDER BY ts NULLS LAST, side, seq) AS step_no, ts,
           order_id, event_type, pay_channel
    FROM (
        SELECT 'pay' AS side, * FROM {select_events("order_events", "tx_id <> ''")}
        UNION ALL BY NAME SELECT 'receipt' AS side, * FROM {select_events("pay_receipts", "tx_id <> ''")}
    )
"""

SETTLEMENT = f"""
    WITH first_pays AS (
        SELECT order_id, nullif(tx_id, '') AS tx_id FROM {orders_sql.EVENTS} WHERE event_type = 'pay'
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) = 1
    )
    SELECT order_id, status, p.tx_id, r.seq AS receipt_seq, r.pay_channel, r.seq IS NOT NULL AS settled
    FROM {orders_sql.statuses_sql(orders_sql.EVENTS)} LEFT JOIN first_pays AS p USING (order_id)
    LEFT JOIN {select_events("pay_receipts")} AS r
        ON r.tx_id = p.tx_id AND r.ts BETWEEN pay_ts - INTERVAL 3 SECOND AND pay_ts + INTERVAL 5 SECOND
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY r.ts, r.seq) = 1
"""

DUPLICATE_PAYMENTS = f"""
    SELECT order_id, count(DISTINCT tx_id) AS n_tx,
           count(DISTINCT tx_id) FILTER (tx_id IN (SELECT tx_id FROM pay_receipts)) AS n_confirmed,
           min(ts) AS first_pay_ts, max(ts) AS last_pay_ts
    FROM {orders_sql.EVENTS} WHERE event_type = 'pay' AND tx_id <> '' GROUP BY order_id HAVING n_tx >= 2
"""

OUTCOMES_BY_ARRIVAL = f"""
    WITH lines AS (
        SELECT *, max(ts) FILTER (is_pay) OVER earlier AS pay_clock, max(ts) FILTER (NOT is_pay) OVER earlier AS clock
        FROM (SELECT *, true AS is_pay FROM {select_valid_log_events("order")}
              UNION ALL BY NAME SELECT *, false AS is_pay FROM {select_valid_log_events("receipt")})
        WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ),
    entries AS (
        SELECT *, coalesce(tx_id IS NOT NULL AND lag(is_pay) OVER arrivals <> is_pay AND (
            pay_clock IS NULL OR clock IS NULL OR least(pay_clock, clock) <= lag(ts) OVER arrivals + INTERVAL 5 SECOND
        ), false) AS is_awaited
        FROM lines WHERE tx_id IS NOT NULL OR NOT is_pay WINDOW arrivals AS (PARTITION BY tx_id ORDER BY seq)
    ),
    chained AS (SELECT *, max(seq) FILTER (NOT is_awaited) OVER (PARTITION BY tx_id ORDER BY seq) AS head FROM entries),
    walked AS (SELECT *, (row_number() OVER (PARTITION BY head ORDER BY seq) + 1) // 2 AS step FROM chained)
    SELECT tx_id,
           CASE WHEN count(*) = 2 THEN 'matched' WHEN bool_or(is_pay) THEN 'unmatched_pay' ELSE 'unmatched_receipt' END
               AS status,
           max(seq) FILTER (is_pay) AS pay_seq, max(order_id) AS order_id,
           max(seq) FILTER (NOT is_pay) AS receipt_seq, max(pay_channel) AS pay_channel
    FROM walked GROUP BY tx_id, head, step
"""
