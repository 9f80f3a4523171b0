"""DuckDB SQL equivalents of the queries in :mod:`storepulse.queries.orders`."""

from storepulse.queries.shared_sql import select_valid_log_events, select_events

EVENTS = select_events("order_events", "ts IS NOT NULL AND order_id IS NOT NULL")


def statuses_sql(events: str) -> str:
    """Build SQL that returns each order's earliest create and pay timestamps, deadline and status."""
    return f"""(
        SELECT order_id, min(ts) FILTER (event_type = 'create') AS create_ts,
               min(ts) FILTER (event_type = 'pay') AS pay_ts, create_ts + INTERVAL 900 SECOND AS deadline,
               CASE WHEN pay_ts IS NULL THEN 'timeout' WHEN create_ts IS NULL THEN 'pay_without_create'
                    WHEN pay_ts < deadline THEN 'paid' ELSE 'paid_late' END AS status
        FROM {events} WHERE event_type IN ('create', 'pay') GROUP BY order_id
    )"""


def _outcomes_with_grace_sql(events: str) -> str:
    return f"""
        SELECT order_id, outcome AS status, CASE WHEN outcome <> 'pay_without_create' THEN deadline END AS deadline
        FROM (
            SELECT *, unnest(
                CASE WHEN pay_ts > deadline + INTERVAL 3 SECOND OR create_ts > pay_ts + INTERVAL 3 SECOND
                     THEN ['timeout', 'pay_without_create'] ELSE [status] END
            ) AS outcome
            FROM {statuses_sql(events)}
        )
    """


def _create_outcomes_sql(events: str) -> str:
    return f"""
        WITH events AS {events}
        SELECT c.seq, c.order_id, CASE WHEN count(p.ts) > 0 THEN 'paid' ELSE 'timeout' END AS status,
               c.ts + INTERVAL 900 SECOND AS deadline, min(p.ts) AS pay_ts
        FROM events AS c LEFT JOIN events AS p
            ON p.order_id = c.order_id AND p.event_type = 'pay' AND (p.ts, p.seq) > (c.ts, c.seq)
            AND p.ts < c.ts + INTERVAL 900 SECOND
        WHERE c.event_type = 'create' GROUP BY c.seq, c.order_id, c.ts
    """


STATUSES = (
    f"SELECT order_id, status, create_ts, pay_ts, deadline FROM {statuses_sql(EVENTS)}"
)
OUTCOMES_WITH_GRACE = _outcomes_with_grace_sql(EVENTS)
DELIVERED_OUTCOMES_WITH_GRACE = _outcomes_with_grace_sql(
    select_valid_log_events("order")
)
PAID_CREATES = f"SELECT * FROM ({_create_outcomes_sql(EVENTS)}) WHERE status = 'paid'"
TIMED_OUT_CREATES = (
    f"SELECT * FROM ({_create_outcomes_sql(EVENTS)}) WHERE status = 'timeout'"
)
DELIVERED_CREATE_OUTCOMES = _create_outcomes_sql(select_valid_log_events("order"))

BACKLOG = f"""
    WITH marks AS (
        SELECT *, unnest(generate_series(
            time_bucket(INTERVAL 5 MINUTE, create_ts), deadline + INTERVAL 10 MINUTE, INTERVAL 5 MINUTE
        )) AS mark_ts
        FROM {statuses_sql(EVENTS)}
    )
    SELECT mark_ts,
           count(*) FILTER (create_ts <= mark_ts AND mark_ts < deadline AND (pay_ts <= mark_ts) IS NOT TRUE)
               AS open_orders,
           count(*) FILTER (
               mark_ts - INTERVAL 5 MINUTE < deadline AND deadline <= mark_ts AND status IN ('timeout', 'paid_late')
           ) AS timed_out
    FROM marks GROUP BY mark_ts HAVING open_orders + timed_out > 0
"""

# Each day's latencies in ascending order, from which the quantiles are approximated.
SORTED_LATENCIES = f"""
    SELECT CAST(create_ts + INTERVAL 8 HOUR AS DATE) AS day,
           list_sort(list((epoch_us(pay_ts) - epoch_us(create_ts)) / 1e6)) AS latencies
    FROM {statuses_sql(EVENTS)} WHERE pay_ts >= create_ts GROUP BY day
"""

ORDER_ALERTS = f"""
    WITH used AS (
        SELECT *, max(ts) OVER (ORDER BY seq) AS clock
        FROM {select_events("order_events", "order_id IS NOT NULL AND ts IS NOT NULL")}
    ),
    firsts AS (
        FROM used WHERE event_type IN ('create', 'pay')
        QUALIFY row_number() OVER (PARTITION BY order_id, event_type ORDER BY seq) = 1
    ),
    opened AS (
        SELECT order_id, seq, ts, event_type = 'create' AS by_create,
               ts + to_seconds(if(event_type = 'create', 900, 0)) AS due_ts,
               lead(seq) OVER arrivals AS closed_seq, lead(ts) OVER arrivals AS partner_ts
        FROM firsts WINDOW arrivals AS (PARTITION BY order_id ORDER BY seq) QUALIFY row_number() OVER arrivals = 1
    ),
    triggered AS (
        SELECT opened.*, min(used.seq) AS raised_seq
        FROM opened LEFT JOIN used ON used.seq >= opened.seq AND clock >= due_ts + INTERVAL 3 SECOND GROUP BY ALL
    )
    SELECT order_id, if(by_create, 'timeout', 'pay_without_create') AS alert, due_ts, raised_seq, closed_seq,
           CASE WHEN closed_seq IS NULL THEN 'standing'
                WHEN if(by_create, partner_ts - ts, ts - partner_ts) < INTERVAL 900 SECOND THEN 'paid'
                ELSE 'paid_late' END AS outcome
    FROM triggered WHERE closed_seq IS NULL OR closed_seq > raised_seq
"""
