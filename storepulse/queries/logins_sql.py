"""DuckDB SQL equivalents of the queries in :mod:`storepulse.queries.logins`."""

from storepulse.queries.disorder_sql import watermarked_sql
from storepulse.queries.shared_sql import (
    select_valid_log_events,
    assign_sliding_windows,
    select_events,
)

_ATTEMPTS = select_events("login_attempts", "ts IS NOT NULL AND user_id IS NOT NULL")
_WARNING_COLUMNS = "seq, user_id, first_fail_ts, last_fail_ts, message"


def _failure_pairs_sql(attempts: str) -> str:
    return f"""(
        SELECT *, lag(ts) OVER w AS first_fail_ts, ts AS last_fail_ts, lag(ip) OVER w AS first_ip,
               'login fail 2 times in 2s' AS message
        FROM {attempts} WINDOW w AS (PARTITION BY user_id ORDER BY seq)
        QUALIFY login_state = 'fail' AND lag(login_state) OVER w = 'fail'
            AND abs(epoch_us(ts) - epoch_us(first_fail_ts)) <= 2000000
    )"""


def _failure_runs_sql(attempts: str) -> str:
    return f"""(
        SELECT *, lag(seq, 2) OVER w AS first_seq, lag(seq) OVER w AS second_seq, lag(ts, 2) OVER w AS first_fail_ts,
               ts AS last_fail_ts, epoch_us(ts) - epoch_us(first_fail_ts) AS span_us,
               'login fail for 3 times in ' || (span_us // 1000000 + 1) || 's' AS message
        FROM {attempts} WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
        QUALIFY login_state = 'fail' AND lag(login_state) OVER w = 'fail' AND lag(login_state, 2) OVER w = 'fail'
            AND span_us < 3000000
    )"""


FAILURE_PAIRS = f"SELECT {_WARNING_COLUMNS} FROM {_failure_pairs_sql(_ATTEMPTS)}"
FAILURE_RUNS = f"SELECT {_WARNING_COLUMNS} FROM {_failure_runs_sql(_ATTEMPTS)}"
DELIVERED_FAILURE_PAIRS = f"SELECT {_WARNING_COLUMNS} FROM {_failure_pairs_sql(select_valid_log_events('login'))}"
DELIVERED_FAILURE_RUNS = f"SELECT {_WARNING_COLUMNS} FROM {_failure_runs_sql(select_valid_log_events('login'))}"

_RUN_COLUMNS = (
    "first_seq, second_seq, seq AS third_seq, user_id, first_fail_ts, last_fail_ts"
)
RUN_WATERMARK_COMPARISON = f"""
    WITH punctual AS (FROM {watermarked_sql(_ATTEMPTS, "3 SECOND")} WHERE coalesce(ts > watermark_ts, true)),
         whole AS (SELECT {_RUN_COLUMNS} FROM {_failure_runs_sql(_ATTEMPTS)}),
         live AS (SELECT {_RUN_COLUMNS} FROM {_failure_runs_sql("punctual")})
    SELECT *, 'both' AS found_by FROM (FROM whole INTERSECT FROM live)
    UNION ALL SELECT *, 'full_only' FROM (FROM whole EXCEPT FROM live)
    UNION ALL SELECT *, 'live_only' FROM (FROM live EXCEPT FROM whole)
"""

INCIDENTS = f"""
    WITH marked AS (
        SELECT *, lag(login_state) OVER w = 'fail' AND ts <= lag(ts) OVER w + INTERVAL 2 SECOND AS continues,
               lead(login_state) OVER w = 'success' AND lead(ts) OVER w <= ts + INTERVAL 2 SECOND AS succeeds
        FROM {_ATTEMPTS} WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
    ), chained AS (
        SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY ts, seq) AS chain
        FROM marked WHERE login_state = 'fail'
    )
    SELECT first(seq ORDER BY ts, seq) AS first_seq, user_id, min(ts) AS first_fail_ts, max(ts) AS last_fail_ts,
           count(*) AS failures, count(DISTINCT nullif(ip, '')) AS n_ips,
           last(succeeds IS TRUE ORDER BY ts, seq) AS broke_in
    FROM chained GROUP BY user_id, chain HAVING failures >= 3
"""

PASSWORD_SPRAYING_IPS = f"""
    SELECT ip, window_end, count(DISTINCT user_id) FILTER (login_state = 'fail') AS failed_users,
           count(*) FILTER (login_state = 'fail') AS failures, count(*) AS attempts
    FROM {assign_sliding_windows(_ATTEMPTS)} WHERE ip <> '' GROUP BY ALL HAVING failed_users >= 10
"""

ATTACK_RINGS = f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT * FROM (SELECT user_id, unnest([first_ip, ip]) AS ip FROM {_failure_pairs_sql(_ATTEMPTS)}) WHERE ip <> ''
    ), reach(user_id, ip) AS (
        FROM links
        UNION
        SELECT reach.user_id, onward.ip
        FROM reach JOIN links AS sharer USING (ip) JOIN links AS onward ON onward.user_id = sharer.user_id
    )
    SELECT reach.user_id, min(links.user_id) AS ring_id, count(DISTINCT links.user_id) AS ring_users,
           count(DISTINCT ip) AS ring_ips
    FROM reach JOIN links USING (ip) GROUP BY reach.user_id
"""
