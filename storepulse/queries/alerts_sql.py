"""DuckDB reference queries for :mod:`storepulse.queries.alerts`."""

from storepulse.queries import ads_sql, logins_sql, orders_sql

ALERTS = f"""
    SELECT 'black-user' AS label, seq, ts, user_id AS subject_id FROM ({ads_sql.WARNINGS})
    UNION ALL SELECT 'login-fail', seq, last_fail_ts, user_id FROM ({logins_sql.FAILURE_PAIRS})
    UNION ALL SELECT 'order-timeout', seq, deadline - INTERVAL 900 SECOND, order_id
    FROM ({orders_sql.TIMED_OUT_CREATES})
"""

ALERT_LINES = f"""
    SELECT label || '> {{"seq":' || seq || ',"ts":"' || strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ')
           || '","subject_id":' || subject_id || '}}' AS line
    FROM ({ALERTS})
"""
