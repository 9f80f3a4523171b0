"""DuckDB reference queries for :mod:`storepulse.queries.disorder`."""

from storepulse.queries.shared_sql import HOUR_END_SQL, select_events
from storepulse.sources.tables import EVENT_TABLES

_MAX_PRIOR_TS = (
    "max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


def watermarked_sql(events: str, delay: str) -> str:
    """Return a subquery that adds ``watermark_ts``, the maximum timestamp of all preceding events minus ``delay``."""
    return (
        f"(SELECT *, {_MAX_PRIOR_TS} - INTERVAL {delay} AS watermark_ts FROM {events})"
    )


_BEHAVIOR = watermarked_sql(select_events("shop_events", "true"), "1 MILLISECOND")
_LOGINS = watermarked_sql(select_events("login_attempts", "true"), "3 SECOND")

BEHAVIOR_WATERMARKS = f"SELECT seq, ts, watermark_ts FROM {_BEHAVIOR}"
LOGIN_WATERMARKS = f"SELECT seq, ts, watermark_ts FROM {_LOGINS}"
LATE_EVENTS = f"SELECT * FROM {_BEHAVIOR} WHERE watermark_ts >= time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 1 HOUR"

OUT_OF_ORDER_EVENTS = f"""
    SELECT *, epoch_us(latest_ts) - epoch_us(ts) AS lag_us, latest_ts >= {HOUR_END_SQL} AS hour_closed
    FROM (SELECT seq, ts, {_MAX_PRIOR_TS} AS latest_ts FROM {select_events("shop_events")}) WHERE ts < latest_ts
"""

_LAGS = " UNION ALL ".join(f"""SELECT '{table.name}' AS stream_name,
               CASE WHEN ts IS NOT NULL THEN greatest(epoch_us({_MAX_PRIOR_TS}) - epoch_us(ts), 0) END AS lag_us
        FROM {table.name}""" for table in EVENT_TABLES)
EVENT_LAG_PROFILE = f"""
    SELECT stream_name,
           CASE WHEN lag_us IS NULL THEN 'no_time' WHEN lag_us = 0 THEN 'in_order' WHEN lag_us <= 1e6 THEN 'to_1s'
                WHEN lag_us <= 3e6 THEN 'to_3s' WHEN lag_us <= 60e6 THEN 'to_60s' WHEN lag_us <= 900e6 THEN 'to_900s'
                ELSE 'over_900s' END AS bucket,
           count(*) AS cnt, max(lag_us) AS max_lag_us
    FROM ({_LAGS}) GROUP BY ALL
"""
