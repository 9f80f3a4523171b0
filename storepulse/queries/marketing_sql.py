"""DuckDB SQL equivalents of the queries in :mod:`storepulse.queries.marketing`."""

from storepulse.queries.shared_sql import (
    count_per_window,
    assign_sliding_windows,
    select_events,
)

_NON_UNINSTALL_EVENTS = select_events(
    "promo_events", "ts IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'"
)
_WINDOWED_EVENTS = assign_sliding_windows(_NON_UNINSTALL_EVENTS, 3600, 5)
_KNOWN_USER_EVENTS = select_events(
    "promo_events", "ts IS NOT NULL AND user_id IS NOT NULL"
)

WITHOUT_UNINSTALLS = f"SELECT * FROM {_NON_UNINSTALL_EVENTS}"
COUNTS_BY_CHANNEL = (
    f"SELECT * FROM {count_per_window(_WINDOWED_EVENTS, 'channel, behavior')}"
)
TOTALS = f"SELECT 'total' AS channel, 'total' AS behavior, window_end, count(*) AS cnt FROM {_WINDOWED_EVENTS} GROUP BY 3"

CHANNEL_SHARES = f"""
    SELECT window_end, channel, cnt, CAST(sum(cnt) OVER (PARTITION BY window_end) AS BIGINT) AS total_cnt,
           cnt / total_cnt AS channel_share
    FROM {count_per_window(_WINDOWED_EVENTS, "channel")}
"""


def _next_stage_sql(
    stages: str, behavior: str, prev_ts_col: str, stage_ts_col: str
) -> str:
    return f"""(
        SELECT *, (
            SELECT min(ts) FROM {_KNOWN_USER_EVENTS} AS e
            WHERE e.user_id = s.user_id AND e.channel IS NOT DISTINCT FROM s.channel
              AND e.behavior = '{behavior}' AND e.ts >= s.{prev_ts_col}
        ) AS {stage_ts_col}
        FROM {stages} AS s
    )"""


FUNNEL = f"""
    WITH clicks AS (SELECT user_id, channel, min(ts) AS t1 FROM {_KNOWN_USER_EVENTS} WHERE behavior = 'CLICK' GROUP BY ALL),
         downloads AS {_next_stage_sql("clicks", "DOWNLOAD", "t1", "t2")},
         installs AS {_next_stage_sql("downloads", "INSTALL", "t2", "t3")},
         uninstalls AS {_next_stage_sql("installs", "UNINSTALL", "t3", "t4")}
    SELECT channel, count(t1) AS clicked, count(t2) AS downloaded, count(t3) AS installed, count(t4) AS uninstalled
    FROM uninstalls GROUP BY channel
"""

INSTALL_TO_BUY = f"""
    WITH installs AS (
        FROM {_KNOWN_USER_EVENTS} WHERE behavior = 'INSTALL'
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) = 1
    ), judged AS (
        SELECT channel, EXISTS (
            FROM {select_events("shop_events")} AS b
            WHERE b.behavior = 'buy' AND b.user_id = i.user_id AND b.ts >= i.ts AND b.ts < i.ts + INTERVAL 24 HOUR
        ) AS bought
        FROM installs AS i
    )
    SELECT channel, count(*) AS installers, count(*) FILTER (bought) AS buyers, buyers / installers AS rate
    FROM judged GROUP BY channel
"""
