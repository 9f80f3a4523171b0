"""DuckDB SQL equivalents of the queries in :mod:`storepulse.queries.users`."""

from storepulse.queries.shared_sql import SHOP_DATE_SQL, select_events

_LOGS = _SHOP, _CLICKS, _ATTEMPTS, _PROMOS = [
    select_events(table, "user_id IS NOT NULL AND ts IS NOT NULL")
    for table in ("shop_events", "ad_click_events", "login_attempts", "promo_events")
]

PROFILES = f"""
    WITH seen AS (
        SELECT user_id AS id, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT {SHOP_DATE_SQL}) AS active_days
        FROM ({" UNION ALL ".join(f"SELECT user_id, ts FROM {log}" for log in _LOGS)}) GROUP BY user_id
    )
    SELECT id AS user_id, first_ts, last_ts, active_days,
        (SELECT count(*) FROM {_SHOP} WHERE user_id = id AND behavior = 'pv') AS views,
        (SELECT count(*) FROM {_SHOP} WHERE user_id = id AND behavior = 'buy') AS buys,
        (SELECT category_id FROM {_SHOP} WHERE user_id = id AND behavior = 'pv' AND category_id IS NOT NULL
         GROUP BY category_id ORDER BY count(*) DESC, category_id LIMIT 1) AS top_category_id,
        (SELECT count(ad_id) FROM {_CLICKS} WHERE user_id = id) AS ad_clicks,
        (SELECT province FROM {_CLICKS} WHERE user_id = id AND ad_id IS NOT NULL AND province <> ''
         ORDER BY ts DESC, seq DESC LIMIT 1) AS last_province,
        (SELECT count(*) FROM {_ATTEMPTS} WHERE user_id = id AND login_state = 'fail') AS failed_logins,
        (SELECT channel FROM {_PROMOS} WHERE user_id = id AND behavior = 'INSTALL'
         ORDER BY ts, seq LIMIT 1) AS install_channel
    FROM seen
"""
