"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each is a subquery; times are naive UTC timestamps.

They favour simplicity over performance: every event is exploded into each of its windows, and every key is
handled by a standard window function.
"""

SHOP_DATE_SQL = "CAST(ts + INTERVAL 8 HOUR AS DATE)"
HOUR_END_SQL = "date_trunc('hour', ts) + INTERVAL 1 HOUR"
BIT_OFFSET_SQL = """list_reduce(
    [CAST(ascii(c) AS BIGINT) FOR c IN string_split(CAST(user_id AS VARCHAR), '')],
    lambda h, c: (h * 61 + c) % 536870912
)"""

LOG_FIELDS = {
    "behavior": ("user_id", "item_id", "category_id", "behavior", "ts"),
    "access": ("ip", "user_name", None, "ts", None, "http_method", "url"),
    "ad_click": ("user_id", "ad_id", "province", "city", "ts"),
    "login": ("user_id", "ip", "login_state", "ts"),
    "order": ("order_id", "event_type", "tx_id", "ts"),
    "receipt": ("tx_id", "pay_channel", "ts"),
}
_NUMERIC_FIELDS = ("user_id", "item_id", "category_id", "ad_id", "order_id")


def select_events(table: str, condition: str = "ts IS NOT NULL") -> str:
    """Select the rows of a typed event table that match ``condition``."""
    return f"(SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM {table} WHERE {condition})"


def parse_log(log_name: str, lines: str | None = None) -> str:
    """Parse log lines into typed fields and a rejection ``reason``, which is null for valid lines."""
    lines = lines or f"(SELECT * FROM log_lines WHERE log_name = '{log_name}')"
    fields = LOG_FIELDS[log_name]
    typed_columns = ", ".join(
        f"{_cast_field(log_name, name, f'f[{index}]')} AS {name}"
        for index, name in enumerate(fields, 1)
        if name
    )
    has_bad_id = (
        " OR ".join(f"{name} IS NULL" for name in fields if name in _NUMERIC_FIELDS)
        or "false"
    )
    return f"""(
        SELECT *, CASE WHEN coalesce(line, '') = '' THEN 'empty' WHEN len(f) < {len(fields)} THEN 'too_few_fields'
                       WHEN {has_bad_id} THEN 'bad_id' WHEN ts IS NULL THEN 'bad_time' END AS reason
        FROM (SELECT *, string_split(line, '{" " if log_name == "access" else ","}') AS f, {typed_columns} FROM {lines})
    )"""


def select_valid_log_events(log_name: str) -> str:
    """Select the valid lines of a log as typed events."""
    columns = ", ".join(name for name in LOG_FIELDS[log_name] if name)
    return f"(SELECT seq, {columns} FROM {parse_log(log_name)} WHERE reason IS NULL)"


def assign_sliding_windows(events: str, size_s: int = 3600, slide_s: int = 300) -> str:
    """Explode each event into one row per sliding window that contains it, adding ``window_end``."""
    return f"""(
        SELECT e.*, time_bucket(INTERVAL {slide_s} SECOND, ts) + to_seconds(step * {slide_s}) AS window_end
        FROM (SELECT *, unnest(generate_series(1, {size_s // slide_s})) AS step FROM {events}) AS e
    )"""


def count_per_window(windowed_events: str, keys: str) -> str:
    """Count rows per key and ``window_end``."""
    return f"(SELECT {keys}, window_end, count(*) AS cnt FROM {windowed_events} GROUP BY ALL)"


def rank_top_n(
    counts: str, key: str, n: int, within: str = "window_end", score: str = "cnt"
) -> str:
    """Select the top ``n`` rows per group by ``score``, adding ``row_num`` and breaking ties by ascending key."""
    return f"""(
        SELECT *, CAST(row_number() OVER (PARTITION BY {within} ORDER BY {score} DESC, {key}) AS INT) AS row_num
        FROM {counts} QUALIFY row_num <= {n}
    )"""


def diff_rankings(rankings: str, key: str, slide_s: int) -> str:
    """Select the entries added or removed between the rankings of consecutive windows."""
    return f"""
        WITH later AS (SELECT window_end, row_num, {key}, cnt FROM {rankings}),
             earlier AS (SELECT * REPLACE (window_end + INTERVAL {slide_s} SECOND AS window_end) FROM later)
        SELECT window_end, true AS is_add, row_num, {key}, cnt FROM (FROM later EXCEPT FROM earlier)
        UNION ALL SELECT window_end, false, row_num, {key}, cnt FROM (FROM earlier EXCEPT FROM later)
    """


def format_ranking_reports(rankings: str, key: str, label: str) -> str:
    """Format each window's ranking as a text report."""
    return f"""
        SELECT window_end, strftime(window_end, 'window end: %Y-%m-%d %H:%M:%S.0') || string_agg(
            chr(10) || 'No.' || row_num || ': {label} = ' || {key} || ' views = ' || cnt, '' ORDER BY row_num
        ) AS report
        FROM {rankings} GROUP BY window_end
    """


def _cast_field(log_name: str, field_name: str, raw_expr: str) -> str:
    bigint_expr = f"CASE WHEN regexp_full_match({raw_expr}, '[+-]?[0-9]+') THEN TRY_CAST({raw_expr} AS BIGINT) END"
    if field_name != "ts":
        return (
            bigint_expr if field_name in _NUMERIC_FIELDS else f"nullif({raw_expr}, '')"
        )
    if log_name != "access":
        return f"make_timestamp(CASE WHEN {bigint_expr} BETWEEN 0 AND 4102444799 THEN {bigint_expr} END * 1000000)"
    ts_expr = f"try_strptime({raw_expr}, '%d/%m/%Y:%H:%M:%S')"
    round_trip_check = f"strftime({ts_expr}, '%d/%m/%Y:%H:%M:%S') = {raw_expr}"
    return f"CASE WHEN {round_trip_check} AND year({ts_expr}) BETWEEN 1970 AND 2099 THEN {ts_expr} END"
