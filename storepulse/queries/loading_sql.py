"""DuckDB SQL equivalents of the queries in :mod:`storepulse.queries.loading`."""

from storepulse.queries.shared_sql import LOG_FIELDS, select_valid_log_events, parse_log

BEHAVIOR_EVENTS = f"SELECT * FROM {select_valid_log_events('behavior')}"
REQUESTS = f"SELECT * FROM {select_valid_log_events('access')}"
AD_CLICKS = f"SELECT * FROM {select_valid_log_events('ad_click')}"
LOGINS = f"SELECT * FROM {select_valid_log_events('login')}"
ORDER_EVENTS = f"SELECT * FROM {select_valid_log_events('order')}"
RECEIPTS = f"SELECT * FROM {select_valid_log_events('receipt')}"

BAD_LINES = " UNION ALL ".join(
    f"SELECT seq, log_name, file_name, line, reason FROM {parse_log(name)} WHERE reason IS NOT NULL"
    for name in LOG_FIELDS
)

_MESSAGE_LINES = "(SELECT DISTINCT msg_partition, msg_offset, try(decode(msg_value)) AS line FROM behavior_topic)"
TOPIC_EVENTS = f"""
    SELECT msg_partition, msg_offset, user_id, item_id, category_id, behavior, ts
    FROM {parse_log("behavior", _MESSAGE_LINES)} WHERE reason IS NULL
"""

PUBLISHED_MESSAGES = """
    SELECT seq, 'hotItems' AS topic, CAST(NULL AS VARCHAR) AS msg_key, line AS msg_text,
           CAST(strlen(line) AS INT) AS n_bytes
    FROM log_lines WHERE log_name = 'behavior' AND line IS NOT NULL
"""

BROKER_RECORDS = f"SELECT seq, topic, msg_key AS key, hex(encode(msg_text)) AS value FROM ({PUBLISHED_MESSAGES})"

OFFSET_RANGES = f"""
    WITH messages AS (
        SELECT msg_partition, msg_offset, count(*) AS fetches, max(broker_ts) AS broker_ts,
               msg_offset - row_number() OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS run
        FROM behavior_topic GROUP BY msg_partition, msg_offset
    )
    SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
           CAST(sum(fetches - 1) AS BIGINT) AS refetched, count(*) - count(ts) AS bad_messages,
           run - lag(run) OVER (PARTITION BY msg_partition ORDER BY run) AS skipped_before,
           make_timestamp(epoch_us(max(broker_ts))) AS last_broker_ts
    FROM messages LEFT JOIN ({TOPIC_EVENTS}) USING (msg_partition, msg_offset) GROUP BY msg_partition, run
"""
