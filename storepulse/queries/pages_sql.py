"""DuckDB SQL equivalents of the queries in :mod:`storepulse.queries.pages`."""

from storepulse.queries.disorder_sql import watermarked_sql
from storepulse.queries.shared_sql import (
    diff_rankings,
    format_ranking_reports,
    count_per_window,
    select_valid_log_events,
    assign_sliding_windows,
    rank_top_n,
    select_events,
)

_IS_GET = "http_method = 'GET'"
_IS_NOT_ASSET = r"NOT regexp_matches(url, '\.(css|js|png|ico)\z')"
_IS_ON_TIME = "coalesce(watermark_ts < window_end, true)"
_IS_ACCEPTED = "coalesce(watermark_ts < window_end + INTERVAL 60 SECOND, true)"


def _page_requests_sql(requests: str) -> str:
    return f"(FROM {watermarked_sql(requests, '1 SECOND')} WHERE {_IS_GET} AND {_IS_NOT_ASSET})"


def _page_hits_sql(requests: str, condition: str) -> str:
    return count_per_window(
        f"(FROM {assign_sliding_windows(_page_requests_sql(requests), 600, 5)} WHERE {condition})",
        "url",
    )


def _rankings_sql(requests: str, condition: str) -> str:
    return f"(SELECT window_end, row_num, url, cnt FROM {rank_top_n(_page_hits_sql(requests, condition), 'url', 3)})"


_REQUESTS = select_events("web_requests")

GET_REQUESTS = f"SELECT * FROM {select_events('web_requests', _IS_GET)}"
REQUESTS_WITHOUT_ASSETS = (
    f"SELECT * FROM {select_events('web_requests', _IS_NOT_ASSET)}"
)
PAGE_HITS = f"SELECT * FROM {_page_hits_sql(_REQUESTS, 'true')}"
ACCEPTED_PAGE_HITS = f"SELECT * FROM {_page_hits_sql(_REQUESTS, _IS_ACCEPTED)}"
HOT_PAGES = f"SELECT * FROM {_rankings_sql(_REQUESTS, _IS_ACCEPTED)}"
DELIVERED_HOT_PAGES = (
    f"SELECT * FROM {_rankings_sql(select_valid_log_events('access'), _IS_ACCEPTED)}"
)
CHANGELOG = diff_rankings(_rankings_sql(_REQUESTS, _IS_ACCEPTED), "url", 5)
REPORTS = format_ranking_reports(_rankings_sql(_REQUESTS, _IS_ACCEPTED), "url", "url")

PAGE_HIT_REVISIONS = f"""
    SELECT url, window_end, count(*) FILTER ({_IS_ON_TIME}) AS first_cnt, count(*) FILTER ({_IS_ACCEPTED}) AS final_cnt,
           count(*) FILTER (NOT {_IS_ACCEPTED}) AS ignored_cnt
    FROM {assign_sliding_windows(_page_requests_sql(_REQUESTS), 600, 5)} GROUP BY url, window_end HAVING count(*) > first_cnt
"""

HOT_PAGE_REVISIONS = f"""
    WITH a AS {_rankings_sql(_REQUESTS, _IS_ON_TIME)}, b AS {_rankings_sql(_REQUESTS, _IS_ACCEPTED)}
    SELECT window_end, row_num, a.url AS first_url, a.cnt AS first_cnt, b.url AS final_url, b.cnt AS final_cnt
    FROM a FULL JOIN b USING (window_end, row_num)
    WHERE a.url IS DISTINCT FROM b.url OR a.cnt IS DISTINCT FROM b.cnt
"""

LATE_REQUESTS = f"""
    SELECT seq, ip, user_name, url, ts, watermark_ts FROM {_page_requests_sql(_REQUESTS)}
    WHERE watermark_ts >= time_bucket(INTERVAL 5 SECOND, ts) + INTERVAL 660 SECOND
"""

# Vertices and weighted edges of the PageRank graph.

PAGES = f"SELECT DISTINCT url FROM {_page_requests_sql(_REQUESTS)}"

PAGE_TRANSITIONS = f"""
    WITH steps AS (
        SELECT lag(url) OVER w AS source, url AS target, ts <= lag(ts) OVER w + INTERVAL 1800 SECOND AS is_close
        FROM {_page_requests_sql(_REQUESTS)} WHERE ip IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY ts, seq)
    )
    SELECT source, target, count(*) AS weight FROM steps WHERE is_close AND source <> target GROUP BY ALL
"""
