"""Page popularity from web-server requests, including the effect of late-arriving data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.times import to_micros, micros_between
from storepulse.operators.graphs import page_rank
from storepulse.operators.lateness import (
    count_accepted_by_pane,
    first_open_window,
    is_too_late,
    with_watermark,
)
from storepulse.operators.patterns import EVENT_TIME_ORDER_COLUMNS
from storepulse.operators.ranking import (
    find_rank_changes,
    leaderboards,
    format_ranking_reports,
)
from storepulse.operators.sequences import KeyedSequences
from storepulse.operators.windows import (
    WINDOW_RANGE_COLUMNS,
    Windows,
    explode_windows,
    count_by_sliding_window,
    sum_into_spans,
    window_totals,
)
from storepulse.plans.traffic import SESSION_GAP
from storepulse.sources.storage import checkpoint_to_shared_dir

PAGE_WINDOWS = Windows(size=timedelta(minutes=10), slide=timedelta(seconds=5))
TOP_PAGES = 3

# How far out of order requests may arrive, and how long after its end a window still accepts late updates.
REQUEST_WATERMARK_DELAY = timedelta(seconds=1)
ALLOWED_LATENESS = timedelta(minutes=1)

# URLs with these suffixes are static assets rather than pages.
ASSET_SUFFIXES = (".css", ".js", ".png", ".ico")


def get_requests(requests: DataFrame) -> DataFrame:
    """Keep requests whose HTTP method is exactly ``GET``."""
    return requests.where(F.col("http_method") == "GET")


def exclude_static_assets(requests: DataFrame) -> DataFrame:
    """Drop requests whose URL is null or has a static asset suffix.

    Matching is case-sensitive and does not strip query strings.
    """
    for suffix in ASSET_SUFFIXES:
        requests = requests.where(~F.col("url").endswith(suffix))
    return requests


def filter_page_requests(requests: DataFrame) -> DataFrame:
    """Keep ``GET`` requests for pages with a non-null ``ts``."""
    return exclude_static_assets(get_requests(requests)).where(F.col("ts").isNotNull())


def count_page_hits(requests: DataFrame, windows: Windows = PAGE_WINDOWS) -> DataFrame:
    """Count page requests per URL and sliding window, regardless of lateness."""
    return count_by_sliding_window(filter_page_requests(requests), windows, ["url"])


def watermark_page_requests(
    requests: DataFrame,
    delay: timedelta = REQUEST_WATERMARK_DELAY,
    prev_max_ts_us: int | None = None,
) -> DataFrame:
    """Return page requests with the watermark at their arrival. Non-page requests also advance the watermark."""
    return filter_page_requests(
        with_watermark(requests.where(F.col("ts").isNotNull()), delay, prev_max_ts_us)
    )


def count_accepted_page_hits(
    watermarked: DataFrame,
    windows: Windows = PAGE_WINDOWS,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Count the page requests per URL and window that arrived before the window closed."""
    return window_totals(
        count_accepted_by_pane(watermarked, windows, "url", lateness), windows, ["url"]
    )


def rank_hot_pages(
    watermarked: DataFrame,
    windows: Windows = PAGE_WINDOWS,
    lateness: timedelta = ALLOWED_LATENESS,
    n: int = TOP_PAGES,
) -> DataFrame:
    """Return the ``n`` most requested pages per window, counting only requests that arrived before it closed."""
    return leaderboards(
        count_accepted_by_pane(watermarked, windows, "url", lateness), windows, "url", n
    )


def page_reports(boards: DataFrame) -> DataFrame:
    """Format page leaderboards as one text report per window."""
    return format_ranking_reports(boards, "url", key_label="url", count_label="views")


def find_late_requests(
    watermarked: DataFrame,
    windows: Windows = PAGE_WINDOWS,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return the page requests that arrived after all of their windows had closed."""
    return watermarked.where(is_too_late(windows, lateness)).select(
        "seq", "ip", "user_name", "url", "ts", "watermark_ts"
    )


def compute_page_hit_revisions(
    watermarked: DataFrame,
    windows: Windows = PAGE_WINDOWS,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return the initial, final and ignored request counts for each URL and window with a late request."""

    def make_window_range(status: str, start: Column, stop: Column) -> Column:
        last_window = F.least(stop - 1, windows.last("ts"))
        return F.struct(
            F.lit(status).alias("fate"),
            start.alias("first_window"),
            last_window.alias("last_window"),
        )

    first_open = first_open_window(windows, lateness)
    first_unpublished = first_open_window(windows, timedelta(0))
    window_ranges = F.array(
        make_window_range("ignored", windows.first("ts"), first_open),
        make_window_range("accepted_late", first_open, first_unpublished),
        make_window_range("on_time", first_unpublished, windows.last("ts") + 1),
    )
    statuses = ["ignored", "accepted_late", "on_time"]
    panes = (
        watermarked.select("url", F.inline(window_ranges))
        .where(F.col("first_window") <= F.col("last_window"))
        .groupBy("url", *WINDOW_RANGE_COLUMNS)
        .agg(
            *(F.count_if(F.col("fate") == status).alias(status) for status in statuses)
        )
    )
    revised_spans = sum_into_spans(panes, windows, ["url"], statuses).where(
        F.col("ignored") + F.col("accepted_late") > 0
    )
    return explode_windows(revised_spans, windows).select(
        "url",
        "window_end",
        F.col("on_time").alias("first_cnt"),
        (F.col("on_time") + F.col("accepted_late")).alias("final_cnt"),
        F.col("ignored").alias("ignored_cnt"),
    )


def compute_hot_page_revisions(
    watermarked: DataFrame,
    windows: Windows = PAGE_WINDOWS,
    lateness: timedelta = ALLOWED_LATENESS,
    n: int = TOP_PAGES,
) -> DataFrame:
    """Return the ranks at which a window's final ranking differs from the one published when the window ended."""
    requests = checkpoint_to_shared_dir(watermarked.select("url", "ts", "watermark_ts"))
    initial_ranking = rank_hot_pages(requests, windows, timedelta(0), n)
    final_ranking = rank_hot_pages(requests, windows, lateness, n)
    column_mapping = {
        "old_url": "first_url",
        "old_cnt": "first_cnt",
        "url": "final_url",
        "cnt": "final_cnt",
    }
    return find_rank_changes(initial_ranking, final_ranking, "url").withColumnsRenamed(
        column_mapping
    )


def count_page_transitions(
    requests: DataFrame, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count an IP's direct transitions between different pages within ``max_gap``, as ``(source, target, weight)``."""
    visits = (
        filter_page_requests(requests)
        .where(F.col("ip").isNotNull())
        .select("ip", "ts", "seq", "url")
    )
    return (
        KeyedSequences.of(visits, ["ip"], EVENT_TIME_ORDER_COLUMNS)
        .neighbours(["ts", "url"], previous=-1)
        .rows()
        .where(
            (F.col("previous.url") != F.col("url"))
            & (micros_between("previous.ts", "ts") <= to_micros(max_gap))
        )
        .groupBy(F.col("previous.url").alias("source"), F.col("url").alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def compute_page_rank(
    requests: DataFrame, max_gap: timedelta = SESSION_GAP, damping: float = 0.85
) -> DataFrame:
    """Return each page's inbound transition count and its PageRank in the transition graph."""
    transitions = checkpoint_to_shared_dir(count_page_transitions(requests, max_gap))
    pages = filter_page_requests(requests).select(F.col("url").alias("node")).distinct()
    inbound_counts = transitions.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    return (
        page_rank(pages, transitions, damping)
        .join(inbound_counts, "node", "left")
        .select(
            F.col("node").alias("url"),
            F.coalesce("moves_in", F.lit(0)).alias("moves_in"),
            "score",
        )
    )
