"""Streaming job that ranks the most requested pages."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.lateness import count_accepted_by_pane
from storepulse.operators.ranking import leaderboards
from storepulse.operators.windows import Windows
from storepulse.plans import pages
from storepulse.sources.log_formats import ACCESS
from storepulse.streaming.inputs import for_each_log_batch, require_arrival_order
from storepulse.streaming.job import BACKLOG_OPTIONS, RunOptions, StreamJob
from storepulse.streaming.results import ReportSpec, WindowResultSink
from storepulse.streaming.state import HighWaterMarks

RANKING_SCHEMA = "window_end timestamp, row_num int, url string, cnt bigint"


def hot_pages(
    spark: SparkSession,
    source: str,
    output: str,
    windows: Windows = pages.PAGE_WINDOWS,
    delay: timedelta = pages.REQUEST_WATERMARK_DELAY,
    lateness: timedelta = pages.ALLOWED_LATENESS,
    top: int = pages.TOP_PAGES,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Maintain the most requested pages per window of an access log in the ``rankings`` table.

    A ranking is emitted when its window ends and is updated as late requests arrive. After ``lateness`` it is final
    and is written to ``reports``. Requests too late for every window go to ``late``. Each request's watermark is
    derived from the lines that arrived before it, for both backlog and live input, so results do not depend on
    batch boundaries.
    """
    job = StreamJob(
        spark,
        "hot_pages",
        output,
        options,
        windows=windows,
        delay=delay,
        lateness=lateness,
        top=top,
    )
    rank_pages = partial(leaderboards, windows=windows, key="url", n=top)
    report_spec = ReportSpec(pages.page_reports, lateness)
    sink = WindowResultSink(
        job, "rankings", RANKING_SCHEMA, windows, delay, rank_pages, report_spec
    )
    high_water_marks = HighWaterMarks(job, "latest", F.unix_micros("ts"))

    def process_batch(events: DataFrame, batch_id: int) -> None:
        requests = job.spool("requests", events)
        (prev_max_us,), _ = high_water_marks.advance(requests, batch_id)
        watermarked = job.spool(
            "watermarked", pages.watermark_page_requests(requests, delay, prev_max_us)
        )
        job.append(
            "late", pages.find_late_requests(watermarked, windows, lateness), batch_id
        )
        sink.add_panes(
            count_accepted_by_pane(watermarked, windows, "url", lateness),
            requests,
            batch_id,
        )

    for_each_log_batch(job, {ACCESS: source}, require_arrival_order(job, process_batch))
    job.run()
    return job.read("rankings", RANKING_SCHEMA)
