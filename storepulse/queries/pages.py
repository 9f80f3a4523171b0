"""Queries for page requests, page rankings and late data."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators.ranking import build_window_changelog
from storepulse.plans import pages
from storepulse.sources.sinks import write_table
from storepulse.sources.storage import generate_output_path
from storepulse.sources.tables import LOG_LINES, WEB_REQUESTS
from storepulse.streaming import pages as streaming


def filter_get_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only ``GET`` requests."""
    return pages.get_requests(WEB_REQUESTS.read(spark, data_dir))


def filter_static_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude requests for static assets."""
    return pages.exclude_static_assets(WEB_REQUESTS.read(spark, data_dir))


def page_hits_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per page in ten-minute windows sliding every five seconds, including all late data."""
    return pages.count_page_hits(WEB_REQUESTS.read(spark, data_dir))


def allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final page hit counts per window with one minute of allowed lateness."""
    return pages.count_accepted_page_hits(_load_watermarked_requests(spark, data_dir))


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final top three pages in ten-minute windows sliding every five seconds."""
    return pages.rank_hot_pages(_load_watermarked_requests(spark, data_dir))


def topn_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a changelog of additions and retractions for the top three pages."""
    return build_window_changelog(hot_pages(spark, data_dir), pages.PAGE_WINDOWS)


def topn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each window's top three pages as a text report."""
    return pages.page_reports(hot_pages(spark, data_dir))


def page_hit_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page hit counts for windows with late requests, whether accepted or dropped."""
    return pages.compute_page_hit_revisions(_load_watermarked_requests(spark, data_dir))


def hot_pages_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions in published page rankings that were revised by late requests."""
    return pages.compute_hot_page_revisions(_load_watermarked_requests(spark, data_dir))


def late_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write page requests that exceeded the allowed lateness of all their windows to ``late``."""
    return write_table(
        pages.find_late_requests(_load_watermarked_requests(spark, data_dir)),
        f"{output or generate_output_path(spark)}/late",
    )


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the graph of visitors' page transitions."""
    return pages.compute_page_rank(WEB_REQUESTS.read(spark, data_dir))


def hot_pages_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream raw access lines and rank the top three pages per ten-minute window, allowing one minute of lateness."""
    return streaming.hot_pages(
        spark, LOG_LINES.path(data_dir), output or generate_output_path(spark)
    )


def _load_watermarked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.watermark_page_requests(WEB_REQUESTS.read(spark, data_dir))
