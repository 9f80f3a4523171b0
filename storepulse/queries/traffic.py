"""Page view, unique visitor and session queries."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.functions.times import HOUR
from storepulse.jobs import summaries
from storepulse.operators.windows import (
    count_by_sliding_window,
    count_by_tumbling_window,
)
from storepulse.plans import traffic
from storepulse.sources.storage import checkpoint_to_shared_dir, generate_output_path
from storepulse.sources.tables import LOG_LINES, SHOP_EVENTS
from storepulse.streaming import traffic as streaming


def filter_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page view events that have a timestamp."""
    return traffic.filter_views(SHOP_EVENTS.read(spark, data_dir))


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per behaviour in one-hour tumbling windows."""
    return count_by_tumbling_window(
        SHOP_EVENTS.read(spark, data_dir), HOUR, ["behavior"]
    )


def sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per behaviour in one-hour windows sliding every five minutes."""
    return count_by_sliding_window(
        SHOP_EVENTS.read(spark, data_dir), traffic.TRAILING_HOUR_WINDOWS, ["behavior"]
    )


def project_window_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly views per category, using the schema shared by all window counts: key, window end, count."""
    return count_by_tumbling_window(
        traffic.filter_views(SHOP_EVENTS.read(spark, data_dir)), HOUR, ["category_id"]
    )


def pv_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour."""
    return traffic.count_views(SHOP_EVENTS.read(spark, data_dir))


def pv_salted_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's page views as ten salted partial counts."""
    return traffic.count_salted_views(SHOP_EVENTS.read(spark, data_dir))


def uv_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact unique visitor count per hour."""
    return traffic.count_visitors(SHOP_EVENTS.read(spark, data_dir))


def uv_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact unique visitor counts for one-hour windows sliding every five minutes."""
    return traffic.count_sliding_visitors(SHOP_EVENTS.read(spark, data_dir))


def uv_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors per hour by counting the set bits of a bitmap."""
    return traffic.count_bitmap_visitors(SHOP_EVENTS.read(spark, data_dir))


def uv_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running visitor count within each hour, with one row for every view that sets a new bit."""
    return traffic.compute_running_visitor_counts(SHOP_EVENTS.read(spark, data_dir))


def uv_bitmap_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare visitor estimates from several bitmap sizes with the exact hourly count."""
    return traffic.evaluate_bitmap_sizes(SHOP_EVENTS.read(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views and exact unique visitors by hour, by day and overall."""
    return traffic.roll_up_traffic(SHOP_EVENTS.read(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily visitor retention, with cohorts defined by first-seen date."""
    return traffic.compute_cohort_retention(SHOP_EVENTS.read(spark, data_dir))


def uv_sketch_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write hourly visitor sketches and merge them into daily and seven-day visitor estimates."""
    path = f"{output or generate_output_path(spark)}/hourly-sketches"
    return summaries.estimate_visitors_from_sketches(
        summaries.write_hourly_sketches(SHOP_EVENTS.read(spark, data_dir), path)
    )


def returning_visitors_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of each day's visitors and estimate how many return the next day."""
    visitors = checkpoint_to_shared_dir(
        traffic.get_daily_visitors(SHOP_EVENTS.read(spark, data_dir))
    )
    bloom_filters = summaries.write_daily_bloom_filters(
        visitors, f"{output or generate_output_path(spark)}/daily-filters"
    )
    return summaries.estimate_returning_visitors(visitors, bloom_filters)


def page_views_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream raw behaviour log lines and count page views per hour."""
    return streaming.page_views(
        spark, LOG_LINES.path(data_dir), output or generate_output_path(spark)
    )


def unique_visitors_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream raw behaviour log lines and compute the exact unique visitor count per hour."""
    return streaming.unique_visitors(
        spark, LOG_LINES.path(data_dir), output or generate_output_path(spark)
    )


def bitmap_visitors_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream raw behaviour log lines and maintain a running visitor count in one bitmap per hour."""
    return streaming.bitmap_visitors(
        spark, LOG_LINES.path(data_dir), output or generate_output_path(spark)
    )


def traffic_dashboard_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream behaviour events into one hourly table of views, visitors and the top item."""
    return streaming.traffic_dashboard(
        spark, SHOP_EVENTS.path(data_dir), output or generate_output_path(spark)
    )


def uv_approx_sliding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream behaviour events and estimate visitors per category in one-hour windows sliding every five minutes."""
    return streaming.category_visitors(
        spark, SHOP_EVENTS.path(data_dir), output or generate_output_path(spark)
    )


def user_sessions_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream behaviour events and sessionize them with a thirty-minute inactivity gap."""
    return streaming.user_sessions(
        spark, SHOP_EVENTS.path(data_dir), output or generate_output_path(spark)
    )


def behavior_dedup_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream behaviour events into a table, deduplicating redelivered records."""
    return streaming.deduplicate_behavior(
        spark, SHOP_EVENTS.path(data_dir), output or generate_output_path(spark)
    )
