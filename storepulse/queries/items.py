"""Item view count and top-N ranking queries."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators.ranking import build_window_changelog
from storepulse.plans import ads, baskets, items
from storepulse.plans.traffic import TRAILING_HOUR_WINDOWS
from storepulse.sources.sinks import write_reports, write_table
from storepulse.sources.storage import generate_output_path
from storepulse.sources.tables import (
    AD_CLICK_EVENTS,
    BEHAVIOR_TOPIC,
    LOG_LINES,
    SHOP_EVENTS,
)
from storepulse.streaming import items as streaming


def hot_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the ``rankings`` table with the five most viewed items per one-hour sliding window."""
    return write_table(
        _load_item_rankings(spark, data_dir),
        f"{output or generate_output_path(spark)}/rankings",
    )


def hot_items_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Format the top five items per one-hour sliding window as text reports and write them to ``reports``."""
    output = output or generate_output_path(spark)
    reports = items.item_reports(hot_items(spark, data_dir, output))
    write_reports(reports, f"{output}/reports")
    return reports


def hot_items_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the add/retract changelog of the top five items between consecutive one-hour sliding windows."""
    changelog = build_window_changelog(
        _load_item_rankings(spark, data_dir), TRAILING_HOUR_WINDOWS
    )
    return changelog.select("window_end", "is_add", "row_num", "item_id", "cnt")


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive windows in which an item stays in the top five."""
    return items.find_leaderboard_streaks(_load_item_rankings(spark, data_dir))


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five items per category and hour, with each item's share of the category's views."""
    return items.rank_items_by_category(SHOP_EVENTS.read(spark, data_dir))


def hot_items_without_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five items, excluding views from users who exceeded the ad-click cap on the same day."""
    blacklist = ads.build_blacklist(
        ads.prepare_clicks(AD_CLICK_EVENTS.read(spark, data_dir))
    )
    filtered_events = items.exclude_blacklisted_users(
        SHOP_EVENTS.read(spark, data_dir), blacklist
    )
    return items.hot_items(items.filter_top_n_candidate_views(filtered_events))


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five items with the largest hour-over-hour increase in views, every five minutes."""
    return items.find_trending_items(SHOP_EVENTS.read(spark, data_dir))


def heavy_hitter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with at least 0.5% of a day's views, using bounded memory."""
    return items.find_heavy_hitters(SHOP_EVENTS.read(spark, data_dir))


def view_to_buy_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-item conversion from a view to a purchase by the same user within fifteen minutes."""
    return items.compute_view_to_buy_conversion(SHOP_EVENTS.read(spark, data_dir))


def item_views_sliding(
    spark: SparkSession, data_dir: str, view: str = "item_views"
) -> DataFrame:
    """Count views per item and one-hour sliding window, and register the result as a temporary view."""
    items.count_item_views(SHOP_EVENTS.read(spark, data_dir)).createOrReplaceTempView(
        view
    )
    return spark.table(view)


def stream_as_view(
    spark: SparkSession, data_dir: str, view: str = "behavior"
) -> DataFrame:
    """Read the item, behaviour and event time of all behaviour events through a named SQL view."""
    return items.register_behavior_view(SHOP_EVENTS.read(spark, data_dir), view)


def item_views_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item and one-hour sliding window using Spark SQL."""
    return items.count_views_in_sql(SHOP_EVENTS.read(spark, data_dir))


def rank_within_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five items per one-hour sliding window using Spark SQL over the temporary view of counts."""
    return items.rank_counts_in_sql(item_views_sliding(spark, data_dir))


def hot_items_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five items per one-hour sliding window, filtering, counting and ranking entirely in Spark SQL."""
    return items.hot_items_in_sql(SHOP_EVENTS.read(spark, data_dir))


def hot_items_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream raw behaviour logs into top-five item rankings over one-hour windows sliding every five minutes."""
    return streaming.hot_items(
        spark, LOG_LINES.path(data_dir), output or generate_output_path(spark)
    )


def hot_items_sql_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream raw behaviour logs through Spark SQL into a changelog and return the final rankings after applying it."""
    return streaming.hot_items_changelog(
        spark, LOG_LINES.path(data_dir), output or generate_output_path(spark)
    )


def hot_items_topic_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream topic messages, which may contain duplicates, into top-five item rankings per one-hour sliding window."""
    return streaming.hot_items_from_topic(
        spark, BEHAVIOR_TOPIC.path(data_dir), output or generate_output_path(spark)
    )


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most frequently co-purchased items for each item."""
    return baskets.find_co_purchased_items(SHOP_EVENTS.read(spark, data_dir))


def _load_item_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.hot_items(SHOP_EVENTS.read(spark, data_dir))
