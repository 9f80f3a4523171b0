"""Queries for out-of-order events, watermarks and late data."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators.lateness import IN_ORDER_DELAY, with_watermark
from storepulse.plans import disorder
from storepulse.plans.logins import LOGIN_WATERMARK_DELAY
from storepulse.sources.tables import EVENT_TABLES, LOGIN_ATTEMPTS, SHOP_EVENTS


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order behaviour events and flag those that a streaming hourly count would drop."""
    return disorder.find_out_of_order_events(SHOP_EVENTS.read(spark, data_dir))


def stream_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the event-time lag distribution of each of the seven event streams."""
    return disorder.profile_event_lag(
        {table.name: table.read(spark, data_dir) for table in EVENT_TABLES}
    )


def watermark_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the watermark at each behaviour event, assuming ascending timestamps."""
    return with_watermark(
        SHOP_EVENTS.read(spark, data_dir).select("seq", "ts"), IN_ORDER_DELAY
    )


def watermark_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the watermark at each login attempt, using a three-second watermark delay."""
    return with_watermark(
        LOGIN_ATTEMPTS.read(spark, data_dir).select("seq", "ts"), LOGIN_WATERMARK_DELAY
    )


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find behaviour events that arrived after all of their one-hour sliding windows had closed."""
    return disorder.find_late_events(SHOP_EVENTS.read(spark, data_dir))
