"""Incremental loads that seed a store from the typed historical tables, then merge in a batch of raw log lines."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.jobs import daily_close, merges
from storepulse.sources.storage import generate_output_path
from storepulse.sources.tables import LOG_LINES, ORDER_EVENTS, PAY_RECEIPTS, SHOP_EVENTS

STORED, NEW = "stored", "new"


def daily_close_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a daily report of the batch's traffic, billable clicks, login failures, orders and confirmed payments."""
    return daily_close.close_days(
        spark, LOG_LINES.path(data_dir), output or generate_output_path(spark)
    )


def traffic_hourly_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new behaviour logs into the hourly views and visitors table and return the result."""
    store_path = output or generate_output_path(spark)
    merges.merge_traffic(
        spark, SHOP_EVENTS.path(data_dir), store_path, STORED, typed=True
    )
    return merges.merge_traffic(spark, LOG_LINES.path(data_dir), store_path, NEW)


def hot_items_restatement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restate the stored item rankings with new behaviour logs and return the ranks that changed."""
    store_path = output or generate_output_path(spark)
    merges.restate_hot_items(
        spark, SHOP_EVENTS.path(data_dir), store_path, STORED, typed=True
    )
    return merges.restate_hot_items(spark, LOG_LINES.path(data_dir), store_path, NEW)


def order_status_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new order logs into the order-status table and return it with each order's previous status."""
    store_path = output or generate_output_path(spark)
    merges.merge_order_status(
        spark, ORDER_EVENTS.path(data_dir), store_path, STORED, typed=True
    )
    return merges.merge_order_status(spark, LOG_LINES.path(data_dir), store_path, NEW)


def reconcile_carry_over(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile new order and receipt logs together with unmatched entries carried over from the historical load."""
    store_path = output or generate_output_path(spark)
    log_path = LOG_LINES.path(data_dir)
    history_paths = ORDER_EVENTS.path(data_dir), PAY_RECEIPTS.path(data_dir)
    merges.reconcile_delivery(spark, *history_paths, store_path, STORED, typed=True)
    return merges.reconcile_delivery(spark, log_path, log_path, store_path, NEW)
