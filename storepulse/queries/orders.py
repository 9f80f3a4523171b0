"""Queries for order payment status and timeouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.plans import orders
from storepulse.sources.sinks import write_routed_outputs
from storepulse.sources.storage import generate_output_path
from storepulse.sources.tables import LOG_LINES, ORDER_EVENTS
from storepulse.streaming import orders as streaming


def order_payment_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify every order, with no time limit on its matching event, and write paid orders to a separate output."""
    statuses = orders.with_payment_status(_load_order_times(spark, data_dir)).select(
        "order_id", "status", "create_ts", "pay_ts", "deadline"
    )
    return write_routed_outputs(
        statuses,
        f"{output or generate_output_path(spark)}/orders",
        orders.route_by_status(),
    )


def split_outputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill both outputs of the streaming timeout job, using its three-second grace period for matching events."""
    outcomes = orders.classify_orders_with_grace(
        _load_order_times(spark, data_dir)
    ).drop("decided_ts")
    return write_routed_outputs(
        outcomes,
        f"{output or generate_output_path(spark)}/orders",
        orders.route_by_status(),
    )


def order_paid_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return create events followed by a pay event within fifteen minutes."""
    return orders.classify_create_events(ORDER_EVENTS.read(spark, data_dir)).where(
        F.col("status") == orders.PAID
    )


def order_timeout_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return create events not followed by a pay event within fifteen minutes, with their deadlines."""
    return orders.classify_create_events(ORDER_EVENTS.read(spark, data_dir)).where(
        F.col("status") == orders.TIMEOUT
    )


def open_orders_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders awaiting payment and newly timed-out orders at five-minute intervals."""
    return orders.compute_open_order_backlog(_load_order_times(spark, data_dir))


def pay_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of the latency from order creation to payment."""
    return orders.compute_pay_latency_quantiles(_load_order_times(spark, data_dir))


def order_timeout_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream raw order lines and emit each order's payment outcome."""
    return streaming.order_timeouts(
        spark, LOG_LINES.path(data_dir), output or generate_output_path(spark)
    )


def order_pattern_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream raw order lines and classify each create event as paid or timed out."""
    return streaming.order_patterns(
        spark, LOG_LINES.path(data_dir), output or generate_output_path(spark)
    )


def order_alert_ledger_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream order events, raise alerts for overdue orders and record which alerts were closed by late events."""
    return streaming.order_alerts(
        spark, ORDER_EVENTS.path(data_dir), output or generate_output_path(spark)
    )


def _load_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.aggregate_order_times(ORDER_EVENTS.read(spark, data_dir))
