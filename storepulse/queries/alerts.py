"""Queries that combine the alerts from all detectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.plans import alerts
from storepulse.sources.sinks import format_labelled_lines, write_routed_outputs
from storepulse.sources.storage import generate_output_path
from storepulse.sources.tables import AD_CLICK_EVENTS, LOGIN_ATTEMPTS, ORDER_EVENTS


def alert_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Click-fraud, login and order-timeout alerts in one feed, with each label written to its own output."""
    return write_routed_outputs(
        _load_alerts(spark, data_dir),
        f"{output or generate_output_path(spark)}/alerts",
        F.col("label"),
    )


def labelled_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each alert as a console line prefixed with its label."""
    return format_labelled_lines(_load_alerts(spark, data_dir))


def _load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = (AD_CLICK_EVENTS, LOGIN_ATTEMPTS, ORDER_EVENTS)
    return alerts.build_alert_feed(*(table.read(spark, data_dir) for table in tables))
