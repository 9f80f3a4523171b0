"""Unified alert feed for the click fraud, login failure and order timeout detectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.times import add_duration
from storepulse.plans import ads, logins, orders


def build_alert_feed(
    ad_clicks: DataFrame, login_attempts: DataFrame, order_events: DataFrame
) -> DataFrame:
    """Return ``(label, seq, ts, subject_id)`` for each event that raises an alert; the subject is a user or order."""
    clicks = ads.prepare_clicks(ad_clicks.drop("province", "city"))
    fraud_warnings = ads.build_cap_warnings(ads.number_clicks(clicks))
    login_failures = logins.detect_failure_pairs(
        logins.filter_valid_attempts(login_attempts)
    ).withColumnRenamed("last_fail_ts", "ts")
    order_timeouts = (
        orders.classify_create_events(order_events)
        .where(F.col("status") == orders.TIMEOUT)
        .withColumn("ts", add_duration("deadline", -orders.PAYMENT_TIME_LIMIT))
    )
    return (
        _to_alerts(fraud_warnings, ads.WARNING_OUTPUT, "user_id")
        .unionByName(_to_alerts(login_failures, logins.WARNING_OUTPUT, "user_id"))
        .unionByName(_to_alerts(order_timeouts, orders.TIMEOUT_OUTPUT, "order_id"))
    )


def _to_alerts(df: DataFrame, label: str, subject_col: str) -> DataFrame:
    return df.select(
        F.lit(label).alias("label"), "seq", "ts", F.col(subject_col).alias("subject_id")
    )
