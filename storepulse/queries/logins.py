"""Queries for login failures and attack detection."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans import logins
from storepulse.sources.storage import generate_output_path
from storepulse.sources.tables import LOG_LINES, LOGIN_ATTEMPTS
from storepulse.streaming import logins as streaming


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect two consecutive failed logins by a user, in arrival order, within two seconds."""
    return logins.detect_failure_pairs(_load_attempts(spark, data_dir))


def login_fail_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect three consecutive failed logins by a user in under three seconds, using stored attempts."""
    return logins.detect_failure_runs(_load_attempts(spark, data_dir))


def login_runs_under_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of three failures, flagging false negatives and false positives under a three-second watermark."""
    return logins.compare_runs_with_watermark(_load_attempts(spark, data_dir))


def login_attack_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rapid consecutive failures into incidents and flag those that end in a successful login."""
    return logins.detect_attack_incidents(_load_attempts(spark, data_dir))


def login_spraying_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IP addresses with failed logins on at least ten accounts within an hour."""
    return logins.detect_password_spraying(_load_attempts(spark, data_dir))


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group attacked accounts into rings (connected components) by shared attacker IP addresses."""
    return logins.detect_attack_rings(_load_attempts(spark, data_dir))


def login_fail_pairs_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream raw login lines and emit warnings for two consecutive failures within two seconds."""
    return streaming.login_failure_pairs(
        spark, LOG_LINES.path(data_dir), output or generate_output_path(spark)
    )


def login_fail_runs_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream raw login lines and emit warnings for three consecutive failures in under three seconds."""
    return streaming.login_failure_runs(
        spark, LOG_LINES.path(data_dir), output or generate_output_path(spark)
    )


def _load_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logins.filter_valid_attempts(LOGIN_ATTEMPTS.read(spark, data_dir))
