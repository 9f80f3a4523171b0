"""Ingestion queries for raw log lines and Kafka topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.jobs.ingest import ingest_log, validate_delivery
from storepulse.sources import topics
from storepulse.sources.log_formats import (
    ACCESS,
    AD_CLICK,
    BEHAVIOR,
    LOGIN,
    ORDER,
    RECEIPT,
    filter_valid_lines,
)
from storepulse.sources.log_lines import read_log
from storepulse.sources.storage import generate_output_path
from storepulse.sources.tables import BEHAVIOR_TOPIC, LOG_LINES
from storepulse.streaming.topics import audit_topic, ingest_topic, publish_behavior


def ingest_behavior(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the behaviour log into a typed table and quarantine invalid lines."""
    return ingest_log(
        spark,
        LOG_LINES.path(data_dir),
        output or generate_output_path(spark),
        BEHAVIOR.name,
    )


def ingest_access_log(
    spark: SparkSession, data_dir: str, output: str | None = None, zone: str = "UTC"
) -> DataFrame:
    """Load the web server access log into a typed table and quarantine invalid lines."""
    return ingest_log(
        spark,
        LOG_LINES.path(data_dir),
        output or generate_output_path(spark),
        ACCESS.name,
        zone=zone,
    )


def ingest_ad_clicks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the ad-click log into a typed table and quarantine invalid lines."""
    return ingest_log(
        spark,
        LOG_LINES.path(data_dir),
        output or generate_output_path(spark),
        AD_CLICK.name,
    )


def ingest_logins(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the login log into a typed table and quarantine invalid lines."""
    return ingest_log(
        spark,
        LOG_LINES.path(data_dir),
        output or generate_output_path(spark),
        LOGIN.name,
    )


def ingest_order_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the order log into a typed table and quarantine invalid lines."""
    return ingest_log(
        spark,
        LOG_LINES.path(data_dir),
        output or generate_output_path(spark),
        ORDER.name,
    )


def ingest_receipts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the receipt log into a typed table and quarantine invalid lines."""
    return ingest_log(
        spark,
        LOG_LINES.path(data_dir),
        output or generate_output_path(spark),
        RECEIPT.name,
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the invalid lines from all six logs, each with its rejection reason."""
    return validate_delivery(
        spark, LOG_LINES.path(data_dir), output or generate_output_path(spark)
    )


def ingest_behavior_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the fetched topic messages into a typed table of valid, deduplicated events."""
    return ingest_topic(
        spark, BEHAVIOR_TOPIC.path(data_dir), output or generate_output_path(spark)
    )


def topic_consumer_audit_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the fetched topic messages and report duplicates, invalid messages and gaps per offset range."""
    return audit_topic(
        spark, BEHAVIOR_TOPIC.path(data_dir), output or generate_output_path(spark)
    )


def behavior_publish_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the behaviour log to a message directory and read the messages back as text."""
    return publish_behavior(
        spark, LOG_LINES.path(data_dir), output or generate_output_path(spark)
    ).select(
        F.col("msg_offset").alias("seq"),
        "topic",
        F.col("msg_key").cast("string"),
        F.col("msg_value").cast("string").alias("msg_text"),
        F.octet_length("msg_value").alias("n_bytes"),
    )


def kafka_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the fetched topic messages into behaviour events in a single batch, without writing output."""
    messages = (
        BEHAVIOR_TOPIC.read(spark, data_dir)
        .select(*topics.MESSAGE_ID, "msg_value")
        .distinct()
    )
    return filter_valid_lines(topics.decode_messages(messages, BEHAVIOR)).select(
        *topics.MESSAGE_ID, *BEHAVIOR.columns
    )


def kafka_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Kafka records for a dry run of publishing the behaviour log, with hex-encoded keys and values."""
    records = topics.encode_lines(
        read_log(spark, LOG_LINES.path(data_dir), BEHAVIOR.name), topics.DEFAULT_TOPIC
    )
    return records.withColumns({"key": F.hex("key"), "value": F.hex("value")})
