"""Message topics backed by Kafka (``kafka://host:port[,host:port]``) or by a Parquet directory that emulates it.

Kafka requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.parsing import decode_utf8
from storepulse.sources.log_formats import LogFormat
from storepulse.sources.storage import stream_files
from storepulse.sources.tables import BEHAVIOR_TOPIC

DEFAULT_TOPIC = "hotItems"
MESSAGE_ID = ("msg_partition", "msg_offset")
MESSAGE_SCHEMA = f"{BEHAVIOR_TOPIC.schema}, topic string"

_BROKER_PREFIX = "kafka://"
_FILE_TOPIC_PARTITIONS = 8


@dataclass(frozen=True)
class Subscription:
    """Consumer settings for a topic. ``client_options`` holds extra Kafka connector options, such as credentials."""

    topic: str
    from_latest: bool = False
    client_options: dict[str, str] | None = None
    group: str | None = None
    messages_per_batch: int | None = None

    def reader_options(self, location: str) -> dict[str, str]:
        """Return the Kafka reader options. Starting offsets only apply until the query has a checkpoint."""
        subscription_options = {
            "subscribe": self.topic,
            "startingOffsets": "latest" if self.from_latest else "earliest",
            "kafka.group.id": self.group,
            "maxOffsetsPerTrigger": self.messages_per_batch,
        }
        non_empty_options = {
            name: str(value) for name, value in subscription_options.items() if value
        }
        return non_empty_options | build_kafka_options(location, self.client_options)


def is_broker(location: str) -> bool:
    """Return whether a location refers to Kafka brokers rather than a directory."""
    return location.startswith(_BROKER_PREFIX)


def build_kafka_options(
    location: str, client_options: dict[str, str] | None = None
) -> dict[str, str]:
    """Build the Kafka connector options for a broker location. ``client_options`` are applied last, unchanged."""
    return {"kafka.bootstrap.servers": location.removeprefix(_BROKER_PREFIX)} | (
        client_options or {}
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match ``MESSAGE_SCHEMA``."""
    renamed_cols = (
        F.col(name).alias(f"msg_{name}")
        for name in ("offset", "partition", "key", "value")
    )
    return records.select(*renamed_cols, F.col("timestamp").alias("broker_ts"), "topic")


def read_messages(spark: SparkSession, topic_dir: str, topic: str) -> DataFrame:
    """Read the messages currently stored in a file-backed topic."""
    return _filter_by_topic(
        spark.read.schema(MESSAGE_SCHEMA).parquet(topic_dir, recursiveFileLookup=True),
        topic,
    )


def stream_messages(
    spark: SparkSession, topic_dir: str, topic: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a file-backed topic from its earliest message."""
    messages = stream_files(
        spark,
        topic_dir,
        "parquet",
        MESSAGE_SCHEMA,
        files_per_batch,
        recursiveFileLookup=True,
    )
    return _filter_by_topic(messages, topic)


def subscribe(
    spark: SparkSession, location: str, subscription: Subscription
) -> DataFrame:
    """Read a Kafka topic as a stream."""
    return from_kafka_records(
        spark.readStream.format("kafka")
        .options(**subscription.reader_options(location))
        .load()
    )


def decode_messages(messages: DataFrame, log_format: LogFormat) -> DataFrame:
    """Parse message values as log lines. Values that are not valid UTF-8 get the reason ``bad_encoding``."""
    is_undecodable = F.col("msg_value").isNotNull() & F.col("line").isNull()
    parsed = log_format.parse(messages.withColumn("line", decode_utf8("msg_value")))
    return parsed.withColumn(
        "reason", F.when(is_undecodable, "bad_encoding").otherwise(F.col("reason"))
    ).drop("line")


def encode_lines(lines: DataFrame, topic: str) -> DataFrame:
    """Encode each non-null line as a UTF-8 Kafka record with a null key, keeping the line's ``seq``."""
    return lines.where(F.col("line").isNotNull()).select(
        "seq",
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.col("line").cast("binary").alias("value"),
    )


def send_to_kafka(
    records: DataFrame, location: str, client_options: dict[str, str] | None = None
) -> None:
    """Write records from :func:`encode_lines` to Kafka. Delivery is at-least-once: a retry resends them."""
    records.drop("seq").write.format("kafka").options(
        **build_kafka_options(location, client_options)
    ).save()


def to_stored_messages(records: DataFrame) -> DataFrame:
    """Convert records from :func:`encode_lines` to the file-backed topic schema, using ``seq`` as the offset."""
    records_with_metadata = records.withColumns(
        {
            "offset": F.col("seq"),
            "partition": F.pmod(F.hash("seq"), F.lit(_FILE_TOPIC_PARTITIONS)),
            "timestamp": F.current_timestamp(),
        }
    )
    return from_kafka_records(records_with_metadata)


def _filter_by_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Keep the messages of ``topic``. Files without a topic column are assumed to contain only that topic."""
    return messages.where(F.col("topic").isNull() | (F.col("topic") == topic))
