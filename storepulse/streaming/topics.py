"""Streaming jobs that publish the behaviour log to a message topic and consume it from one."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.sequences import KeyedSequences
from storepulse.plans.offsets import OFFSET_RANGE_SCHEMA, merge_offset_ranges
from storepulse.sources import topics
from storepulse.sources.log_formats import BEHAVIOR
from storepulse.sources.sinks import with_event_date
from storepulse.streaming.inputs import (
    for_each_line_batch,
    for_each_sub_batch,
    for_each_topic_batch,
    stream_topic_messages,
)
from storepulse.streaming.job import BACKLOG_OPTIONS, RunOptions, StreamJob
from storepulse.streaming.results import Results
from storepulse.streaming.state import UNBOUNDED_DURATION, BatchScope

EVENT_SCHEMA = (
    "msg_partition int, msg_offset bigint, "
    "user_id bigint, item_id bigint, category_id bigint, behavior string, ts timestamp"
)


def publish_behavior(
    spark: SparkSession,
    source: str,
    output: str,
    topic: str = topics.DEFAULT_TOPIC,
    brokers: str | None = None,
    client_options: dict[str, str] | None = None,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Publish each raw line of a behaviour log as a message with no key.

    With ``brokers``, messages are sent to Kafka at least once. Otherwise they are written exactly once to the
    ``messages`` output, which is returned.
    """
    job = StreamJob(spark, "publish_behavior", output, options, topic=topic)

    def publish_batch(lines: DataFrame, batch_id: int) -> None:
        records = topics.encode_lines(lines, topic)
        if brokers:
            topics.send_to_kafka(records, brokers, client_options)
        else:
            job.append("messages", topics.to_stored_messages(records), batch_id)

    for_each_line_batch(job, "lines", {BEHAVIOR: source}, publish_batch)
    job.run()
    return job.read("messages", topics.MESSAGE_SCHEMA)


def ingest_topic(
    spark: SparkSession,
    source: str,
    output: str,
    topic: str = topics.DEFAULT_TOPIC,
    client_options: dict[str, str] | None = None,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Append each valid message of a behaviour topic once to the typed ``events`` table, partitioned by event date."""
    job = StreamJob(spark, "ingest_topic", output, options, topic=topic)

    def write_batch(events: DataFrame, batch_id: int) -> None:
        job.append("events", with_event_date(events), batch_id, "event_date")

    for_each_topic_batch(
        job,
        source,
        topics.Subscription(topic, client_options=client_options),
        write_batch,
    )
    job.run()
    return job.read("events", EVENT_SCHEMA)


def audit_topic(
    spark: SparkSession,
    source: str,
    output: str,
    topic: str = topics.DEFAULT_TOPIC,
    group: str = "consumer-group",
    from_latest: bool = False,
    messages_per_batch: int | None = None,
    client_options: dict[str, str] | None = None,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Record every offset of a behaviour topic in ``ranges`` as read, redelivered, invalid or skipped.

    Each consumer ``group`` has its own directory under ``output`` and resumes from its own offsets.
    """
    job = StreamJob(
        spark,
        "audit_topic",
        f"{output}/group-{quote(group, safe='')}",
        options,
        topic=topic,
    )
    sink = Results(job, ["ranges"], OFFSET_RANGE_SCHEMA, F.col("last_broker_ts"))

    def split_batch(messages: DataFrame, batch_size: int | None) -> list[DataFrame]:
        is_invalid = F.col("reason").isNotNull().alias("is_bad")
        decoded = topics.decode_messages(messages, BEHAVIOR).select(
            *topics.MESSAGE_ID, "broker_ts", is_invalid
        )
        fetched = job.spool("fetched", decoded)
        if not batch_size:
            return [fetched]
        message_ids = fetched.select(*topics.MESSAGE_ID).distinct()
        row_numbers = (
            KeyedSequences.of(message_ids, [], ["msg_offset", "msg_partition"])
            .numbered("number")
            .rows()
        )
        numbered = job.spool(
            "numbered", fetched.join(row_numbers, list(topics.MESSAGE_ID))
        )
        return [
            numbered.where(F.col("number").between(start + 1, start + batch_size))
            for start in range(0, message_ids.count(), batch_size)
        ]

    def update_offset_ranges(fetched: DataFrame, batch_id: int, _: dict) -> None:
        scope = BatchScope(
            [(0, 0)], fetched.select("msg_partition").distinct()
        ).widened(UNBOUNDED_DURATION, UNBOUNDED_DURATION)
        sink.revise(
            scope,
            lambda ranges: merge_offset_ranges(ranges, fetched),
            fetched,
            batch_id,
        )

    subscription = topics.Subscription(
        topic, from_latest, client_options, group, messages_per_batch
    )
    # The Kafka source limits batch size itself. A file source delivers whole files, so its batches are split here.
    sub_batch_size = None if topics.is_broker(source) else messages_per_batch
    for_each_sub_batch(
        job,
        "messages",
        stream_topic_messages(job, source, subscription),
        sub_batch_size,
        split_batch,
        update_offset_ranges,
    )
    job.run()
    return job.read("ranges", OFFSET_RANGE_SCHEMA)
