"""Connect a streaming job to its log, table or topic sources and quarantine invalid rows."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.sources import topics
from storepulse.sources.log_formats import (
    BEHAVIOR,
    LogFormat,
    parse_suspect_lines,
    get_rejected_lines,
    filter_valid_lines,
)
from storepulse.sources.log_lines import (
    split_by_file_order,
    is_line_table,
    add_line_numbers,
    stream_logs,
)
from storepulse.sources.sinks import write_table
from storepulse.sources.storage import exists, write_marker_file
from storepulse.sources.tables import Table
from storepulse.streaming.job import BatchHandler, StreamJob
from storepulse.streaming.state import HighWaterMarks


def for_each_sub_batch[Part](
    job: StreamJob,
    query_name: str,
    stream_df: DataFrame,
    limit: int | None,
    split_batch: Callable[[DataFrame, int | None], Sequence[Part]],
    handler: Callable[[Part, int, dict], None],
) -> None:
    """Split each micro-batch with ``split_batch`` and process every sub-batch as a separate batch.

    ``handler(sub_batch, batch_id, state)`` may mutate ``state``, which is checkpointed after each sub-batch. After a
    crash, the batch is split using its original limit and processing resumes at the failed sub-batch.
    """
    progress_marker = job.marker(f"{query_name}-progress")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = progress_marker.read() or {"batch": None, "parts": 0, "notes": {}}
        if progress["batch"] != batch_id:
            progress |= {
                "batch": batch_id,
                "earlier_parts": progress["parts"],
                "limit": limit,
            }
            progress_marker.write(progress)
        for sub_batch in split_batch(batch_df, progress["limit"])[
            progress["parts"] - progress["earlier_parts"] :
        ]:
            handler(sub_batch, progress["parts"], progress["notes"])
            progress["parts"] += 1
            progress_marker.write(progress)

    job.for_each_batch(query_name, stream_df, process_batch)


def for_each_line_batch(
    job: StreamJob,
    query_name: str,
    sources: dict[LogFormat, str],
    handler: Callable[..., None],
) -> None:
    """Call ``handler(*lines, batch_id)`` for every micro-batch, with one DataFrame of raw lines per log.

    With a file limit, Spark would select text files by modification time. Instead, all files are read at once and
    split by file name, so that their order and each line's ``seq`` are independent of the batch size.
    """

    def split_batch(
        batch_df: DataFrame, max_files: int | None
    ) -> list[tuple[DataFrame, ...]]:
        splits_per_log = (
            split_by_file_order(
                batch_df.where(F.col("log_name") == log.name), location, max_files
            )
            for log, location in sources.items()
        )
        return list(zip_longest(*splits_per_log, fillvalue=batch_df.limit(0)))

    def process_sub_batch(
        sub_batch: tuple[DataFrame, ...], batch_id: int, line_counts: dict[str, int]
    ) -> None:
        numbered_dfs = []
        for (log, location), lines in zip(sources.items(), sub_batch, strict=True):
            if not is_line_table(location):
                lines, line_counts[log.name] = add_line_numbers(
                    lines, line_counts.get(log.name, 0)
                )
            numbered_dfs.append(
                lines.select(
                    "seq", F.lit(log.name).alias("log_name"), "file_name", "line"
                )
            )
        handler(*numbered_dfs, batch_id)

    limit = job.options.files_per_batch
    stream_df = stream_logs(
        job.spark,
        {log.name: location for log, location in sources.items()},
        table_files=limit,
    )
    for_each_sub_batch(
        job, query_name, stream_df, limit, split_batch, process_sub_batch
    )


def for_each_log_batch(
    job: StreamJob, sources: dict[LogFormat, str], handler: Callable[..., None]
) -> None:
    """Call ``handler(*events, batch_id)`` for every micro-batch, with one DataFrame of typed events per log.

    Malformed lines are written to the ``quarantine/<log>`` output. Events are re-parsed on every action, so a
    handler that reuses them should materialize them with :meth:`StreamJob.spool`.
    """

    def parse_batch(*lines_and_batch_id: DataFrame | int) -> None:
        *lines, batch_id = lines_and_batch_id
        for log, lines_df in zip(sources, lines, strict=True):
            _quarantine_malformed_lines(job, log, lines_df, batch_id)
        handler(
            *(
                log.events(log.parse(lines_df))
                for log, lines_df in zip(sources, lines, strict=True)
            ),
            batch_id,
        )

    for_each_line_batch(job, "lines", sources, parse_batch)


def stream_log_events(job: StreamJob, log: LogFormat, location: str) -> DataFrame:
    """Stream a log's valid lines for Spark's stateful operators. A separate query quarantines malformed lines."""
    for_each_line_batch(
        job,
        "quarantine",
        {log: location},
        partial(_quarantine_malformed_lines, job, log),
    )
    limit = job.options.files_per_batch
    lines = stream_logs(
        job.spark, {log.name: location}, table_files=limit, text_files=limit
    )
    return filter_valid_lines(log.parse(lines)).select(*log.columns)


def stream_table(
    job: StreamJob, table: Table, location: str, usable: Column | None = None
) -> DataFrame:
    """Stream typed events from a directory. Rows where ``usable`` is false go to the ``set-aside`` output."""
    stream_df = table.stream_path(job.spark, location, job.options.files_per_batch)
    if usable is None:
        return stream_df
    job.for_each_batch(
        "set-aside", stream_df.where(~usable), partial(job.append, "set-aside")
    )
    return stream_df.where(usable)


def require_arrival_order(job: StreamJob, handler: BatchHandler) -> BatchHandler:
    """Wrap an order-dependent handler so that it fails if micro-batches arrive out of ``seq`` order.

    This can only happen when Parquet files per batch are limited; otherwise each batch includes all available data.
    """
    if not job.options.files_per_batch:
        return handler
    seq_high_water_marks = HighWaterMarks(job, "last-seq", "seq")

    def validate_and_process(events_df: DataFrame, batch_id: int) -> None:
        (previous_max_seq,), _ = seq_high_water_marks.advance(events_df, batch_id)
        if not events_df.where(F.col("seq") <= F.lit(previous_max_seq)).isEmpty():
            raise ValueError(
                "the files are not in arrival order; start anew without a limit on the files per batch"
            )
        handler(events_df, batch_id)

    return validate_and_process


def stream_topic_messages(
    job: StreamJob, location: str, subscription: topics.Subscription
) -> DataFrame:
    """Stream a topic from a broker, or from a directory of fetched messages, which may contain duplicates."""
    if topics.is_broker(location):
        return topics.subscribe(job.spark, location, subscription)
    messages_df = topics.stream_messages(
        job.spark, location, subscription.topic, job.options.files_per_batch
    )
    if subscription.from_latest:
        return _skip_preexisting_messages(
            job,
            messages_df,
            topics.read_messages(job.spark, location, subscription.topic),
        )
    return messages_df


def for_each_topic_batch(
    job: StreamJob,
    location: str,
    subscription: topics.Subscription,
    handler: BatchHandler,
) -> None:
    """Call ``handler`` with the behavior events in each micro-batch of a topic, deduplicated by message id.

    Messages that cannot be decoded or parsed are written to the ``quarantine`` output with their raw payload.
    """

    def decode_batch(messages_df: DataFrame, batch_id: int) -> None:
        rejected_payload = F.when(F.col("reason").isNotNull(), F.col("msg_value"))
        decoded_df = job.spool(
            "messages",
            topics.decode_messages(messages_df, BEHAVIOR).withColumn(
                "msg_value", rejected_payload
            ),
        )
        rejected_df = get_rejected_lines(
            decoded_df, job.options.strict, [*topics.MESSAGE_ID, "msg_value", "reason"]
        )
        job.append("quarantine", rejected_df, batch_id)
        handler(
            filter_valid_lines(decoded_df).select(
                *topics.MESSAGE_ID, *BEHAVIOR.columns
            ),
            batch_id,
        )

    messages_df = stream_topic_messages(job, location, subscription).select(
        *topics.MESSAGE_ID, "msg_value"
    )
    if not topics.is_broker(location):
        messages_df = messages_df.dropDuplicates(topics.MESSAGE_ID)
    job.for_each_batch("messages", messages_df, decode_batch)


def _skip_preexisting_messages(
    job: StreamJob, stream_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Keep only messages after each partition's latest offset as of the job's first run."""
    offsets_path = job.path("state/attached")
    if not exists(job.spark, f"{offsets_path}/_RECORDED"):
        write_table(
            existing_df.groupBy("msg_partition").agg(
                F.max("msg_offset").alias("attached_at")
            ),
            offsets_path,
        )
        write_marker_file(job.spark, f"{offsets_path}/_RECORDED")
    is_newer = F.col("attached_at").isNull() | (
        F.col("msg_offset") > F.col("attached_at")
    )
    return (
        stream_df.join(job.spark.read.parquet(offsets_path), "msg_partition", "left")
        .where(is_newer)
        .drop("attached_at")
    )


def _quarantine_malformed_lines(
    job: StreamJob, log: LogFormat, lines: DataFrame, batch_id: int
) -> None:
    rejected_df = get_rejected_lines(
        parse_suspect_lines(lines, [log]), job.options.strict
    )
    job.append(f"quarantine/{log.name}", rejected_df, batch_id)
