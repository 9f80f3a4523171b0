"""Streaming jobs that detect repeated login failures."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.plans import logins
from storepulse.sources.log_formats import LOGIN
from storepulse.streaming.inputs import for_each_log_batch, require_arrival_order
from storepulse.streaming.job import BACKLOG_OPTIONS, RunOptions, StreamJob
from storepulse.streaming.results import Results
from storepulse.streaming.state import BatchHistory, KeyedState

WARNING_SCHEMA = "seq bigint, user_id bigint, first_fail_ts timestamp, last_fail_ts timestamp, message string"

_ATTEMPT_SCHEMA = "seq bigint, ts timestamp, login_state string"
_USER_BUCKETS = 32


def login_failure_pairs(
    spark: SparkSession,
    source: str,
    output: str,
    gap: timedelta = logins.MAX_FAILURE_GAP,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Warn in ``login-fail`` as soon as a user has two consecutive failures (in arrival order) within ``gap``."""
    job = StreamJob(spark, "login_failure_pairs", output, options, gap=gap)
    attempt_state = KeyedState(
        job,
        "last-attempts",
        "user_id bigint, bucket int",
        f"last struct<{_ATTEMPT_SCHEMA}>",
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        new_attempts = job.spool("attempts", events.drop("ip"))
        latest = logins.get_latest_attempts(new_attempts).withColumn(
            "bucket", F.pmod(F.hash("user_id"), F.lit(_USER_BUCKETS))
        )
        previous = attempt_state.update(latest, batch_id, last=F.max("last")).select(
            "user_id", "previous.last.*"
        )
        attempts = previous.where(logins.is_failure()).unionByName(new_attempts)
        job.append(
            logins.WARNING_OUTPUT, logins.detect_failure_pairs(attempts, gap), batch_id
        )

    for_each_log_batch(job, {LOGIN: source}, require_arrival_order(job, process_batch))
    job.run()
    return job.read(logins.WARNING_OUTPUT, WARNING_SCHEMA)


def login_failure_runs(
    spark: SparkSession,
    source: str,
    output: str,
    length: int = logins.FAILURE_RUN_LENGTH,
    limit: timedelta = logins.FAILURE_RUN_TIME_LIMIT,
    delay: timedelta = logins.LOGIN_WATERMARK_DELAY,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Append a warning to ``login-fail`` whenever a user has ``length`` consecutive failures in under ``limit``."""
    job = StreamJob(
        spark, "login_failure_runs", output, options, length=length, limit=limit
    )
    history = BatchHistory(job, f"user_id bigint, {_ATTEMPT_SCHEMA}", key="user_id")
    last_fail_ts = F.col("last_fail_ts")
    sink = Results(
        job, [logins.WARNING_OUTPUT], WARNING_SCHEMA, last_fail_ts, last_fail_ts, delay
    )

    def process_batch(attempts: DataFrame, batch_id: int) -> None:
        affected_range = history.add(attempts.drop("ip"), batch_id).widened(after=limit)
        warnings = logins.detect_failure_runs(
            history.within(affected_range.widened(before=limit)), length, limit
        )
        sink.revise(
            affected_range,
            lambda _: warnings.where(affected_range.covers(last_fail_ts)),
            attempts,
            batch_id,
        )

    for_each_log_batch(job, {LOGIN: source}, process_batch)
    job.run()
    return job.read(logins.WARNING_OUTPUT, WARNING_SCHEMA)
