"""Load raw log lines into typed tables, and validate deliveries before loading."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.sources.log_formats import (
    LOG_FORMATS,
    LogFormat,
    parse_suspect_lines,
    get_rejected_lines,
)
from storepulse.sources.log_lines import is_line_table, read_log
from storepulse.sources.sinks import with_event_date, write_table
from storepulse.sources.storage import list_child_names
from storepulse.sources.tables import LOG_LINES


def load_events(
    spark: SparkSession,
    source: str,
    log: LogFormat,
    quarantine_path: str,
    strict: bool = False,
) -> DataFrame:
    """Write a log's malformed lines to ``quarantine_path`` and return its typed events."""
    lines = read_log(spark, source, log.name)
    write_table(
        get_rejected_lines(parse_suspect_lines(lines, [log]), strict), quarantine_path
    )
    return log.events(log.parse(lines))


def ingest_log(
    spark: SparkSession,
    source: str,
    output: str,
    log_name: str,
    strict: bool = False,
    zone: str = "UTC",
) -> DataFrame:
    """Load one log into the ``events`` table, partitioned by event date, and its malformed lines into ``quarantine``.

    In strict mode a malformed line fails the job before anything is written. Local datetimes are parsed in ``zone``.
    """
    if log_name not in LOG_FORMATS:
        raise ValueError(
            f"unknown log {log_name!r}; expected one of {', '.join(LOG_FORMATS)}"
        )
    events = load_events(
        spark,
        source,
        replace(LOG_FORMATS[log_name], zone=zone),
        f"{output}/quarantine",
        strict,
    )
    return write_table(
        with_event_date(events), f"{output}/events", ["event_date"]
    ).drop("event_date")


def validate_delivery(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write all malformed lines to ``quarantine``, and good and bad line counts per file to ``file-counts``.

    ``source`` is the log lines table, or a directory with one subdirectory of text files per log.
    """
    lines = read_all_log_lines(spark, source)
    malformed = get_rejected_lines(parse_suspect_lines(lines, LOG_FORMATS.values()))
    rejects = write_table(malformed, f"{output}/quarantine", ["log_name"])

    file_keys = ["log_name", "file_name"]
    bad_lines = F.coalesce("bad_lines", F.lit(0))
    counts = (
        lines.groupBy(*file_keys)
        .agg(F.count("*").alias("lines"))
        .join(
            rejects.groupBy(*file_keys).agg(F.count("*").alias("bad_lines")),
            file_keys,
            "left",
        )
        .select(
            *file_keys,
            (F.col("lines") - bad_lines).alias("good_lines"),
            bad_lines.alias("bad_lines"),
        )
    )
    write_table(counts, f"{output}/file-counts")
    return rejects


def read_all_log_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the lines of all six logs from the log lines table or from one subdirectory of text files per log."""
    if is_line_table(source):
        return LOG_LINES.read_path(spark, source).where(
            F.col("log_name").isin(*LOG_FORMATS)
        )
    logs = [
        read_log(spark, f"{source}/{name}", name)
        for name in list_child_names(spark, source)
        if name in LOG_FORMATS
    ]
    if not logs:
        raise ValueError(f"{source} has no subfolder named after a log")
    return reduce(DataFrame.unionByName, logs)
