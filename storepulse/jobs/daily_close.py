"""Build a consistent daily report from a delivery of all six logs."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.times import STORE_TIMEZONE, to_local_date, add_duration
from storepulse.jobs.ingest import read_all_log_lines
from storepulse.operators.joins import interval_join_first_match, tagged_union
from storepulse.plans import ads, logins, orders, pages, payments, traffic
from storepulse.sources.log_formats import (
    LOG_FORMATS,
    parse_suspect_lines,
    get_rejected_lines,
)
from storepulse.sources.sinks import write_table
from storepulse.sources.storage import MarkerStore, materialize


class LineCountMismatchError(RuntimeError):
    """Raised when a log's parsed and quarantined line counts do not add up to its input line count."""


def close_days(
    spark: SparkSession,
    source: str,
    output: str,
    zone: str = STORE_TIMEZONE,
    strict: bool = False,
) -> DataFrame:
    """Report each day's traffic, billable clicks, login failures, orders and confirmed payments.

    ``source`` is the log lines table, or a directory with one subdirectory of text files per log. It is read once, so
    all metrics come from the same snapshot. The report is written alongside the previous one and replaces it only
    once complete; :func:`read_published_report` reads the current one.
    """
    lines = materialize(read_all_log_lines(spark, source))
    malformed = get_rejected_lines(
        parse_suspect_lines(lines, LOG_FORMATS.values()), strict
    )
    rejects = write_table(malformed, f"{output}/quarantine", ["log_name"])
    parsed = {
        name: log.events(log.parse(lines.where(F.col("log_name") == name)))
        for name, log in LOG_FORMATS.items()
    }
    events = materialize(tagged_union(**parsed))
    _reconcile_line_counts(
        lines,
        events.select(F.col("side").alias("log_name")).union(
            rejects.select("log_name")
        ),
    )

    marker_store = MarkerStore(spark, f"{output}/report/_current")
    next_slot = 1 - marker_store.read().get("turn", 1)
    write_table(build_daily_report(events, zone), f"{output}/report/turn={next_slot}")
    marker_store.write({"turn": next_slot})
    return read_published_report(spark, output)


def read_published_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest complete report published by :func:`close_days`."""
    marker = MarkerStore(spark, f"{output}/report/_current").read()
    if not marker:
        raise FileNotFoundError(f"no report has been published at {output}")
    return spark.read.parquet(f"{output}/report/turn={marker['turn']}")


def build_daily_report(events: DataFrame, zone: str = STORE_TIMEZONE) -> DataFrame:
    """Aggregate metrics per local day from the events of all logs, tagged with their log name in ``side``."""
    logs = {
        name: events.where(F.col("side") == name).select("seq", *fmt.columns)
        for name, fmt in LOG_FORMATS.items()
    }
    day, one = to_local_date("ts", zone), F.lit(1)
    views = traffic.filter_views(logs["behavior"])
    pay_events = payments.payments(logs["order"])
    creates = orders.classify_create_events(logs["order"]).withColumn(
        "ts", add_duration("deadline", -orders.PAYMENT_TIME_LIMIT)
    )
    payments_with_receipts = interval_join_first_match(
        pay_events,
        logs["receipt"],
        "tx_id",
        payments.RECEIPT_BEFORE,
        payments.RECEIPT_AFTER,
    )

    def sum_by_day(
        df: DataFrame, day_expr: Column = day, **metrics: Column
    ) -> DataFrame:
        totals = (
            F.sum(metric.cast("long")).alias(name) for name, metric in metrics.items()
        )
        return df.groupBy(day_expr.alias("day")).agg(*totals)

    click_counts = ads.count_daily_clicks(ads.prepare_clicks(logs["ad_click"], zone))
    daily_metrics = [
        sum_by_day(events, n_lines=one),
        sum_by_day(
            views.groupBy(day.alias("day"), "user_id").count(),
            F.col("day"),
            views=F.col("count"),
            visitors=one,
        ),
        sum_by_day(pages.filter_page_requests(logs["access"]), page_requests=one),
        sum_by_day(
            click_counts,
            F.col("day"),
            billable_clicks=F.least("clicks", F.lit(ads.CLICK_CAP)),
        ),
        sum_by_day(logs["login"], failed_logins=logins.is_failure()),
        sum_by_day(creates, creates=one, timeouts=F.col("status") == orders.TIMEOUT),
        sum_by_day(
            payments_with_receipts,
            to_local_date("left.ts", zone),
            payments=one,
            confirmed=F.col("right").isNotNull(),
        ),
    ]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        daily_metrics,
    ).fillna(0)
    return unioned.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in unioned.drop("day").columns)
    )


def _reconcile_line_counts(input_lines: DataFrame, processed_lines: DataFrame) -> None:
    signed_counts = input_lines.select("log_name", F.lit(1).alias("lines")).union(
        processed_lines.select("log_name", F.lit(-1))
    )
    count_diffs = signed_counts.groupBy("log_name").agg(F.sum("lines").alias("lines"))
    if mismatches := dict(count_diffs.where(F.col("lines") != 0).collect()):
        raise LineCountMismatchError(
            f"lines neither used nor quarantined: {mismatches}"
        )
