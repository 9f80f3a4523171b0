"""Streaming jobs that time out unpaid orders. Paid orders go to the output ``paid``, the rest to ``order-timeout``."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.times import add_duration
from storepulse.plans import orders
from storepulse.sources.log_formats import ORDER
from storepulse.sources.tables import ORDER_EVENTS
from storepulse.streaming.inputs import (
    for_each_log_batch,
    require_arrival_order,
    stream_table,
)
from storepulse.streaming.job import BACKLOG_OPTIONS, RunOptions, StreamJob
from storepulse.streaming.results import Results
from storepulse.streaming.state import (
    UNBOUNDED_DURATION,
    ONE_MICROSECOND,
    CarryOverState,
    HighWaterMarks,
    BatchHistory,
)

OUTPUTS = (orders.PAID_OUTPUT, orders.TIMEOUT_OUTPUT)
ORDER_OUTCOME_SCHEMA = "order_id bigint, status string, deadline timestamp"
CREATE_OUTCOME_SCHEMA = (
    "seq bigint, order_id bigint, status string, deadline timestamp, pay_ts timestamp"
)
ALERT_SCHEMA = "order_id bigint, alert string, due_ts timestamp"
LEDGER_SCHEMA = f"{ALERT_SCHEMA}, raised_seq bigint, closed_seq bigint, outcome string"

_EVENT_SCHEMA = "seq bigint, order_id bigint, event_type string, ts timestamp"


def order_timeouts(
    spark: SparkSession,
    source: str,
    output: str,
    limit: timedelta = orders.PAYMENT_TIME_LIMIT,
    grace: timedelta = orders.MATCH_GRACE_PERIOD,
    delay: timedelta = orders.ORDER_WATERMARK_DELAY,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Classify each order in an order log as paid, paid late, timed out or paid without a create event.

    On live input, an order times out as soon as other orders' events advance the watermark past its deadline plus
    the grace period. Order state never expires, so a duplicate event has no effect however late it arrives.
    """
    job = StreamJob(spark, "order_timeouts", output, options, limit=limit, grace=grace)
    first_seen_ts = F.least("create_ts", "pay_ts")
    decided_ts = F.col("decided_ts")
    history = BatchHistory(
        job,
        "order_id bigint, create_ts timestamp, pay_ts timestamp",
        first_seen_ts,
        key="order_id",
    )
    schema = f"{ORDER_OUTCOME_SCHEMA}, decided_ts timestamp"
    sink = Results(
        job, OUTPUTS, schema, decided_ts, decided_ts, delay, orders.route_by_status()
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        scope = history.add(orders.aggregate_order_times(events), batch_id).widened(
            UNBOUNDED_DURATION, UNBOUNDED_DURATION
        )
        outcomes = orders.classify_orders_with_grace(
            orders.merge_order_times(history.within(scope)), limit, grace
        )
        sink.revise(scope, lambda _: outcomes, events, batch_id)

    for_each_log_batch(job, {ORDER: source}, process_batch)
    job.run()
    return job.read_together(OUTPUTS, ORDER_OUTCOME_SCHEMA)


def order_patterns(
    spark: SparkSession,
    source: str,
    output: str,
    limit: timedelta = orders.PAYMENT_TIME_LIMIT,
    delay: timedelta = orders.ORDER_WATERMARK_DELAY,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Report whether each create event in an order log is followed by a pay event in less than ``limit``."""
    job = StreamJob(spark, "order_patterns", output, options, limit=limit)
    create_ts = add_duration("deadline", -limit)
    decided_ts = F.coalesce("pay_ts", "deadline")
    history = BatchHistory(job, _EVENT_SCHEMA, key="order_id")
    sink = Results(
        job,
        OUTPUTS,
        CREATE_OUTCOME_SCHEMA,
        create_ts,
        decided_ts,
        delay,
        orders.route_by_status(),
    )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        scope = history.add(
            orders.filter_create_and_pay_events(events).drop("tx_id"), batch_id
        ).widened(before=limit)
        outcomes = orders.classify_create_events(
            history.within(scope.widened(after=limit)), limit
        )
        sink.revise(
            scope, lambda _: outcomes.where(scope.covers(create_ts)), events, batch_id
        )

    for_each_log_batch(job, {ORDER: source}, process_batch)
    job.run()
    return job.read_together(OUTPUTS, CREATE_OUTCOME_SCHEMA)


def order_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    limit: timedelta = orders.PAYMENT_TIME_LIMIT,
    delay: timedelta = orders.ORDER_WATERMARK_DELAY,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Append orders with an overdue create or pay event to ``alerts``, and track their outcomes in ``ledger``.

    An event resolves an open order regardless of its timestamp. If it arrives after the alert, it closes the ledger row.
    """
    job = StreamJob(spark, "order_alerts", output, options, limit=limit, delay=delay)
    history = BatchHistory(job, f"{_EVENT_SCHEMA}, trigger_seq bigint", key="order_id")
    untriggered_state = CarryOverState(job, "untriggered", _EVENT_SCHEMA)
    high_water_marks = HighWaterMarks(job, "latest", F.unix_micros("ts"))
    sinks = [
        Results(
            job,
            [name],
            schema,
            F.col("due_ts"),
            add_duration("due_ts", -ONE_MICROSECOND),
            delay,
        )
        for name, schema in (("alerts", ALERT_SCHEMA), ("ledger", LEDGER_SCHEMA))
    ]

    def process_batch(events: DataFrame, batch_id: int) -> None:
        (prev_max_us,), _ = high_water_marks.advance(events, batch_id)
        prev_max_ts = F.timestamp_micros(F.lit(prev_max_us).cast("long"))
        is_triggered = F.col("trigger_seq").isNotNull()
        new_arrivals = orders.get_first_arrivals(events).withColumn(
            "is_new", F.lit(True)
        )
        arrivals = new_arrivals.unionByName(
            untriggered_state.load(batch_id).withColumn("is_new", F.lit(False))
        )
        with_triggers = job.spool(
            "arrivals",
            orders.with_trigger_seq(arrivals, events, prev_max_ts, limit, delay),
        )
        untriggered_state.save(with_triggers.where(~is_triggered), batch_id)

        scope = history.add(
            with_triggers.where(F.col("is_new") | is_triggered), batch_id
        ).widened(UNBOUNDED_DURATION, UNBOUNDED_DURATION)
        ledger = job.spool(
            "ledger", orders.build_order_alerts(history.within(scope), limit)
        )
        for sink in sinks:
            sink.revise(scope, lambda _: ledger, events, batch_id)

    is_valid = F.col("order_id").isNotNull() & F.col("ts").isNotNull()
    job.for_each_batch(
        "events",
        stream_table(job, ORDER_EVENTS, source, is_valid),
        require_arrival_order(job, process_batch),
    )
    job.run()
    return job.read("ledger", LEDGER_SCHEMA)
