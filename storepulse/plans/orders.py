"""Order payment monitoring: payment status, timeout alerts, backlog and latency."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.times import (
    STORE_TIMEZONE,
    floor_div,
    to_local_date,
    to_micros,
    seconds_between,
    add_duration,
)
from storepulse.operators.patterns import match_followed_by
from storepulse.operators.sequences import KeyedSequences

CREATE = "create"
PAY = "pay"

PAID = "paid"
PAID_LATE = "paid_late"
TIMEOUT = "timeout"
PAY_WITHOUT_CREATE = "pay_without_create"
STANDING = "standing"

# An order must be paid within 15 minutes. Events may be 3 s out of order, so a matching event gets a 3 s grace period.
PAYMENT_TIME_LIMIT = timedelta(minutes=15)
ORDER_WATERMARK_DELAY = timedelta(seconds=3)
MATCH_GRACE_PERIOD = timedelta(seconds=3)

BACKLOG_INTERVAL = timedelta(minutes=5)
LATENCY_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}

PAID_OUTPUT = "paid"
TIMEOUT_OUTPUT = "order-timeout"


def filter_create_and_pay_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``order_id`` and ``ts`` whose type is exactly ``create`` or ``pay``."""
    has_required_fields = F.col("order_id").isNotNull() & F.col("ts").isNotNull()
    return events.where(has_required_fields & F.col("event_type").isin(CREATE, PAY))


def min_for_event_type(event_type: str, value: Column) -> Column:
    """Return an aggregate expression for the minimum ``value`` among events of ``event_type``."""
    return F.min(F.when(F.col("event_type") == event_type, value))


def aggregate_order_times(events: DataFrame) -> DataFrame:
    """Return ``(order_id, create_ts, pay_ts)``, using the earliest time per event type so duplicates have no effect."""
    return (
        filter_create_and_pay_events(events)
        .groupBy("order_id")
        .agg(
            min_for_event_type(CREATE, F.col("ts")).alias("create_ts"),
            min_for_event_type(PAY, F.col("ts")).alias("pay_ts"),
        )
    )


def merge_order_times(order_times: DataFrame) -> DataFrame:
    """Merge partial results of :func:`aggregate_order_times` into one row per order."""
    return order_times.groupBy("order_id").agg(
        F.min("create_ts").alias("create_ts"), F.min("pay_ts").alias("pay_ts")
    )


def with_payment_status(
    order_times: DataFrame, limit: timedelta = PAYMENT_TIME_LIMIT
) -> DataFrame:
    """Add ``deadline`` and ``status`` to order times. A payment exactly at the deadline is late."""
    status = (
        F.when(F.col("pay_ts").isNull(), TIMEOUT)
        .when(F.col("create_ts").isNull(), PAY_WITHOUT_CREATE)
        .when(F.col("pay_ts") < F.col("deadline"), PAID)
        .otherwise(PAID_LATE)
    )
    return order_times.withColumn(
        "deadline", add_duration("create_ts", limit)
    ).withColumn("status", status)


def classify_orders_with_grace(
    order_times: DataFrame,
    limit: timedelta = PAYMENT_TIME_LIMIT,
    grace: timedelta = MATCH_GRACE_PERIOD,
) -> DataFrame:
    """Classify orders, waiting at most ``grace`` for a missing create or pay event.

    If the pay event is more than ``grace`` after the deadline, or the create event more than ``grace`` after the pay
    event, the order has already expired and yields both a ``timeout`` and a ``pay_without_create`` row.
    ``decided_ts`` is the event time at which the outcome becomes final.
    """
    create_time = F.col("create_ts")
    pay_time = F.col("pay_ts")
    pay_cutoff = add_duration(create_time, limit + grace)
    create_cutoff = add_duration(pay_time, grace)

    def make_times_struct(create_ts: Column, pay_ts: Column) -> Column:
        return F.struct(create_ts.alias("create_ts"), pay_ts.alias("pay_ts"))

    null_ts = F.lit(None).cast("timestamp")
    is_expired = (pay_time > pay_cutoff) | (create_time > create_cutoff)
    observed_times = F.when(
        is_expired,
        F.array(
            make_times_struct(create_time, null_ts),
            make_times_struct(null_ts, pay_time),
        ),
    ).otherwise(F.array(make_times_struct(create_time, pay_time)))
    decided_ts = (
        F.when(pay_time.isNull(), pay_cutoff)
        .when(create_time.isNull(), create_cutoff)
        .otherwise(F.greatest(create_time, pay_time))
    )
    outcomes = with_payment_status(
        order_times.select("order_id", F.inline(observed_times)), limit
    )
    return outcomes.select(
        "order_id", "status", "deadline", decided_ts.alias("decided_ts")
    )


def classify_create_events(
    events: DataFrame, limit: timedelta = PAYMENT_TIME_LIMIT
) -> DataFrame:
    """Return one row per create event, including duplicates.

    The status is ``paid`` if the next pay event follows in less than ``limit``, and ``timeout`` otherwise.
    """
    event_type = F.col("event_type")
    create_events = match_followed_by(
        filter_create_and_pay_events(events),
        ["order_id"],
        first=event_type == CREATE,
        then=event_type == PAY,
        within=limit,
    )
    return create_events.select(
        "seq",
        "order_id",
        F.when(F.col("followed_ts").isNull(), TIMEOUT).otherwise(PAID).alias("status"),
        add_duration("ts", limit).alias("deadline"),
        F.col("followed_ts").alias("pay_ts"),
    )


def get_first_arrivals(events: DataFrame) -> DataFrame:
    """Return each order's first create and first pay event in arrival order, as ``(order_id, event_type, seq, ts)``."""
    first_arrivals = (
        filter_create_and_pay_events(events)
        .groupBy("order_id", "event_type")
        .agg(F.min(F.struct("seq", "ts")).alias("first"))
    )
    return first_arrivals.select("order_id", "event_type", "first.*")


def with_trigger_seq(
    arrivals: DataFrame,
    events: DataFrame,
    prev_max_ts: Column,
    limit: timedelta,
    delay: timedelta,
) -> DataFrame:
    """Add ``trigger_seq``, the ``seq`` of the event that fires each arrival's event-time timer.

    The timer fires on the first of ``events``, at or after the arrival, by which the maximum event time is at least
    ``delay`` past the due time. A create event is due after ``limit`` and a pay event immediately. ``prev_max_ts`` is
    the maximum event time seen before ``events``.
    """
    timer_ts = add_duration(_due(F.col("event_type"), F.col("ts"), limit), delay)
    timers = arrivals.withColumns({"at": timer_ts, "is_tick": F.lit(False)})
    ticks = events.groupBy(F.col("ts").alias("at")).agg(
        F.min("seq").alias("seq"), F.lit(True).alias("is_tick")
    )
    # The running maximum event time reaches a timer with the first arriving event whose timestamp is at or after it.
    trigger_seq = F.when(F.col("at") <= prev_max_ts, F.col("seq")).when(
        F.col("tick").isNotNull(), F.greatest("seq", "tick")
    )
    return (
        KeyedSequences.of(
            timers.unionByName(ticks, allowMissingColumns=True),
            [],
            ["at", "is_tick", "seq"],
        )
        .following("tick", F.min, F.when(F.col("is_tick"), F.col("seq")))
        .rows()
        .where(~F.col("is_tick"))
        .select(*arrivals.columns, trigger_seq.alias("trigger_seq"))
    )


def build_order_alerts(
    arrivals: DataFrame, limit: timedelta = PAYMENT_TIME_LIMIT
) -> DataFrame:
    """Return one alert per order whose matching event had not arrived when its first event's timer fired.

    ``arrivals`` is the output of :func:`with_trigger_seq`.
    """
    # An arrival can appear twice, before and after its trigger_seq is known.
    arrival = F.struct(
        "seq",
        F.col("trigger_seq").isNull().alias("untriggered"),
        "trigger_seq",
        "event_type",
        "ts",
    )
    create, pay = F.col("create"), F.col("pay")
    first_arrivals = arrivals.groupBy("order_id").agg(
        *(
            min_for_event_type(event_type, arrival).alias(event_type)
            for event_type in (CREATE, PAY)
        )
    )
    first_event = F.least(create, pay)
    is_unmatched = create.isNull() | pay.isNull()
    match_seq = F.when(~is_unmatched, F.greatest(create.seq, pay.seq))
    outcome = (
        F.when(is_unmatched, STANDING)
        .when(pay.ts < add_duration(create.ts, limit), PAID)
        .otherwise(PAID_LATE)
    )
    return first_arrivals.where(
        is_unmatched | (match_seq > first_event.trigger_seq)
    ).select(
        "order_id",
        F.when(first_event.event_type == CREATE, TIMEOUT)
        .otherwise(PAY_WITHOUT_CREATE)
        .alias("alert"),
        _due(first_event.event_type, first_event.ts, limit).alias("due_ts"),
        first_event.trigger_seq.alias("raised_seq"),
        match_seq.alias("closed_seq"),
        outcome.alias("outcome"),
    )


def route_by_status() -> Column:
    """Return the output name for a row's ``status``: ``PAID_OUTPUT`` if ``paid``, otherwise ``TIMEOUT_OUTPUT``."""
    return F.when(F.col("status") == PAID, PAID_OUTPUT).otherwise(TIMEOUT_OUTPUT)


def compute_open_order_backlog(
    order_times: DataFrame,
    limit: timedelta = PAYMENT_TIME_LIMIT,
    interval: timedelta = BACKLOG_INTERVAL,
) -> DataFrame:
    """At every multiple of ``interval``, count orders awaiting payment and those timed out since the last snapshot."""

    def ceil_to_snapshot_index(ts: Column) -> Column:
        return -floor_div(-F.unix_micros(ts), to_micros(interval))

    snapshot_ts = F.col("mark_ts")
    deadline = add_duration("create_ts", limit)
    never_paid = F.col("pay_ts").isNull()
    is_open = (snapshot_ts < deadline) & (never_paid | (F.col("pay_ts") > snapshot_ts))
    timed_out = (snapshot_ts >= deadline) & (never_paid | (F.col("pay_ts") >= deadline))
    return (
        order_times.withColumn(
            "mark",
            F.explode(
                F.sequence(
                    ceil_to_snapshot_index(F.col("create_ts")),
                    ceil_to_snapshot_index(deadline),
                )
            ),
        )
        .withColumn("mark_ts", F.timestamp_micros(F.col("mark") * to_micros(interval)))
        .where(is_open | timed_out)
        .groupBy("mark_ts")
        .agg(
            F.count_if(is_open).alias("open_orders"),
            F.count_if(timed_out).alias("timed_out"),
        )
    )


def compute_pay_latency_quantiles(
    order_times: DataFrame, zone: str = STORE_TIMEZONE, accuracy: int = 10_000
) -> DataFrame:
    """Compute daily quantiles of create-to-pay latency in seconds, with relative rank error up to ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        seconds_between("create_ts", "pay_ts"),
        list(LATENCY_QUANTILES.values()),
        accuracy,
    )
    return (
        order_times.where(F.col("pay_ts") >= F.col("create_ts"))
        .groupBy(to_local_date("create_ts", zone).alias("day"))
        .agg(
            F.count("*").alias("n_orders"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
        )
    )


def _due(event_type: Column, ts: Column, limit: timedelta) -> Column:
    return F.when(event_type == CREATE, add_duration(ts, limit)).otherwise(ts)
