"""Streaming jobs that reconcile the order log with the receipt log. Event time advances with the slower of the two."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.times import to_micros, add_duration
from storepulse.operators.joins import tagged_union
from storepulse.operators.sequences import KeyedSequences
from storepulse.plans import payments
from storepulse.plans.orders import ORDER_WATERMARK_DELAY
from storepulse.sources.log_formats import ORDER, RECEIPT
from storepulse.sources.log_lines import is_line_table
from storepulse.streaming.inputs import for_each_log_batch, require_arrival_order
from storepulse.streaming.job import BACKLOG_OPTIONS, RunOptions, StreamJob
from storepulse.streaming.results import Results
from storepulse.streaming.state import (
    UNBOUNDED_DURATION,
    HighWaterMarks,
    BatchHistory,
    BatchScope,
)

OUTPUTS = tuple(payments.OUTPUT_BY_STATUS.values())
OUTCOME_SCHEMA = f"tx_id string, status string, {payments.SIDES_SCHEMA}"
PAIR_SCHEMA = f"tx_id string, {payments.SIDES_SCHEMA}"
ARRIVAL_SCHEMA = "tx_id string, status string, pay_seq bigint, order_id bigint, receipt_seq bigint, pay_channel string"


def reconcile_payments(
    spark: SparkSession,
    order_source: str,
    receipt_source: str,
    output: str,
    tolerance: timedelta = payments.MATCH_TOLERANCE,
    delay: timedelta = ORDER_WATERMARK_DELAY,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Pair payments and receipts one to one into ``pairs``, ``unmatched-pays`` and ``unmatched-receipts``.

    The outputs are their own memory. A transaction is paired from its start, so a new entry can change only its
    outcomes from ``tolerance`` earlier on, and those are taken apart and paired again.
    """
    job = StreamJob(spark, "reconcile_payments", output, options, tolerance=tolerance)
    start_ts = F.least("pay_ts", "receipt_ts")
    due_ts = add_duration(start_ts, tolerance)
    sink = Results(
        job,
        OUTPUTS,
        OUTCOME_SCHEMA,
        start_ts,
        due_ts,
        delay,
        payments.route_by_status(),
        _get_event_time_columns(),
    )

    def process_batch(
        order_events: DataFrame, receipts: DataFrame, batch_id: int
    ) -> None:
        entries = job.spool(
            "entries", payments.build_ledger_entries(order_events, receipts)
        )

        def rematch(outcomes: DataFrame) -> DataFrame:
            return payments.reconcile(
                payments.flat_outcomes_to_entries(outcomes).unionByName(entries),
                tolerance,
            )

        sink.revise(
            BatchScope.of(entries, "ts", "tx_id").widened(
                tolerance, UNBOUNDED_DURATION
            ),
            rematch,
            entries,
            batch_id,
        )

    for_each_log_batch(
        job, {ORDER: order_source, RECEIPT: receipt_source}, process_batch
    )
    job.run()
    return job.read_together(OUTPUTS, OUTCOME_SCHEMA)


def match_arrivals(
    spark: SparkSession,
    source: str,
    output: str,
    wait: timedelta = payments.MATCH_TOLERANCE,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Append a transaction to ``pairs`` as soon as its second side arrives, provided the first is still pending.

    A side stays pending until both logs are more than ``wait`` past its event time, then goes to ``unmatched-pays``
    or ``unmatched-receipts``. ``source`` must be the collected line table, the only source that records arrival
    order across both logs.
    """
    if not is_line_table(source):
        raise ValueError("matching by arrival needs both logs in one collected table")
    job = StreamJob(spark, "match_arrivals", output, options, wait=wait)
    schema = f"{OUTCOME_SCHEMA}, waits_until timestamp"
    start_ts = F.least("pay_ts", "receipt_ts")
    event_time_cols = _get_event_time_columns()
    sink = Results(
        job,
        OUTPUTS,
        schema,
        start_ts,
        F.col("waits_until"),
        route=payments.route_by_status(),
        clocks=event_time_cols,
    )
    high_water_marks = HighWaterMarks(
        job, "latest", *map(F.unix_micros, event_time_cols)
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        prev_max_times_us, _ = high_water_marks.advance(lines, batch_id)
        is_entry = payments.is_receipt() | F.col("tx_id").isNotNull()
        entries = job.spool(
            "entries", _with_watermark(lines, prev_max_times_us).where(is_entry)
        )

        def match_pending(outcomes: DataFrame) -> DataFrame:
            is_pending = F.col("waits_until").isNotNull()
            candidates = payments.flat_outcomes_to_entries(
                outcomes.where(is_pending)
            ).unionByName(entries, allowMissingColumns=True)
            return outcomes.where(~is_pending).unionByName(
                payments.pair_on_arrival(candidates, wait)
            )

        pending_start_us = (
            -to_micros(UNBOUNDED_DURATION)
            if None in prev_max_times_us
            else min(prev_max_times_us) - to_micros(wait)
        )
        scope = BatchScope(
            [(pending_start_us, to_micros(UNBOUNDED_DURATION))], entries.select("tx_id")
        )
        sink.revise(scope, match_pending, lines, batch_id)

    def union_and_process(
        order_events: DataFrame, receipts: DataFrame, batch_id: int
    ) -> None:
        process_in_order(
            job.spool(
                "lines",
                tagged_union(pay=order_events.drop("event_type"), receipt=receipts),
            ),
            batch_id,
        )

    process_in_order = require_arrival_order(job, process_batch)
    for_each_log_batch(job, {ORDER: source, RECEIPT: source}, union_and_process)
    job.run()
    return job.read_together(OUTPUTS, ARRIVAL_SCHEMA)


def join_payments(
    spark: SparkSession,
    order_source: str,
    receipt_source: str,
    output: str,
    before: timedelta = payments.RECEIPT_BEFORE,
    after: timedelta = payments.RECEIPT_AFTER,
    options: RunOptions = BACKLOG_OPTIONS,
) -> DataFrame:
    """Interval-join each payment to its receipts from ``before`` earlier to ``after`` later, appending to ``pairs``.

    A pair is appended by the micro-batch containing its second side, however late, and is never rewritten.
    """
    job = StreamJob(spark, "join_payments", output, options, before=before, after=after)
    history = BatchHistory(job, payments.ENTRY_SCHEMA, key="tx_id")
    max_gap = max(abs(before), abs(after))

    def process_batch(
        order_events: DataFrame, receipts: DataFrame, batch_id: int
    ) -> None:
        scope = history.add(
            payments.build_ledger_entries(order_events, receipts), batch_id
        )
        candidates = history.within(scope.widened(max_gap, max_gap))
        job.append(
            "pairs",
            payments.find_new_pairs(
                candidates, F.col("batch") == batch_id, before, after
            ),
            batch_id,
        )

    for_each_log_batch(
        job, {ORDER: order_source, RECEIPT: receipt_source}, process_batch
    )
    job.run()
    return job.read("pairs", PAIR_SCHEMA)


def _get_event_time_columns() -> list[Column]:
    return [
        F.when(~payments.is_receipt(), F.col("ts")),
        F.when(payments.is_receipt(), F.col("ts")),
    ]


def _with_watermark(lines: DataFrame, prev_max_times_us: list[int | None]) -> DataFrame:
    """Add ``watermark_ts``: the minimum of each log's max event time before the row, or null until both have one."""
    sequences = KeyedSequences.of(lines, [], ["seq"])
    max_times = []
    for log_index, (event_time, prev_max_us) in enumerate(
        zip(_get_event_time_columns(), prev_max_times_us, strict=True)
    ):
        sequences = sequences.preceding(f"latest_{log_index}", F.max, event_time)
        max_times.append(
            F.greatest(
                f"latest_{log_index}",
                F.timestamp_micros(F.lit(prev_max_us).cast("long")),
            )
        )
    watermark = F.when(
        max_times[0].isNotNull() & max_times[1].isNotNull(), F.least(*max_times)
    )
    return sequences.rows().select(*lines.columns, watermark.alias("watermark_ts"))
