"""Reconcile payments against payment provider receipts. Transaction ids are matched exactly."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.parsing import null_if_empty
from storepulse.functions.times import (
    STORE_TIMEZONE,
    to_local_date,
    seconds_between,
    add_duration,
)
from storepulse.operators.joins import (
    interval_join_first_match,
    interval_join,
    pair_adjacent_rows,
    pair_one_to_one,
    tagged_union,
)
from storepulse.operators.sequences import KeyedSequences
from storepulse.operators.skew import build_hot_key_filter, salted_join
from storepulse.plans.orders import (
    CREATE,
    PAY,
    PAYMENT_TIME_LIMIT,
    filter_create_and_pay_events,
    min_for_event_type,
    with_payment_status,
)
from storepulse.sources.storage import checkpoint_to_shared_dir, materialize

# Reconciliation uses a symmetric 5 s tolerance. The interval join accepts receipts from 3 s early to 5 s late.
MATCH_TOLERANCE = timedelta(seconds=5)
RECEIPT_BEFORE = timedelta(seconds=3)
RECEIPT_AFTER = timedelta(seconds=5)

MATCHED = "matched"
UNMATCHED_PAY = "unmatched_pay"
UNMATCHED_RECEIPT = "unmatched_receipt"
OUTPUT_BY_STATUS = {
    MATCHED: "pairs",
    UNMATCHED_PAY: "unmatched-pays",
    UNMATCHED_RECEIPT: "unmatched-receipts",
}

ENTRY_SCHEMA = "side string, seq bigint, tx_id string, ts timestamp, order_id bigint, pay_channel string"
SIDES_SCHEMA = "pay_seq bigint, order_id bigint, pay_ts timestamp, receipt_seq bigint, pay_channel string, receipt_ts timestamp"


def is_receipt() -> Column:
    """Return a predicate that is true for receipt entries and false for payment entries."""
    return F.col("side") == "receipt"


def payments(order_events: DataFrame) -> DataFrame:
    """Return order events that have a timestamp and a transaction id, regardless of event type."""
    return order_events.where((F.col("tx_id") != "") & F.col("ts").isNotNull())


def build_ledger_entries(order_events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union payments and timestamped receipts into the ``entries`` input used below (``ENTRY_SCHEMA``)."""
    return tagged_union(
        pay=payments(order_events).select("seq", "tx_id", "ts", "order_id"),
        receipt=receipts.where(F.col("ts").isNotNull()).select(
            "seq", "tx_id", "ts", "pay_channel"
        ),
    )


def interval_join_receipts(
    entries: DataFrame,
    before: timedelta = RECEIPT_BEFORE,
    after: timedelta = RECEIPT_AFTER,
) -> DataFrame:
    """Join each payment on ``tx_id`` to all receipts between ``ts - before`` and ``ts + after``."""
    pairs = interval_join(
        entries.where(~is_receipt()),
        entries.where(is_receipt()),
        "tx_id",
        before,
        after,
    )
    return flatten(pairs)


def find_new_pairs(
    entries: DataFrame, is_new: Column, before: timedelta, after: timedelta
) -> DataFrame:
    """Return the :func:`interval_join_receipts` pairs in which at least one entry is new."""
    flagged = entries.withColumn("is_new", is_new)
    pairs = interval_join(
        flagged.where(~is_receipt()),
        flagged.where(is_receipt()),
        "tx_id",
        before,
        after,
    )
    return flatten(pairs.where(F.col("left.is_new") | F.col("right.is_new")))


def pair_entries(
    entries: DataFrame, tolerance: timedelta | None, ties: tuple[str, ...] = ("seq",)
) -> DataFrame:
    """Return matched and unmatched rows with ``status`` and the structs ``left`` (payment) and ``right`` (receipt)."""
    return pair_one_to_one(entries, "tx_id", is_receipt(), tolerance, ties).withColumn(
        "status", _status()
    )


def pair_on_arrival(
    entries: DataFrame, timeout: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Pair adjacent payments and receipts per transaction in arrival order, regardless of their event-time gap.

    An entry expires once an incoming entry's ``watermark_ts`` exceeds its timestamp by more than ``timeout``.
    ``waits_until`` holds the expiry time for unmatched entries that can still be paired, and is null otherwise.
    """

    def is_within_timeout(earlier: Column, later: Column) -> Column:
        return later.watermark_ts.isNull() | (
            later.watermark_ts <= add_duration(earlier.ts, timeout)
        )

    outcomes = pair_adjacent_rows(
        entries, "tx_id", is_receipt(), ["seq", "is_right"], is_within_timeout
    )
    expiry_ts = F.when(
        F.col("is_last") & F.col("tx_id").isNotNull(),
        add_duration(F.least("left.ts", "right.ts"), timeout),
    )
    return flatten(
        outcomes.withColumns({"status": _status(), "waits_until": expiry_ts}).drop(
            "is_last"
        )
    )


def reconcile(
    entries: DataFrame, tolerance: timedelta | None = MATCH_TOLERANCE
) -> DataFrame:
    """Match adjacent payments and receipts one-to-one per transaction. Each entry appears in exactly one output row."""
    return flatten(pair_entries(entries, tolerance))


def flatten(pairs: DataFrame) -> DataFrame:
    """Flatten the ``left`` and ``right`` structs into the ``SIDES_SCHEMA`` columns."""
    return pairs.select(
        *pairs.drop("left", "right").columns,
        F.col("left.seq").alias("pay_seq"),
        "left.order_id",
        F.col("left.ts").alias("pay_ts"),
        F.col("right.seq").alias("receipt_seq"),
        "right.pay_channel",
        F.col("right.ts").alias("receipt_ts"),
    )


def flat_outcomes_to_entries(outcomes: DataFrame) -> DataFrame:
    """Unpivot flattened outcomes (``SIDES_SCHEMA``) back into one row per ledger entry."""

    def build_entry_struct(side: str, order_id: Column, pay_channel: Column) -> Column:
        fields = {
            "side": F.lit(side),
            "seq": F.col(f"{side}_seq"),
            "ts": F.col(f"{side}_ts"),
        }
        fields |= {"order_id": order_id, "pay_channel": pay_channel}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    entry_structs = F.array(
        build_entry_struct("pay", F.col("order_id"), F.lit(None)),
        build_entry_struct("receipt", F.lit(None), F.col("pay_channel")),
    )
    return outcomes.select("tx_id", F.inline(entry_structs)).where(
        F.col("seq").isNotNull()
    )


def outcomes_to_entries(outcomes: DataFrame) -> DataFrame:
    """Explode the output of :func:`pair_entries` back into one row per ledger entry."""
    entries = outcomes.select(
        "tx_id", F.inline(F.array_compact(F.array("left", "right")))
    )
    return entries.drop("is_right")


def route_by_status() -> Column:
    """Map an outcome's ``status`` to its output name."""
    return F.coalesce(
        *(
            F.when(F.col("status") == status, output_name)
            for status, output_name in OUTPUT_BY_STATUS.items()
        )
    )


def receipt_delay_seconds() -> Column:
    """Return the delay from payment to receipt in seconds, or null for unmatched rows."""
    return seconds_between("pay_ts", "receipt_ts")


def find_unmatched_payments(
    entries: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Return unmatched payments with their ``tx_id``'s receipt count: 0 if missing, positive for a timing mismatch."""
    entries = materialize(entries)
    unmatched = pair_entries(entries, tolerance).where(F.col("status") == UNMATCHED_PAY)
    unmatched_payments = unmatched.select(
        "left.seq", "left.order_id", "tx_id", "left.ts"
    )
    return _with_counterpart_count(
        unmatched_payments, entries, is_receipt(), "receipts_with_id"
    )


def find_unmatched_receipts(
    entries: DataFrame, tolerance: timedelta = MATCH_TOLERANCE
) -> DataFrame:
    """Return unmatched receipts with their ``tx_id``'s payment count: 0 if orphaned, positive if duplicate or mistimed."""
    entries = materialize(entries)
    unmatched = pair_entries(entries, tolerance).where(
        F.col("status") == UNMATCHED_RECEIPT
    )
    unmatched_receipts = unmatched.select(
        "right.seq", "tx_id", "right.pay_channel", "right.ts"
    )
    return _with_counterpart_count(
        unmatched_receipts, entries, ~is_receipt(), "payments_with_id"
    )


def build_daily_statement(
    outcomes: DataFrame, timezone: str = STORE_TIMEZONE
) -> DataFrame:
    """Aggregate :func:`reconcile` outcomes into a count and mean receipt delay per day, status and provider."""
    day = to_local_date(F.coalesce("pay_ts", "receipt_ts"), timezone).alias("day")
    return outcomes.groupBy(day, "status", "pay_channel").agg(
        F.count("*").alias("cnt"), F.avg(receipt_delay_seconds()).alias("mean_gap_s")
    )


def build_transaction_timeline(
    order_events: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Number each transaction's rows by timestamp (nulls last), then order events before receipts, then arrival."""
    sort_keys = {
        "untimed": F.col("ts").isNull(),
        "at": F.coalesce(F.unix_micros("ts"), F.lit(0)),
        "is_receipt": is_receipt(),
    }
    tx_events = (
        tagged_union(pay=order_events, receipt=receipts)
        .where(F.col("tx_id") != "")
        .withColumns(sort_keys)
    )
    return (
        KeyedSequences.of(tx_events, ["tx_id"], [*sort_keys, "seq"])
        .numbered("step_no")
        .rows()
        .select(
            "side",
            "seq",
            "tx_id",
            "step_no",
            "ts",
            "order_id",
            "event_type",
            "pay_channel",
        )
    )


def build_settlement_report(
    order_events: DataFrame,
    receipts: DataFrame,
    time_limit: timedelta = PAYMENT_TIME_LIMIT,
    before: timedelta = RECEIPT_BEFORE,
    after: timedelta = RECEIPT_AFTER,
) -> DataFrame:
    """Return each order's status, its first payment's ``tx_id`` and the first matching receipt in the join interval."""
    first_payment = min_for_event_type(PAY, F.struct("ts", "seq", "tx_id"))
    orders = (
        filter_create_and_pay_events(order_events)
        .groupBy("order_id")
        .agg(
            min_for_event_type(CREATE, F.col("ts")).alias("create_ts"),
            first_payment["ts"].alias("pay_ts"),
            first_payment["seq"].alias("seq"),
            null_if_empty(first_payment["tx_id"]).alias("tx_id"),
        )
    )
    order_statuses = checkpoint_to_shared_dir(
        with_payment_status(orders, time_limit).select(
            "order_id", "status", "tx_id", "seq", F.col("pay_ts").alias("ts")
        )
    )
    orders_with_tx_id = order_statuses.where(F.col("tx_id").isNotNull())
    timestamped_receipts = receipts.where(F.col("ts").isNotNull())
    joined = interval_join_first_match(
        orders_with_tx_id, timestamped_receipts, "tx_id", before, after
    ).select(
        "left.order_id",
        "left.status",
        "left.tx_id",
        F.col("right.seq").alias("receipt_seq"),
        "right.pay_channel",
    )
    return joined.unionByName(
        order_statuses.where(F.col("tx_id").isNull()).drop("seq", "ts"),
        allowMissingColumns=True,
    ).withColumn("settled", F.col("receipt_seq").isNotNull())


def find_duplicate_payments(order_events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Find orders paid under multiple transaction ids and count how many of those ids have a receipt."""
    confirmed_tx_ids = receipts.select(
        "tx_id", F.lit(True).alias("confirmed")
    ).distinct()
    pay_events = payments(order_events).where(
        (F.col("event_type") == PAY) & F.col("order_id").isNotNull()
    )
    transactions = pay_events.groupBy("order_id", "tx_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return (
        salted_join(
            transactions,
            confirmed_tx_ids,
            ["tx_id"],
            build_hot_key_filter(pay_events, ["tx_id"]),
            "left",
        )
        .groupBy("order_id")
        .agg(
            F.count("*").alias("n_tx"),
            F.count("confirmed").alias("n_confirmed"),
            F.min("first_ts").alias("first_pay_ts"),
            F.max("last_ts").alias("last_pay_ts"),
        )
        .where(F.col("n_tx") > 1)
    )


def _status() -> Column:
    unmatched_status = F.when(F.col("right").isNull(), UNMATCHED_PAY).when(
        F.col("left").isNull(), UNMATCHED_RECEIPT
    )
    return unmatched_status.otherwise(MATCHED)


def _with_counterpart_count(
    unmatched: DataFrame, entries: DataFrame, is_counterpart: Column, count_col: str
) -> DataFrame:
    counts = (
        entries.where(is_counterpart)
        .groupBy("tx_id")
        .agg(F.count("*").alias(count_col))
    )
    is_hot_key = build_hot_key_filter(
        entries.where(~is_counterpart).select("tx_id", "seq"), ["tx_id"]
    )
    joined = salted_join(unmatched, counts, ["tx_id"], is_hot_key, "left")
    return joined.select(
        *unmatched.columns, F.coalesce(count_col, F.lit(0)).alias(count_col)
    )
