"""Queries for reconciling payments with receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.plans import payments
from storepulse.sources.sinks import write_routed_outputs, write_table
from storepulse.sources.storage import generate_output_path
from storepulse.sources.tables import LOG_LINES, ORDER_EVENTS, PAY_RECEIPTS
from storepulse.streaming import payments as streaming


def filter_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order events that have a timestamp and a transaction ID."""
    return payments.payments(ORDER_EVENTS.read(spark, data_dir))


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union payments and receipts, tagging each row's type in the ``side`` column."""
    return payments.build_ledger_entries(*_load_orders_and_receipts(spark, data_dir))


def pay_receipt_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored payment to its receipts from three seconds before to five seconds after it."""
    return payments.interval_join_receipts(tagged_union(spark, data_dir))


def reconcile_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored payments and receipts that match one-to-one within five seconds."""
    return payments.reconcile(tagged_union(spark, data_dir)).where(
        F.col("status") == payments.MATCHED
    )


def reconcile_unmatched_pays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the payments that got no receipt within five seconds to ``unmatched-pays``."""
    unmatched_payments = payments.find_unmatched_payments(tagged_union(spark, data_dir))
    return write_table(
        unmatched_payments, f"{output or generate_output_path(spark)}/unmatched-pays"
    )


def reconcile_unmatched_receipts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write receipts with no matching payment within five seconds to ``unmatched-receipts``."""
    unmatched_receipts = payments.find_unmatched_receipts(tagged_union(spark, data_dir))
    return write_table(
        unmatched_receipts,
        f"{output or generate_output_path(spark)}/unmatched-receipts",
    )


def reconcile_without_limit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile payments and receipts with no time limit, and write matched and unmatched records separately."""
    outcomes = payments.reconcile(tagged_union(spark, data_dir), tolerance=None).select(
        "tx_id",
        "status",
        "pay_seq",
        "receipt_seq",
        payments.receipt_delay_seconds().alias("gap_s"),
    )
    return write_routed_outputs(
        outcomes,
        f"{output or generate_output_path(spark)}/books",
        payments.route_by_status(),
    )


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise matched and unmatched counts and mean receipt delay per day and payment provider."""
    return payments.build_daily_statement(
        payments.reconcile(tagged_union(spark, data_dir))
    )


def transaction_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chronological audit trail of order events and receipts for each transaction ID."""
    return payments.build_transaction_timeline(
        *_load_orders_and_receipts(spark, data_dir)
    )


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order's settlement status, from creation through payment to the provider's receipt."""
    return payments.build_settlement_report(*_load_orders_and_receipts(spark, data_dir))


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders paid under multiple transaction IDs and count the transactions confirmed by a receipt."""
    return payments.find_duplicate_payments(*_load_orders_and_receipts(spark, data_dir))


def payment_reconcile_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream raw order and receipt lines and emit one-to-one matches, unmatched payments and unmatched receipts."""
    log_path = LOG_LINES.path(data_dir)
    return streaming.reconcile_payments(
        spark, log_path, log_path, output or generate_output_path(spark)
    )


def payment_interval_join_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream raw order and receipt lines and interval-join payments to their receipts."""
    log_path = LOG_LINES.path(data_dir)
    return streaming.join_payments(
        spark, log_path, log_path, output or generate_output_path(spark)
    )


def payment_arrival_match_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream raw order and receipt lines, match them in arrival order and emit matched and unmatched records."""
    return streaming.match_arrivals(
        spark, LOG_LINES.path(data_dir), output or generate_output_path(spark)
    )


def _load_orders_and_receipts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return ORDER_EVENTS.read(spark, data_dir), PAY_RECEIPTS.read(spark, data_dir)
