"""Incrementally update result tables from new deliveries, including late events, without rereading old events.

Each job merges the delivery ``name`` into its own ``store`` directory; see :class:`Delivery`.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.parsing import null_if_empty
from storepulse.functions.times import to_utc_date
from storepulse.jobs.delivery import Delivery
from storepulse.operators.ranking import (
    RANK_KEY_COLUMNS,
    find_rank_changes,
    leaderboards,
)
from storepulse.operators.skew import lookup_join
from storepulse.operators.windows import WINDOW_RANGE_COLUMNS, Windows, explode_windows
from storepulse.plans import items, orders, payments, traffic
from storepulse.sources.log_formats import BEHAVIOR, ORDER, RECEIPT
from storepulse.sources.sinks import (
    UpsertTable,
    read_days,
    read_table,
    with_window_date,
    write_batch,
    write_table,
)
from storepulse.sources.storage import (
    checkpoint_to_shared_dir,
    pin_parameters,
    materialize,
)
from storepulse.sources.tables import ORDER_EVENTS, PAY_RECEIPTS, SHOP_EVENTS

HOURLY_SCHEMA = "window_end timestamp, views bigint, visitors bigint, window_date date"
RANKING_SCHEMA = f"{items.ITEM_BOARD_SCHEMA}, window_date date"
STATUS_SCHEMA = "order_id bigint, status string, create_ts timestamp, pay_ts timestamp, first_seen date"
OPEN_ITEM_SCHEMA = f"{payments.ENTRY_SCHEMA}, source string, source_no int"

_USER_VIEW_COUNTS_SCHEMA = (
    "window_end timestamp, user_id bigint, views bigint, window_date date, batch string"
)
_PANE_SCHEMA = f"{items.ITEM_PANE_SCHEMA}, pane_date date"


def merge_traffic(
    spark: SparkSession, source: str, store: str, name: str, typed: bool = False
) -> DataFrame:
    """Merge behaviour events into the ``hourly`` table of views and exact visitors, rewriting only affected days.

    Returns the full table with ``row_action``, which indicates whether each hour was inserted, updated or kept.
    """
    delivery = Delivery(spark, store, name, typed)
    hourly = UpsertTable(
        spark, delivery.path("hourly"), HOURLY_SCHEMA, ["window_end"], "window_date"
    )

    def recompute_affected_hours() -> DataFrame:
        view_counts = traffic.count_views_by_hour_and_user(
            delivery.events(source, BEHAVIOR, SHOP_EVENTS)
        )
        new_counts = delivery.append(
            "views-per-user", with_window_date(view_counts), "window_date"
        )
        is_new = F.col("batch") == name
        action = F.when(F.bool_and(is_new), "inserted").when(
            F.bool_or(is_new), "updated"
        )
        return (
            read_days(
                delivery.path("views-per-user"),
                _USER_VIEW_COUNTS_SCHEMA,
                "window_date",
                new_counts,
            )
            .groupBy("window_date", "window_end")
            .agg(*traffic.traffic_aggregates(), action.alias("row_action"))
            .where(F.col("row_action").isNotNull())
        )

    changes = delivery.merge(
        recompute_affected_hours, lambda df: hourly.upsert(df.drop("row_action"))
    )
    merged = (
        hourly.read()
        .drop("window_date")
        .join(changes.select("window_end", "row_action"), "window_end", "left")
    )
    return merged.fillna({"row_action": "kept"})


def restate_hot_items(
    spark: SparkSession,
    source: str,
    store: str,
    name: str,
    typed: bool = False,
    windows: Windows = traffic.TRAILING_HOUR_WINDOWS,
    top: int = items.TOP_ITEMS,
) -> DataFrame:
    """Merge behaviour events into the item leaderboards in the ``rankings`` table, and return the changed ranks.

    The store keeps pane counts for all items, because a previously unranked item can enter a leaderboard.
    """
    delivery = Delivery(spark, store, name, typed)
    pin_parameters(spark, delivery.path("parameters"), windows=windows, top=top)
    rankings = UpsertTable(
        spark,
        delivery.path("rankings"),
        RANKING_SCHEMA,
        RANK_KEY_COLUMNS,
        "window_date",
    )
    pane_date = to_utc_date(windows.end(F.col("first_window"))).alias("pane_date")

    def rerank_affected_windows() -> DataFrame:
        pane_counts = items.count_item_views_by_pane(
            delivery.events(source, BEHAVIOR, SHOP_EVENTS), windows
        )
        new_panes = delivery.append(
            "panes", pane_counts.select("*", pane_date), "pane_date"
        )
        window_ranges = checkpoint_to_shared_dir(
            new_panes.select(*WINDOW_RANGE_COLUMNS).distinct()
        )
        affected_windows = with_window_date(explode_windows(window_ranges, windows))

        overlap_range = F.sequence(
            F.col("first_window") - windows.per_event + 1, "last_window"
        )
        pane_keys = window_ranges.select(
            F.explode(overlap_range).alias("first_window")
        ).distinct()
        panes = read_days(
            delivery.path("panes"),
            _PANE_SCHEMA,
            "pane_date",
            pane_keys.select(pane_date),
        )
        new_rankings = leaderboards(
            lookup_join(panes, pane_keys, ["first_window"]), windows, "item_id", top
        )
        affected_rankings = new_rankings.join(
            affected_windows, "window_end", "left_semi"
        )
        return find_rank_changes(
            rankings.read_days_of(affected_windows), affected_rankings, "item_id"
        )

    def upsert_rankings(changes: DataFrame) -> None:
        rankings.upsert(with_window_date(changes.drop("old_item_id", "old_cnt")))

    return delivery.merge(rerank_affected_windows, upsert_rankings)


def merge_order_status(
    spark: SparkSession,
    source: str,
    store: str,
    name: str,
    typed: bool = False,
    limit: timedelta = orders.PAYMENT_TIME_LIMIT,
) -> DataFrame:
    """Merge order events into the ``status`` table, correcting orders whose create or pay event arrived late.

    Returns the full table with ``old_status``, the order's status before the delivery, or null for a new order.
    """
    delivery = Delivery(spark, store, name, typed)
    pin_parameters(spark, delivery.path("parameters"), limit=limit)
    statuses = UpsertTable(
        spark, delivery.path("status"), STATUS_SCHEMA, ["order_id"], "first_seen"
    )

    def classify_affected_orders() -> DataFrame:
        incoming = materialize(
            orders.aggregate_order_times(delivery.events(source, ORDER, ORDER_EVENTS))
        )
        # Spark knows a materialized table's size, so a small delivery is broadcast and unaffected orders aren't shuffled.
        existing = statuses.read().join(incoming, "order_id", "left_semi")
        joined = incoming.alias("new").join(existing.alias("old"), "order_id", "left")
        order_times = joined.select(
            "order_id",
            F.col("old.status").alias("old_status"),
            F.least("new.create_ts", "old.create_ts").alias("create_ts"),
            F.least("new.pay_ts", "old.pay_ts").alias("pay_ts"),
            F.coalesce(
                "old.first_seen", to_utc_date(F.least("new.create_ts", "new.pay_ts"))
            ).alias("first_seen"),
        )
        return orders.with_payment_status(order_times, limit).drop("deadline")

    changes = delivery.merge(
        classify_affected_orders, lambda df: statuses.upsert(df.drop("old_status"))
    )
    affected_orders = changes.select(
        "order_id", "old_status", F.lit(True).alias("touched")
    )
    old_status = (
        F.when(F.col("touched"), F.col("old_status"))
        .otherwise(F.col("status"))
        .alias("old_status")
    )
    merged = statuses.read().join(affected_orders, "order_id", "left")
    return merged.select("order_id", old_status, "status", "create_ts", "pay_ts")


def reconcile_delivery(
    spark: SparkSession,
    order_source: str,
    receipt_source: str,
    store: str,
    name: str,
    typed: bool = False,
    tolerance: timedelta = payments.MATCH_TOLERANCE,
) -> DataFrame:
    """Reconcile a delivery together with the ``open-items`` from earlier deliveries, and append matches to ``pairs``.

    Returns this run's matched pairs and unmatched entries, with each side tagged with its delivery name.
    """
    delivery = Delivery(spark, store, name, typed)
    open_items_path = delivery.path("open-items")
    is_matched = F.col("status") == payments.MATCHED

    def match_with_open_items() -> DataFrame:
        order_events = delivery.events(order_source, ORDER, ORDER_EVENTS)
        receipts = delivery.events(receipt_source, RECEIPT, PAY_RECEIPTS).withColumn(
            "tx_id", null_if_empty("tx_id")
        )
        source_columns = {
            "source": F.lit(name),
            "source_no": F.lit(delivery.merged_before()),
        }
        new_entries = payments.build_ledger_entries(order_events, receipts).withColumns(
            source_columns
        )
        entries = checkpoint_to_shared_dir(
            read_table(spark, open_items_path, OPEN_ITEM_SCHEMA).unionByName(
                new_entries
            )
        )
        return payments.pair_entries(entries, tolerance, ties=("source_no", "seq"))

    def write_outcomes(outcomes: DataFrame) -> None:
        write_batch(
            _flatten_with_sources(outcomes.where(is_matched)),
            delivery.path("pairs"),
            name,
        )
        write_table(
            payments.outcomes_to_entries(outcomes.where(~is_matched)), open_items_path
        )

    outcomes = _flatten_with_sources(
        delivery.merge(match_with_open_items, write_outcomes)
    )
    return outcomes.select(
        "tx_id", "status", "pay_source", "pay_seq", "receipt_source", "receipt_seq"
    )


def _flatten_with_sources(outcomes: DataFrame) -> DataFrame:
    source_columns = {
        "pay_source": F.col("left.source"),
        "receipt_source": F.col("right.source"),
    }
    return payments.flatten(outcomes.withColumns(source_columns))
