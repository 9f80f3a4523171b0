"""Test that deliveries are merged into their stores exactly once, despite crashes and retries."""

from collections import Counter
from contextlib import contextmanager
from unittest import mock

import pytest

from storepulse.jobs import merges
from storepulse.jobs.delivery import Delivery, IncompleteDeliveryError
from storepulse.queries import deliveries, deliveries_sql
from tests.support import START_S, assert_matches_sql, collect_rows, write_lines


@contextmanager
def crash_after_applying(name: str):
    """Inject and expect a failure after a merge updates its tables but before it is marked as applied."""
    original_mark = Delivery._mark

    def mark_or_fail(delivery, stage):
        if (delivery.name, stage) == (name, "applied"):
            raise OSError("made-up crash")
        original_mark(delivery, stage)

    with mock.patch.object(Delivery, "_mark", mark_or_fail), pytest.raises(
        OSError, match="made-up crash"
    ):
        yield


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            deliveries.traffic_hourly_upsert,
            deliveries_sql.MERGED_TRAFFIC,
            id="traffic",
        ),
        pytest.param(
            deliveries.hot_items_restatement,
            deliveries_sql.RESTATED_RANKS,
            id="leaderboards",
        ),
        pytest.param(
            deliveries.order_status_upsert, deliveries_sql.MERGED_STATUSES, id="orders"
        ),
        pytest.param(
            deliveries.reconcile_carry_over,
            deliveries_sql.CARRIED_OVER_OUTCOMES,
            id="payments",
        ),
    ],
)
def test_merge_is_idempotent_after_crash(spark, hostile_dir, tmp_path, query, sql):
    with crash_after_applying(deliveries.NEW):
        query(spark, hostile_dir, str(tmp_path))
    query(spark, hostile_dir, str(tmp_path))

    files_before = set(tmp_path.rglob("*"))
    assert_matches_sql(query(spark, hostile_dir, str(tmp_path)), sql, hostile_dir)
    assert set(tmp_path.rglob("*")) == files_before


def test_incomplete_delivery_blocks_next_delivery(spark, tmp_path):
    write_lines(tmp_path / "in" / "1.log", ["1,create,,5"])
    with crash_after_applying("monday"):
        merges.merge_order_status(
            spark, f"{tmp_path}/in", f"{tmp_path}/store", "monday"
        )
    with pytest.raises(IncompleteDeliveryError, match="monday"):
        merges.merge_order_status(
            spark, f"{tmp_path}/in", f"{tmp_path}/store", "tuesday"
        )


def test_restatement_promotes_unranked_item_across_date_boundary(spark, tmp_path):
    views_by_delivery = {
        "first": [(1, -400), (1, -400), (1, -400), (2, -400), (2, -400)],
        "second": [(2, 2900), (2, 2900)],
    }
    for name, views in views_by_delivery.items():
        write_lines(
            tmp_path / name / "1.log",
            [f"9,{item},1,pv,{START_S + offset_s}" for item, offset_s in views],
        )
        merges.restate_hot_items(
            spark, f"{tmp_path}/{name}", f"{tmp_path}/store", name, top=1
        )

    rankings = collect_rows(
        spark.read.parquet(f"{tmp_path}/store/rankings"), "window_end", "item_id", "cnt"
    )
    earlier_ends = range(-300, 3000, 300)
    later_ends = range(3300, 6600, 300)
    assert rankings == Counter(
        [
            *((end, 1, 3) for end in earlier_ends),
            (3000, 2, 4),
            *((end, 2, 2) for end in later_ends),
        ]
    )


def test_open_items_carry_over_across_deliveries(spark, tmp_path):
    lines_by_delivery = {
        "2024-01-01": (["1,pay,a,100", "2,pay,b,100"], ["b,card,101"]),
        "2024-01-02": (["3,pay,c,200"], ["stray,card,300"]),
        "2024-01-03": (["4,create,,300"], ["a,card,104", "b,card,102"]),
    }
    for name, (order_lines, receipt_lines) in lines_by_delivery.items():
        input_dir = tmp_path / name
        write_lines(input_dir / "order" / "1.log", order_lines)
        write_lines(input_dir / "receipt" / "1.log", receipt_lines)
        merges.reconcile_delivery(
            spark,
            f"{input_dir}/order",
            f"{input_dir}/receipt",
            f"{tmp_path}/store",
            name,
        )

    pairs = collect_rows(
        spark.read.parquet(f"{tmp_path}/store/pairs"),
        "tx_id",
        "pay_source",
        "receipt_source",
    )
    assert pairs == Counter(
        [("b", "2024-01-01", "2024-01-01"), ("a", "2024-01-01", "2024-01-03")]
    )
    open_items = collect_rows(
        spark.read.parquet(f"{tmp_path}/store/open-items"), "tx_id", "side"
    )
    assert open_items == Counter([("c", "pay"), ("stray", "receipt"), ("b", "receipt")])
