"""Test physical plan properties that affect performance on large inputs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from storepulse.operators.ranking import top_n
from storepulse.plans import ads, items, logins, marketing, payments
from storepulse.sources.log_formats import BEHAVIOR
from storepulse.sources.tables import (
    AD_CLICK_EVENTS,
    LOG_LINES,
    LOGIN_ATTEMPTS,
    ORDER_EVENTS,
    PAY_RECEIPTS,
    PROMO_EVENTS,
    SHOP_EVENTS,
)
from tests.support import (
    LARGE_INPUT_CONFIG,
    make_df,
    get_physical_plan,
    collect_rows,
    session_settings,
)


@pytest.fixture(autouse=True)
def as_on_large_tables(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield


def test_hot_items_prunes_columns_and_limits_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(items.hot_items(SHOP_EVENTS.read(spark, sample_dir)))
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:timestamp>" in plan
    assert "EqualTo(behavior,pv)" in plan
    assert len(re.findall(r"WindowGroupLimit .* 5, Partial", plan)) == 2


def test_windows_are_expanded_only_after_last_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        marketing.count_promotions_by_channel(PROMO_EVENTS.read(spark, sample_dir))
    )
    assert "Expand" not in plan
    assert plan.index("explode(sequence") < plan.index("Exchange")


def test_click_cap_limits_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        ads.apply_click_cap(ads.prepare_clicks(AD_CLICK_EVENTS.read(spark, sample_dir)))
    )
    assert plan.index("Exchange") < plan.index("100, Partial")


def test_parser_splits_each_line_once(spark, sample_dir):
    views_df = items.item_views(
        BEHAVIOR.events(BEHAVIOR.parse(LOG_LINES.read(spark, sample_dir)))
    )
    assert get_physical_plan(views_df).count("split(") == 1


def test_detectors_shuffle_once_without_hot_keys(spark, sample_dir):
    entries_df = payments.build_ledger_entries(
        ORDER_EVENTS.read(spark, sample_dir), PAY_RECEIPTS.read(spark, sample_dir)
    )
    attempts_df = logins.filter_valid_attempts(LOGIN_ATTEMPTS.read(spark, sample_dir))
    for result_df in (
        payments.reconcile(entries_df),
        logins.detect_failure_runs(attempts_df),
    ):
        assert get_physical_plan(result_df).count("Exchange") == 1


def test_hot_keys_do_not_add_file_scans(spark, hostile_dir):
    def build_queries():
        entries_df = payments.build_ledger_entries(
            ORDER_EVENTS.read(spark, hostile_dir), PAY_RECEIPTS.read(spark, hostile_dir)
        )
        attempts_df = logins.filter_valid_attempts(
            LOGIN_ATTEMPTS.read(spark, hostile_dir)
        )
        funnel_df = marketing.build_funnel(PROMO_EVENTS.read(spark, hostile_dir))
        return (
            payments.reconcile(entries_df),
            logins.detect_attack_incidents(attempts_df),
            funnel_df,
        )

    baseline_results = [collect_rows(result_df) for result_df in build_queries()]
    with session_settings(spark, LARGE_INPUT_CONFIG):
        for result_df, num_tables, expected in zip(
            build_queries(), (2, 1, 1), baseline_results, strict=True
        ):
            plan = get_physical_plan(result_df)
            assert (
                plan.count("FileScan") == num_tables
                and "_slice" in plan
                and "Broadcast" not in plan
            )
            assert collect_rows(result_df) == expected


def test_sql_hot_items_aggregates_panes_and_limits_before_expanding(spark, sample_dir):
    plan = get_physical_plan(
        items.hot_items_in_sql(SHOP_EVENTS.read(spark, sample_dir))
    )
    assert "Expand" not in plan
    assert (
        plan.index("explode(sequence")
        < plan.rindex("WindowGroupLimit")
        < plan.index("partial_count")
    )


@pytest.mark.parametrize("cnt", ["id % 1000", "1L"], ids=["spread", "all_tied"])
def test_rank_counts_sort_memory_does_not_grow_with_item_count(spark, cnt):
    def sum_peak_sort_bytes(node) -> int:
        node_bytes = (
            node.metrics().apply("peakMemory").value()
            if node.nodeName() == "Sort"
            else 0
        )
        return node_bytes + sum(
            sum_peak_sort_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    def measure_sort_memory(num_rows: int) -> int:
        columns = (
            "id AS item_id",
            "timestamp_seconds(id % 3) AS window_end",
            f"{cnt} AS cnt",
        )
        ranked_df = items.rank_counts_in_sql(
            spark.range(num_rows, numPartitions=1).selectExpr(*columns)
        )
        assert len(ranked_df.collect()) == 15
        return sum_peak_sort_bytes(ranked_df._jdf.queryExecution().executedPlan())

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert measure_sort_memory(2_000_000) < 1.2 * measure_sort_memory(2_000)


@pytest.mark.parametrize("n", [1, 5, 40])
def test_rank_counts_matches_top_n(spark, n):
    rng = random.Random(n)
    window_ends = [None] * 30 + [0] * 3 + [300] * 5 + [600] * 12 + [900] * 400
    rows = [
        (rng.choice([None, *range(-20, 20)]), end, rng.choice([None, 1, 1, 2, 3]))
        for end in window_ends
    ]
    rows += (
        [(item, 1200, 7) for item in range(100)]
        + [(4, 1500, 2)] * 8
        + [(item, 1800, None) for item in range(50)]
    )
    counts_df = make_df(spark, "item_id bigint, window_end timestamp, cnt bigint", rows)
    expected_df = top_n(counts_df, ["window_end"], [F.desc("cnt"), "item_id"], n)
    assert collect_rows(items.rank_counts_in_sql(counts_df, n)) == collect_rows(
        expected_df, "item_id", "cnt", "window_end", "row_num"
    )
