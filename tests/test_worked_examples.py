"""Boundary-case tests for the report queries, with hand-computed expected results."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from storepulse.queries import (
    items,
    logins,
    marketing,
    orders,
    pages,
    payments,
    traffic,
)
from storepulse.sources import tables
from tests.support import numbered, collect_rows, write_parquet

HOUR_S, DAY_S = 3600, 86_400


@pytest.fixture
def ask(spark, tmp_path):
    """Return a helper that runs a query over the given rows of each table, listed in arrival order."""

    def run_query(query, columns: str, **rows_by_table: list[tuple]) -> Counter:
        for table_name, rows in rows_by_table.items():
            table = getattr(tables, table_name.upper())
            write_parquet(Path(table.path(tmp_path)), table.schema, numbered(rows))
        return collect_rows(query(spark, str(tmp_path)), *columns.split())

    return run_query


def make_views(item_id: int, offset_s: int, count: int = 1) -> list[tuple]:
    return [(1, item_id, 1, "pv", offset_s)] * count


def requests(*hits: tuple[str, int]) -> list[tuple]:
    return [("192.0.2.1", "-", "GET", url, offset_s) for url, offset_s in hits]


def test_funnel_allows_tied_timestamps_but_not_skipped_or_out_of_order_stages(ask):
    tied_stages = [
        (1, stage, "mail", 5) for stage in ("UNINSTALL", "INSTALL", "DOWNLOAD", "CLICK")
    ]
    early_download = [
        (2, "DOWNLOAD", "mail", 4.999),
        (2, "CLICK", "mail", 5),
        (2, "INSTALL", "mail", 6),
    ]
    cross_channel = [(3, "CLICK", None, 0), (3, "DOWNLOAD", "store", 1)]
    columns = "channel clicked downloaded installed uninstalled"
    actual = ask(
        marketing.marketing_funnel,
        columns,
        promo_events=tied_stages + early_download + cross_channel,
    )
    assert actual == Counter([("mail", 2, 1, 1, 1), (None, 1, 0, 0, 0)])


def test_conversion_counts_purchases_less_than_one_day_after_first_install(ask):
    installs = [(user_id, "INSTALL", "mail", 10) for user_id in (1, 2, 3, 4)] + [
        (1, "INSTALL", "store", 10)
    ]
    buys = [
        (user_id, 7, 1, "buy", offset_s)
        for user_id, offset_s in enumerate([10, 9, DAY_S + 9, DAY_S + 10], 1)
    ]
    actual = ask(
        marketing.install_to_buy_by_channel,
        "channel installers rate",
        promo_events=installs,
        shop_events=buys,
    )
    assert actual == Counter([("mail", 4, 0.5)])


def test_trending_requires_more_views_than_previous_hour(ask):
    events = (
        make_views(1, 0, 2)
        + make_views(1, HOUR_S, 2)
        + make_views(2, 0)
        + make_views(2, HOUR_S, 3)
    )
    actual = ask(
        items.trending_items,
        "window_end row_num item_id prev_cnt gain",
        shop_events=events,
    )
    first_hour_rows = [
        (end, *row)
        for end in range(300, 3601, 300)
        for row in [(1, 1, 0, 2), (2, 2, 0, 1)]
    ]
    assert actual == Counter(
        first_hour_rows + [(end, 1, 2, 1, 2) for end in range(3900, 7201, 300)]
    )


def test_streak_ends_after_one_unranked_window(ask):
    events = (
        make_views(1, 0)
        + make_views(1, HOUR_S)
        + make_views(2, 0, 2)
        + make_views(2, HOUR_S + 300)
    )
    actual = ask(
        items.hot_item_streaks,
        "item_id first_end last_end n_windows best_place peak_cnt",
        shop_events=events,
    )
    assert actual == Counter(
        [(1, 300, 7200, 24, 1, 1), (2, 300, 3600, 12, 1, 2), (2, 4200, 7500, 12, 1, 1)]
    )


def test_order_is_open_from_creation_until_payment_or_timeout(ask):
    events = [
        (1, "create", "", 0),
        (1, "pay", "a", 300),
        (2, "create", "", 0),
        (2, "pay", "b", 900),
    ]
    events += [(3, "create", "", 1), (4, "pay", "c", 0)]
    actual = ask(
        orders.open_orders_backlog, "mark_ts open_orders timed_out", order_events=events
    )
    assert actual == Counter(
        [(0, 2, 0), (300, 2, 0), (600, 2, 0), (900, 1, 1), (1200, 0, 1)]
    )


def test_settlement_matches_first_payment_to_first_receipt_within_join_interval(ask):
    events = [
        (1, "create", "", 0),
        (1, "pay", "a", 899),
        (1, "pay", "z", 899),
        (2, "create", "", 0),
    ]
    events += [
        (2, "pay", "b", 900),
        (3, "pay", "", 5),
        (4, "create", "", 0),
        (5, "pay", "b", 901),
    ]
    receipts = [
        ("a", "card", 895),
        ("a", "card", 904),
        ("a", "card", 896),
        ("z", "card", 899),
        ("b", "card", 906),
    ]
    columns = "order_id status tx_id receipt_seq settled"
    assert ask(
        payments.order_settlement,
        columns,
        order_events=events,
        pay_receipts=[*receipts, ("", "card", 5)],
    ) == {
        (1, "paid", "a", 2, True): 1,
        (2, "paid_late", "b", None, False): 1,
        (3, "pay_without_create", None, None, False): 1,
        (4, "timeout", None, None, False): 1,
        (5, "pay_without_create", "b", 4, True): 1,
    }


def test_duplicate_payment_requires_distinct_transaction_ids(ask):
    retried = [
        (1, "pay", "x", 0),
        (1, "pay", "x", 1),
        (1, "refund", "y", 2),
        (1, "pay", "", 3),
    ]
    paid_twice = [
        (2, "pay", "a", 5),
        (2, "pay", "A", 4),
        (2, "pay", "a", 9),
        (2, "pay", "b", None),
    ]
    receipts = [("a", "card", None), ("a", "card", 7), ("b", "card", 7)]
    columns = "order_id n_tx n_confirmed first_pay_ts last_pay_ts"
    actual = ask(
        payments.duplicate_payments,
        columns,
        order_events=retried + paid_twice,
        pay_receipts=receipts,
    )
    assert actual == Counter([(2, 2, 1, 4, 9)])


def test_incident_groups_consecutive_failures_at_most_two_seconds_apart(ask):
    compromised = [
        (1, "a", "fail", 0),
        (1, "", "fail", 2),
        (1, "b", "fail", 4),
        (1, "a", "success", 6),
    ]
    delayed_success = [(2, "a", "fail", 0)] * 3 + [(2, "a", "success", 3)]
    interrupted = [(3, "a", status, 0) for status in ("fail", "fail", None, "fail")] + [
        (3, "a", "fail", 3)
    ] * 2
    columns = "first_seq user_id last_fail_ts failures n_ips broke_in"
    actual = ask(
        logins.login_attack_incidents,
        columns,
        login_attempts=compromised + delayed_success + interrupted,
    )
    assert actual == Counter([(0, 1, 4, 3, 2, True), (4, 2, 0, 3, 1, False)])


def test_password_spraying_requires_ten_accounts_in_one_window(ask):
    attempts = [(user_id, ip, "fail", 0) for user_id in range(9) for ip in "ab"]
    attempts += [
        (9, "a", "fail", 3599),
        (9, "b", "fail", 3600),
        (0, "a", "fail", 1),
        (10, "a", "success", 1),
    ]
    actual = ask(
        logins.login_spraying_ips,
        "ip window_end failed_users failures attempts",
        login_attempts=attempts,
    )
    assert actual == Counter([("a", 3600, 10, 11, 12)])


def test_attempt_three_seconds_late_causes_missed_or_spurious_failure_run(ask):
    attempts = [
        (1, "a", "fail", 0),
        (1, "a", "fail", 2),
        (1, "a", "fail", 2),
        (2, "a", "fail", 1),
        (2, "a", "fail", 1),
    ]
    attempts += [
        (3, "a", "fail", 4),
        (3, "a", "fail", 2),
        (3, "a", "fail", 2),
        (1, "a", "success", 1),
    ]
    columns = "user_id first_seq second_seq third_seq found_by"
    actual = ask(
        logins.login_runs_under_watermark,
        columns,
        login_attempts=[*attempts, (2, "a", "fail", 1)],
    )
    assert actual == Counter(
        [(1, 0, 1, 2, "live_only"), (2, 3, 4, 9, "full_only"), (3, 6, 7, 5, "both")]
    )


def test_window_accepts_requests_less_than_one_minute_late(ask):
    hits = requests(("/a", 0), ("/x.css", 71), ("/a", 1))
    actual = ask(
        pages.page_hit_revisions,
        "window_end first_cnt final_cnt ignored_cnt",
        web_requests=hits,
    )
    assert actual == Counter(
        [(5, 1, 1, 1), (10, 1, 1, 1)] + [(end, 1, 2, 0) for end in range(15, 71, 5)]
    )


def test_late_requests_update_rankings_within_allowed_lateness(ask):
    hits = requests(("/b", 0), ("/x.css", 71), ("/a", 1))
    actual = ask(
        pages.hot_pages_revisions,
        "window_end row_num first_url final_url final_cnt",
        web_requests=hits,
    )
    ranked_rows = [(1, "/b", "/a", 1), (2, None, "/b", 1)]
    assert actual == Counter(
        (end, *row) for end in range(15, 71, 5) for row in ranked_rows
    )


def test_cohort_is_local_date_of_earliest_view(ask):
    midnight = 16 * HOUR_S
    events = [
        (1, 7, 1, "pv", midnight),
        (1, 7, 1, "pv", midnight),
        (1, 7, 1, "pv", midnight - 1),
        (2, 7, 1, "pv", 0),
    ]
    events += [(3, 7, 1, "buy", 0), (3, 7, 1, "pv", midnight)]
    day1, day2 = date(2024, 1, 1), date(2024, 1, 2)
    actual = ask(
        traffic.visitor_retention,
        "cohort_day day visitors cohort_size retention",
        shop_events=events,
    )
    assert actual == Counter(
        [(day1, day1, 2, 2, 1.0), (day1, day2, 1, 2, 0.5), (day2, day2, 1, 1, 1.0)]
    )
