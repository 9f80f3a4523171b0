"""Boundary tests for the login, click, order and late-data rules. All events are synthetic."""

from collections import Counter
from datetime import timedelta

from storepulse.operators.patterns import merge_sessions
from storepulse.plans import ads, logins, orders, pages, traffic
from storepulse.sources.tables import (
    AD_CLICK_EVENTS,
    LOGIN_ATTEMPTS,
    ORDER_EVENTS,
    SHOP_EVENTS,
    WEB_REQUESTS,
)
from tests.support import make_df, numbered, collect_rows

SHOP_MIDNIGHT_S = 16 * 3600


def make_login_attempts(spark, *attempts_per_user):
    """Build a DataFrame from one list of attempts per user, in arrival order. A bare number is a failure at that second."""
    rows = [
        (
            user_id,
            "192.0.2.1",
            *(attempt if isinstance(attempt, tuple) else ("fail", attempt)),
        )
        for user_id, attempts in enumerate(attempts_per_user)
        for attempt in attempts
    ]
    return make_df(spark, LOGIN_ATTEMPTS.schema, numbered(rows))


def make_order_events(spark, *lifecycles):
    """One life per order, written like ``"create 0, pay 899"``."""
    events = [
        (order_id, *event.split())
        for order_id, lifecycle in enumerate(lifecycles)
        for event in lifecycle.split(",")
    ]
    rows = numbered(
        (order_id, event_type, None, int(second))
        for order_id, event_type, second in events
    )
    return make_df(spark, ORDER_EVENTS.schema, rows)


def test_failure_pairs_use_arrival_order_and_inclusive_limit(spark):
    attempts_df = make_login_attempts(
        spark, [0, 2, 5], [10, 9], [0, ("success", 1), 1], [0, (None, 0), 0]
    )
    warnings = logins.detect_failure_pairs(attempts_df).drop("seq")
    message = "login fail 2 times in 2s"
    assert collect_rows(warnings) == Counter([(0, 0, 2, message), (1, 10, 9, message)])


def test_failure_runs_can_overlap_and_use_event_time_and_exclusive_limit(spark):
    attempts_df = make_login_attempts(
        spark, [0, 1, 2, 3], [0, 1, 3], [2, 0, 1], [0, ("locked", 1), 1, 1]
    )
    warnings = logins.detect_failure_runs(attempts_df).drop("seq")
    message = "login fail for 3 times in 3s"
    assert collect_rows(warnings) == Counter(
        [(0, 0, 2, message), (0, 1, 3, message), (2, 0, 2, message)]
    )


def test_run_length_and_limit_are_configurable(spark):
    warnings = logins.detect_failure_runs(
        make_login_attempts(spark, [0, 2, 4, 6, 8, 30]),
        length=5,
        limit=timedelta(seconds=9),
    )
    assert collect_rows(warnings, "message") == Counter(
        [("login fail for 5 times in 9s",)]
    )


def test_click_cap_resets_at_midnight_in_shop_time_zone(spark):
    rows = numbered(
        (1, 1, "north", "alder", second)
        for second in (4, 3, 2, SHOP_MIDNIGHT_S - 1, SHOP_MIDNIGHT_S)
    )
    clicks = ads.prepare_clicks(make_df(spark, AD_CLICK_EVENTS.schema, rows))
    assert collect_rows(ads.apply_click_cap(clicks, cap=2), "ts") == Counter(
        [(4,), (3,), (SHOP_MIDNIGHT_S,)]
    )

    numbered_clicks = ads.number_clicks(clicks)
    assert collect_rows(
        ads.build_cap_warnings(numbered_clicks, cap=2), "click_no"
    ) == Counter([(3,), (4,)])
    first_warnings = ads.build_cap_warnings(numbered_clicks, cap=2, warn_once=True)
    assert collect_rows(first_warnings, "ts", "message") == Counter(
        [(2, "click over 2times.")]
    )


def test_order_status(spark):
    events = make_order_events(
        spark,
        "create 0, pay 899",
        "create 0, pay 900",
        "create 0",
        "pay 0",
        "pay 0, create 50",
    )
    statuses = orders.with_payment_status(orders.aggregate_order_times(events))
    expected = ["paid", "paid_late", "timeout", "pay_without_create", "paid"]
    assert collect_rows(statuses, "order_id", "status") == Counter(enumerate(expected))


def test_matching_event_after_grace_period_yields_separate_outcomes(spark):
    events = make_order_events(
        spark,
        "create 0, pay 903",
        "create 0, pay 904",
        "pay 0, create 3",
        "pay 0, create 4",
    )
    outcomes = orders.classify_orders_with_grace(orders.aggregate_order_times(events))
    assert collect_rows(outcomes, "order_id", "status", "deadline") == Counter(
        [
            (0, "paid_late", 900),
            (1, "timeout", 900),
            (1, "pay_without_create", None),
            (2, "paid", 903),
            (3, "timeout", 904),
            (3, "pay_without_create", None),
        ]
    )


def test_each_create_event_matches_only_subsequent_payments(spark):
    events = make_order_events(
        spark,
        "create 0, create 10, pay 20",
        "create 0, pay 900",
        "pay 0, create 0",
        "pay 0",
    )
    outcomes = orders.classify_create_events(events).drop("seq")
    expected = [
        (0, "paid", 900, 20),
        (0, "paid", 910, 20),
        (1, "timeout", 900, None),
        (2, "timeout", 900, None),
    ]
    assert collect_rows(outcomes) == Counter(expected)


def test_request_is_late_only_if_all_its_windows_are_closed(spark):
    rows = numbered(
        ("192.0.2.1", "-", "GET", f"/{second}", second)
        for second in (1000, 990, 400, 300)
    )
    watermarked = pages.watermark_page_requests(
        make_df(spark, WEB_REQUESTS.schema, rows)
    )
    assert collect_rows(
        pages.find_late_requests(watermarked), "ts", "watermark_ts"
    ) == Counter([(300, 999)])
    assert collect_rows(pages.count_accepted_page_hits(watermarked), "url") == {
        ("/1000",): 120,
        ("/990",): 120,
        ("/400",): 13,
    }


def test_static_asset_filter_requires_exact_suffix_match(spark):
    expected_urls = ["/a.css?v=1", "/a.CSS", "/a.jpg", "/a.json", "/a.js\n", ""]
    urls_df = make_df(
        spark,
        "url string",
        [(url,) for url in [*expected_urls, "/a.css", "/a.js", ".png", "/a.ico", None]],
    )
    assert collect_rows(pages.exclude_static_assets(urls_df)) == Counter(
        (url,) for url in expected_urls
    )


def test_session_splits_only_when_gap_exceeds_thirty_minutes(spark):
    rows = numbered(
        (1, 1, 1, "pv", second) for second in (0.5, 1.25, 1801.25, 3601.250001)
    )
    partial_visits = traffic.build_partial_visits(
        make_df(spark, SHOP_EVENTS.schema, rows)
    )
    sessions = merge_sessions(partial_visits, "user_id", traffic.SESSION_GAP)
    assert collect_rows(sessions, "first_ts", "n_events") == Counter(
        [(0.5, 3), (3601.250001, 1)]
    )
