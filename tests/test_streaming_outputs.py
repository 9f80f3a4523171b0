"""Tests for the content and timing of streaming output as new log files arrive. All log lines are synthetic."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from storepulse.operators.windows import Windows
from storepulse.sources import topics as topic_io
from storepulse.sources.tables import AD_CLICK_EVENTS, BEHAVIOR_TOPIC, PROMO_EVENTS
from storepulse.streaming import (
    ads,
    items,
    logins,
    marketing,
    orders,
    pages,
    payments,
    topics,
    traffic,
)
from storepulse.streaming.job import RunOptions
from storepulse.streaming.results import Results
from tests.support import (
    START_S,
    timestamp_at,
    make_df,
    numbered,
    collect_rows,
    write_parquet,
)

LIVE_OPTIONS = RunOptions(live=True, finish=False)
TEN_SECOND_WINDOWS = Windows(timedelta(seconds=10), timedelta(seconds=10))


def test_window_is_published_on_close_and_corrected_by_late_event(folders):
    folders.add(("1,7,1,pv", 0), ("2,7,1,pv", 9), ("oops", 9), ("1,8,1,pv", 11))
    assert collect_rows(
        folders.run(items.hot_items, windows=TEN_SECOND_WINDOWS, options=LIVE_OPTIONS)
    ) == Counter([(10, 1, 7, 2)])

    folders.add(("3,7,1,pv", 5), ("3,8,1,pv", 10))
    result_df = folders.run(
        items.hot_items, windows=TEN_SECOND_WINDOWS, options=RunOptions(live=True)
    )
    assert collect_rows(result_df) == Counter([(10, 1, 7, 3), (20, 1, 8, 2)])
    assert folders.written("quarantine/behavior", "file_name", "reason") == Counter(
        [("001.log", "too_few_fields")]
    )
    assert folders.reports() == [
        "window end: 2024-01-01 00:00:10.0\nNo.1: item = 7 views = 3",
        "window end: 2024-01-01 00:00:20.0\nNo.1: item = 8 views = 2",
    ]


def test_job_can_switch_to_live_mode_after_backlog(folders):
    folders.add(("1,7,1,pv", 15))
    folders.add(("1,7,1,pv", 0))
    assert (
        folders.run(
            items.hot_items,
            windows=TEN_SECOND_WINDOWS,
            options=RunOptions(files_per_batch=1),
        ).count()
        == 2
    )

    folders.add(("1,7,1,pv", 16), ("1,7,1,pv", 25))
    result_df = folders.run(
        items.hot_items, windows=TEN_SECOND_WINDOWS, options=LIVE_OPTIONS
    )
    assert collect_rows(result_df, "window_end", "cnt") == Counter([(10, 1), (20, 2)])


@pytest.mark.parametrize("live_at_first", [False, True])
def test_failed_batch_can_be_replayed_after_switching_mode(folders, live_at_first):
    sink_class = Results
    method_name = "_write_reports"
    original_write = getattr(sink_class, method_name)

    def write_and_crash(*args):
        original_write(*args)
        raise RuntimeError("made-up crash")

    folders.add(("1,7,1,pv", 0), ("1,7,1,pv", 15))
    with mock.patch.object(sink_class, method_name, write_and_crash), pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        folders.run(
            items.hot_items,
            windows=TEN_SECOND_WINDOWS,
            options=RunOptions(live=live_at_first),
        )
    result_df = folders.run(
        items.hot_items,
        windows=TEN_SECOND_WINDOWS,
        options=RunOptions(live=not live_at_first),
    )
    assert collect_rows(result_df, "window_end", "cnt") == Counter([(10, 1), (20, 1)])


def test_resume_with_different_windows_or_job_raises(folders):
    folders.add(("1,7,1,pv", 0))
    folders.run(items.hot_items)
    with pytest.raises(ValueError, match="use a new location"):
        folders.run(items.hot_items, windows=TEN_SECOND_WINDOWS)
    with pytest.raises(ValueError, match="use a new location"):
        folders.run(orders.order_patterns)


@pytest.mark.parametrize("job", [items.hot_items, traffic.page_views])
def test_strict_mode_stops_job_on_malformed_line(spark, folders, job):
    folders.add(("1,7,1,pv", 0), ("x,7,1,pv", 1))
    with pytest.raises(StreamingQueryException, match="bad_id"):
        folders.run(job, options=RunOptions(strict=True))
    assert not spark.streams.active


def test_every_changelog_retraction_matches_an_active_insert(spark, folders):
    for batch in ([7, 8], [8, 9], [9, 9]):
        folders.add(*((f"1,{item},1,pv", 0) for item in batch))
        folders.run(items.hot_items_changelog, windows=TEN_SECOND_WINDOWS, top=2)

    leaderboard = {}
    for change in (
        spark.read.parquet(f"{folders.output}/changelog").orderBy("change_no").collect()
    ):
        entry = change.item_id, change.cnt
        if change.is_add:
            assert leaderboard.setdefault(change.row_num, entry) is entry
        else:
            assert leaderboard.pop(change.row_num) == entry
    assert leaderboard == {1: (9, 3), 2: (8, 2)}


def test_late_request_updates_published_ranking_until_finalized(folders):
    def add_requests_and_rank(*requests: tuple[str, int]) -> Counter:
        folders.add_text(
            [
                f"192.0.2.1 - - {timestamp_at(second):%d/%m/%Y:%H:%M:%S} - GET {url}"
                for url, second in requests
            ]
        )
        return collect_rows(
            folders.run(
                pages.hot_pages, windows=TEN_SECOND_WINDOWS, top=1, options=LIVE_OPTIONS
            ),
            "url",
            "cnt",
        )

    assert add_requests_and_rank(("/a", 1), ("/x.css", 11)) == Counter([("/a", 1)])
    assert folders.reports() == []
    assert add_requests_and_rank(
        ("/b", 2), ("/b", 3), ("/x.css", 71), ("/b", 4)
    ) == Counter([("/b", 2)])
    assert folders.written("late", "ts") == Counter([(4,)])
    assert folders.reports() == [
        "window end: 2024-01-01 00:00:10.0\nNo.1: url = /b views = 2"
    ]


def test_order_times_out_when_other_orders_advance_watermark(folders):
    folders.add(("1,create,", 0), ("2,create,", 0), ("2,pay,t", 10), ("3,modify,", 906))
    folders.run(orders.order_timeouts, options=LIVE_OPTIONS)
    assert folders.written("paid", "order_id") == Counter([(2,)])
    assert not folders.written("order-timeout")

    folders.add(("2,pay,t", 905), ("3,modify,", 907))
    folders.run(orders.order_timeouts, options=LIVE_OPTIONS)
    assert folders.written(
        "order-timeout", "order_id", "status", "deadline"
    ) == Counter([(1, "timeout", 900)])


def test_echo_prefixes_rows_with_output_name(folders, capsys):
    folders.add(("1,pay,t", 0), ("2,pay,t", 0))
    folders.run(orders.order_timeouts, options=RunOptions(echo=5))
    outcome = '"status":"pay_without_create","decided_ts":"2024-01-01T00:00:03.000Z"'
    expected = [f'order-timeout> {{"order_id":{order},{outcome}}}' for order in (1, 2)]
    assert sorted(capsys.readouterr().out.splitlines()) == expected


def test_login_failure_state_persists_across_files(folders):
    folders.add(("1,a,fail", 0), ("2,a,fail", 0), ("2,a,success", 0))
    assert folders.run(logins.login_failure_pairs).isEmpty()
    folders.add(("2,a,fail", 1))
    folders.add(("1,a,fail", 1))
    warnings_df = folders.run(
        logins.login_failure_pairs, options=RunOptions(files_per_batch=1)
    )
    assert collect_rows(warnings_df, "user_id", "first_fail_ts") == Counter([(1, 0)])


def test_every_dropped_click_is_reported(folders):
    for _ in range(2):
        folders.add(
            ("1,1,north,alder", 0), ("1,1,north,alder", 1), ("1,1,north,alder", 2)
        )
        counts_df = folders.run(
            ads.clicks_by_province, cap=4, windows=TEN_SECOND_WINDOWS
        )
    assert collect_rows(counts_df) == Counter([("north", 10, 4)])
    assert folders.written("black-user", "user_id", "ad_id", "message") == {
        (1, 1, "click over 4times."): 2
    }


def test_blacklist_warns_once_while_dropped_count_increases(folders):
    for file_index in range(2):
        clicks = numbered([(1, 1, None, None, 0)] * 3, start=3 * file_index)
        write_parquet(
            Path(folders.source, f"{file_index}.parquet"),
            AD_CLICK_EVENTS.schema,
            clicks,
        )
        assert collect_rows(
            folders.run(ads.click_blacklist, cap=2), "warn_seq", "dropped"
        ) == Counter([(2, 1 + 3 * file_index)])
    assert folders.written("black-user", "warn_seq") == Counter([(2,)])


def test_files_with_interleaved_arrival_order_are_rejected_across_batches(folders):
    clicks = numbered([(1, 1, None, None, 0)] * 4)
    for file_index in range(2):
        write_parquet(
            Path(folders.source, f"{file_index}.parquet"),
            AD_CLICK_EVENTS.schema,
            clicks[file_index::2],
        )
    with pytest.raises(StreamingQueryException, match="not in arrival order"):
        folders.run(ads.click_blacklist, options=RunOptions(files_per_batch=1))


def test_payment_reconciliation_waits_for_slower_stream(spark, folders):
    def reconcile():
        payments.reconcile_payments(
            spark,
            folders.source,
            f"{folders.root}/receipts",
            folders.output,
            options=LIVE_OPTIONS,
        )

    folders.add(("1,pay,a", 10), ("2,pay,b", 10), ("3,pay,c", 500))
    folders.add(("stray,card", 0), to="receipts")
    reconcile()
    assert not folders.written("unmatched-pays")

    folders.add(("a,card", 12), ("d,card", 100), to="receipts")
    reconcile()
    assert [folders.written(name, "tx_id") for name in payments.OUTPUTS] == [
        {("a",): 1},
        {("b",): 1},
        {("stray",): 1},
    ]


def test_rows_with_null_timestamp_go_to_side_output(folders):
    rows = numbered([(1, "CLICK", "mail", 0), (2, "CLICK", "mail", None)])
    write_parquet(Path(folders.source, "0.parquet"), PROMO_EVENTS.schema, rows)
    assert collect_rows(
        folders.run(marketing.promotion_totals, windows=TEN_SECOND_WINDOWS)
    ) == {("total", "total", 10, 1): 1}
    assert folders.written("set-aside", "user_id") == Counter([(2,)])


def test_published_lines_are_ingested_only_from_their_topic(spark, folders):
    folders.add(("1,7,1,pv", 0), ("1,7,1,pv", 0), ("öops", 1))
    folders.run(topics.publish_behavior, topic="views")
    messages_path = f"{folders.output}/messages"

    events_df = topics.ingest_topic(
        spark, messages_path, f"{folders.output}/views", topic="views"
    )
    assert collect_rows(events_df, "user_id", "item_id", "ts") == {(1, 7, 0): 2}
    assert folders.written("views/quarantine", "msg_value") == Counter(
        [(f"öops,{START_S + 1}".encode(),)]
    )
    assert topics.ingest_topic(
        spark, messages_path, f"{folders.output}/other", topic="other"
    ).isEmpty()


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = topic_io.from_kafka_records(
        make_df(spark, schema, [(None, b"x", "views", 2, 40, 9)])
    )
    assert collect_rows(messages_df) == Counter([(40, 2, None, b"x", 9, "views")])
    assert messages_df.dtypes == make_df(spark, topic_io.MESSAGE_SCHEMA, []).dtypes
    assert topic_io.build_kafka_options("kafka://a:1,b:2") == {
        "kafka.bootstrap.servers": "a:1,b:2"
    }


def test_tailing_skips_old_messages_and_runs_until_stopped(spark, folders):
    def publish_views(first_offset: int, *views: tuple[int, int]) -> None:
        rows = (
            (0, None, f"1,{item},1,pv,{START_S + second}".encode(), second)
            for item, second in views
        )
        staging_path = Path(folders.source, f".{first_offset}")
        write_parquet(staging_path, BEHAVIOR_TOPIC.schema, numbered(rows, first_offset))
        staging_path.rename(staging_path.with_name(f"{first_offset}.parquet"))

    publish_views(0, (7, 0), (7, 1))
    options = RunOptions(live=True, every=timedelta(milliseconds=200))
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            folders.run,
            items.tail_hot_items,
            windows=TEN_SECOND_WINDOWS,
            options=options,
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        publish_views(2, (8, 2), (9, 30))
        for query in spark.streams.active:
            query.processAllAvailable()
            assert not future.done()
            query.stop()
        assert collect_rows(future.result()) == Counter([(10, 1, 8, 1)])
