"""Late events are counted, and a micro-batch's cost scales with its own input. All log lines are synthetic."""

import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from storepulse.operators.windows import Windows
from storepulse.sources.storage import MarkerStore
from storepulse.sources.topics import Subscription
from storepulse.streaming import (
    ads,
    items,
    logins,
    orders,
    pages,
    payments,
    results,
    topics,
    traffic,
)
from storepulse.streaming.job import RunOptions, StreamJob
from tests.support import collect_rows

LIVE_OPTIONS = RunOptions(live=True, finish=False)
SINGLE_FILE_OPTIONS = RunOptions(files_per_batch=1)
TEN_SECOND_WINDOWS = Windows(timedelta(seconds=10), timedelta(seconds=10))
DAY_S = 86_400


def make_failing_wrapper(func, calls: int):
    """Return a wrapper that calls ``func`` and raises after completing call number ``calls``."""
    remaining_calls = iter(range(calls - 1, -1, -1))

    def wrapper(*args):
        func(*args)
        if next(remaining_calls) == 0:
            raise RuntimeError("made-up crash")

    return wrapper


def test_text_files_are_processed_in_name_order_regardless_of_mtime(spark, folders):
    for index, status in enumerate(["fail", "success", "fail", "fail"]):
        folders.add((f"1,a,{status}", index // 2))
    for mtime, name in enumerate(["001", "003", "004", "002"], 1):
        os.utime(f"{folders.source}/{name}.log", (mtime, mtime))
    warnings_df = folders.run(logins.login_failure_pairs, options=SINGLE_FILE_OPTIONS)
    assert collect_rows(warnings_df, "seq", "first_fail_ts") == Counter([(3, 1)])
    assert collect_rows(warnings_df) == collect_rows(
        logins.login_failure_pairs(spark, folders.source, f"{folders.root}/at-once")
    )


def test_late_payment_marks_order_paid_and_later_duplicates_are_ignored(folders):
    folders.add(("1,create,", 0), ("2,create,", 20))
    folders.add(("1,pay,t", 10))
    folders.add(("3,modify,", 5000))
    folders.add(("1,pay,t", 5001), ("1,pay,t", 3 * DAY_S))
    outcomes_df = folders.run(
        orders.order_timeouts, options=RunOptions(live=True, files_per_batch=1)
    )
    assert collect_rows(outcomes_df, "order_id", "status") == Counter(
        [(1, "paid"), (2, "timeout")]
    )


@pytest.mark.parametrize(
    ("job", "line", "rows_per_day"),
    [
        (items.hot_items, "1,7,1,pv", 12),
        (logins.login_failure_runs, "1,a,fail", 1),
        (orders.order_patterns, "1,create,", 3),
    ],
)
def test_rerun_does_not_read_or_rewrite_unaffected_partitions(
    folders, job, line, rows_per_day
):
    folders.add(*[(line, 5000)] * 3, *[(line, 4 * DAY_S + 5000)] * 3)
    folders.run(job)
    original_contents = {
        path: path.read_bytes()
        for path in Path(folders.output).rglob("event_date=*/**/part-*")
    }
    for path in original_contents:
        # Deliberately corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"unreadable")

    folders.add(*[(line, 2 * DAY_S + 5000)] * 3)
    folders.run(job)
    assert original_contents and all(
        path.read_bytes() == b"unreadable" for path in original_contents
    )
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert folders.run(job).count() == 3 * rows_per_day


def test_joined_pair_is_appended_in_the_batch_that_completes_it(spark, folders):
    def run_join() -> Counter:
        joined_df = payments.join_payments(
            spark,
            folders.source,
            f"{folders.root}/receipts",
            folders.output,
            options=LIVE_OPTIONS,
        )
        return collect_rows(joined_df, "tx_id")

    folders.add(("1,pay,a", 10), ("2,pay,b", 10), ("3,pay,c", 9000))
    folders.add(("a,card", 11), ("stray,card", 9000), to="receipts")
    assert run_join() == Counter([("a",)])
    original_files = set(Path(folders.output, "pairs").rglob("part-*"))

    folders.add(("b,card", 12), to="receipts")
    assert run_join() == Counter([("a",), ("b",)])
    assert original_files < set(Path(folders.output, "pairs").rglob("part-*"))


def test_long_running_job_publishes_closed_windows(spark, folders):
    folders.add(("1,7,1,pv", 0), ("1,8,1,pv", 15))
    options = RunOptions(every=timedelta(milliseconds=200))
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            folders.run, items.hot_items, windows=TEN_SECOND_WINDOWS, options=options
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        assert collect_rows(future.result()) == Counter([(10, 1, 7, 1)])


def test_interrupted_correction_completes_on_restart(folders):
    folders.add(("1,create,", 0), ("2,create,", 0))
    folders.run(orders.order_timeouts)
    folders.add(("1,pay,t", 10))
    crash_patch = mock.patch.object(
        results,
        "replace_partitions",
        make_failing_wrapper(results.replace_partitions, calls=1),
    )
    with crash_patch, pytest.raises(StreamingQueryException, match="made-up crash"):
        folders.run(orders.order_timeouts)
    assert collect_rows(
        folders.run(orders.order_timeouts), "order_id", "status"
    ) == Counter([(1, "paid"), (2, "timeout")])


@pytest.mark.parametrize(
    ("job", "state", "line"),
    [
        (traffic.bitmap_visitors, "visitors", "{},7,1,pv"),
        (logins.login_failure_pairs, "last-attempts", "{},a,fail"),
        (ads.clicks_by_province, "clicks", "{},1,north,alder"),
    ],
)
def test_state_does_not_grow_across_batches_with_same_keys(folders, job, state, line):
    def run_and_count_state_rows(num_batches: int) -> int:
        for _ in range(num_batches):
            folders.add(*((line.format(1000 * user), 0) for user in range(5)))
        folders.run(job, options=SINGLE_FILE_OPTIONS)
        return sum(
            pq.read_metadata(path).num_rows
            for path in Path(folders.output, "state", state).glob("*=*/part-*")
        )

    assert 0 < run_and_count_state_rows(1) == run_and_count_state_rows(3)


def test_publishing_resumes_after_crash_without_loss_or_duplicates(folders):
    for file_index in range(3):
        folders.add_text([f"line {2 * file_index}", f"line {2 * file_index + 1}"])
    crash_patch = mock.patch.object(
        StreamJob, "append", make_failing_wrapper(StreamJob.append, calls=2)
    )
    with crash_patch, pytest.raises(StreamingQueryException, match="made-up crash"):
        folders.run(topics.publish_behavior, options=SINGLE_FILE_OPTIONS)
    published = collect_rows(
        folders.run(topics.publish_behavior), "msg_offset", "msg_value"
    )
    assert published == Counter(
        (offset, f"line {offset}".encode()) for offset in range(6)
    )


@pytest.mark.parametrize(
    ("job", "changed"),
    [
        (logins.login_failure_pairs, {"gap": timedelta(seconds=9)}),
        (logins.login_failure_runs, {"length": 4}),
        (ads.clicks_by_province, {"warn_once": True}),
        (pages.hot_pages, {"delay": timedelta(seconds=9)}),
    ],
)
def test_resume_with_changed_parameter_raises(folders, job, changed):
    Path(folders.source).mkdir()
    folders.run(job)
    with pytest.raises(ValueError, match="use a new location"):
        folders.run(job, **changed)


def test_marker_store_recovers_from_torn_write(spark, tmp_path):
    store = MarkerStore(spark, str(tmp_path))
    for step in range(3):
        store.write({"step": step})
    assert MarkerStore(spark, str(tmp_path)).read() == {"step": 2}
    # Deliberately truncate the latest marker to simulate a torn write.
    (tmp_path / ".1.json.crc").unlink()
    (tmp_path / "1.json").write_text('[3, {"st')
    assert MarkerStore(spark, str(tmp_path)).read() == {"step": 1}


def test_client_options_are_passed_to_topic_reader_unchanged():
    # These are dummy credentials.
    client_options = {
        "kafka.sasl.jaas.config": 'Login required password="a=b c";',
        "failOnDataLoss": "false",
    }
    subscription = Subscription(
        "views",
        from_latest=True,
        client_options=client_options,
        group="audit",
        messages_per_batch=9,
    )
    assert subscription.reader_options("kafka://a:1") == client_options | {
        "kafka.bootstrap.servers": "a:1",
        "kafka.group.id": "audit",
        "maxOffsetsPerTrigger": "9",
        "startingOffsets": "latest",
        "subscribe": "views",
    }
