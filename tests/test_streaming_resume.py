"""Every streaming job matches a single batch pass over its input, regardless of micro-batch boundaries and restarts."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from storepulse.queries import (
    ads_sql,
    items_sql,
    loading_sql,
    logins_sql,
    marketing_sql,
    orders_sql,
    pages_sql,
    payments_sql,
    traffic_sql,
)
from storepulse.sources.tables import (
    AD_CLICK_EVENTS,
    BEHAVIOR_TOPIC,
    LOG_LINES,
    ORDER_EVENTS,
    PROMO_EVENTS,
    SHOP_EVENTS,
    Table,
)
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
from storepulse.streaming.job import RunOptions, StreamJob
from storepulse.streaming.results import Results
from tests.hostile_tables import MAX_DISORDER_S, generate_edge_case_tables
from tests.support import assert_matches_sql, side_by_side, write_parquet


@dataclass(frozen=True, eq=False)
class Case:
    job: Callable[..., DataFrame]
    table: Table
    sql: str
    inputs: int = 1


CASES = [
    Case(items.hot_items, LOG_LINES, items_sql.DELIVERED_HOT_ITEMS),
    Case(items.hot_items_changelog, LOG_LINES, items_sql.DELIVERED_HOT_ITEMS),
    Case(items.hot_items_from_topic, BEHAVIOR_TOPIC, items_sql.TOPIC_HOT_ITEMS),
    Case(topics.ingest_topic, BEHAVIOR_TOPIC, loading_sql.TOPIC_EVENTS),
    Case(pages.hot_pages, LOG_LINES, pages_sql.DELIVERED_HOT_PAGES),
    Case(traffic.page_views, LOG_LINES, traffic_sql.LOG_HOURLY_VIEWS),
    Case(traffic.unique_visitors, LOG_LINES, traffic_sql.LOG_HOURLY_VISITORS),
    Case(traffic.bitmap_visitors, LOG_LINES, traffic_sql.LOG_HOURLY_SET_BITS),
    Case(traffic.traffic_dashboard, SHOP_EVENTS, traffic_sql.DASHBOARD),
    # User cardinality is low enough for the sketch estimates to be exact.
    Case(traffic.category_visitors, SHOP_EVENTS, traffic_sql.EXACT_CATEGORY_VISITORS),
    Case(traffic.user_sessions, SHOP_EVENTS, traffic_sql.SESSIONS),
    Case(traffic.deduplicate_behavior, SHOP_EVENTS, traffic_sql.DEDUPLICATED_EVENTS),
    Case(
        marketing.promotions_by_channel, PROMO_EVENTS, marketing_sql.COUNTS_BY_CHANNEL
    ),
    Case(marketing.promotion_totals, PROMO_EVENTS, marketing_sql.TOTALS),
    Case(ads.clicks_by_province, LOG_LINES, ads_sql.DELIVERED_PROVINCE_COUNTS),
    Case(ads.click_blacklist, AD_CLICK_EVENTS, ads_sql.BLACKLIST),
    Case(logins.login_failure_pairs, LOG_LINES, logins_sql.DELIVERED_FAILURE_PAIRS),
    Case(logins.login_failure_runs, LOG_LINES, logins_sql.DELIVERED_FAILURE_RUNS),
    Case(orders.order_timeouts, LOG_LINES, orders_sql.DELIVERED_OUTCOMES_WITH_GRACE),
    Case(orders.order_patterns, LOG_LINES, orders_sql.DELIVERED_CREATE_OUTCOMES),
    Case(
        payments.reconcile_payments,
        LOG_LINES,
        payments_sql.DELIVERED_OUTCOMES,
        inputs=2,
    ),
    Case(
        payments.join_payments,
        LOG_LINES,
        payments_sql.DELIVERED_INTERVAL_JOINED_RECEIPTS,
        inputs=2,
    ),
    Case(payments.match_arrivals, LOG_LINES, payments_sql.OUTCOMES_BY_ARRIVAL),
    Case(orders.order_alerts, ORDER_EVENTS, orders_sql.ORDER_ALERTS),
    Case(topics.audit_topic, BEHAVIOR_TOPIC, loading_sql.OFFSET_RANGES),
]

DETECTOR_JOBS = (
    logins.login_failure_runs,
    orders.order_timeouts,
    orders.order_patterns,
    payments.reconcile_payments,
)
EAGER_OUTPUT_JOBS = (
    traffic.page_views,
    traffic.unique_visitors,
    traffic.bitmap_visitors,
    traffic.traffic_dashboard,
    items.hot_items_changelog,
    logins.login_failure_pairs,
    payments.join_payments,
)


def parametrize_cases(cases: list[Case]):
    return pytest.mark.parametrize("case", cases, ids=lambda case: case.job.__name__)


@pytest.fixture(scope="module", autouse=True)
def crashable_jobs():
    """Make a job fail after a micro-batch finishes writing if its output directory contains a ``crash`` file."""
    original_register = StreamJob.for_each_batch

    def register_crashable(job, name, stream, handler):
        def handle_and_crash(batch_df, batch_id):
            handler(batch_df, batch_id)
            has_crash_marker = any(
                (folder / "crash").exists()
                for folder in Path(job.path("crash")).parents[:2]
            )
            if name not in ("quarantine", "set-aside") and has_crash_marker:
                raise RuntimeError("made-up crash")

        original_register(job, name, stream, handle_and_crash)

    with mock.patch.object(StreamJob, "for_each_batch", register_crashable):
        yield


@pytest.fixture(scope="module", autouse=True)
def noted_corrections():
    """Create a ``corrected-...`` marker file in a job's output for every published directory that it rewrites."""
    original_stage = Results._stage_survivors

    def record_and_stage(sink, moves, outdated):
        for folder in outdated:
            Path(sink._job.path(f"corrected-{folder.replace('/', '-')}")).touch()
        return original_stage(sink, moves, outdated)

    with mock.patch.object(Results, "_stage_survivors", record_and_stage):
        yield


def rows_after_interruptions(spark, folder: Path, case: Case, live: bool) -> int:
    """Run the job over three input files, check the result against the reference SQL and return its row count.

    The job stops after the first file and crashes on the second.
    """
    rows = generate_edge_case_tables(stragglers=True)[case.table]
    source = case.table.path(folder)
    output = folder / "output"

    def write_file_and_run(file_index: int, finish: bool = True) -> DataFrame:
        file_rows = rows[
            len(rows) * file_index // 3 : len(rows) * (file_index + 1) // 3
        ]
        write_parquet(
            Path(source, f"{file_index}.parquet"), case.table.schema, file_rows
        )
        options = RunOptions(live=live, finish=finish)
        return case.job(spark, *[source] * case.inputs, str(output), options=options)

    if live:
        assert_matches_sql(write_file_and_run(0), case.sql, str(folder))
    else:
        write_file_and_run(0, finish=False)

    (output / "crash").touch()
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        write_file_and_run(1)
    (output / "crash").unlink()

    return assert_matches_sql(write_file_and_run(2), case.sql, str(folder))


def rows_after_many_batches(
    spark, folder: Path, case: Case, stragglers=True, files=8, **arguments
) -> int:
    rows = generate_edge_case_tables(stragglers, seed=21)[case.table]
    source = case.table.path(folder)
    for file_index in range(files):
        path = Path(source, f"{file_index}.parquet")
        write_parquet(
            path,
            case.table.schema,
            rows[
                len(rows) * file_index // files : len(rows) * (file_index + 1) // files
            ],
        )
        os.utime(path, (file_index + 1, file_index + 1))
    options = RunOptions(live=True, files_per_batch=1)
    result_df = case.job(
        spark, *[source] * case.inputs, f"{folder}/output", options=options, **arguments
    )
    return assert_matches_sql(result_df, case.sql, str(folder))


def corrections_within_the_delay(spark, folder: Path, case: Case) -> list[str]:
    """Return markers for published directories rewritten even though all events arrived within the watermark delay."""
    assert (
        rows_after_many_batches(
            spark,
            folder,
            case,
            stragglers=False,
            delay=timedelta(seconds=MAX_DISORDER_S),
        )
        > 0
    )
    return [path.name for path in folder.glob("output/corrected-*")]


@pytest.fixture(scope="class")
def runs(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("jobs")
    with side_by_side(
        request,
        lambda case: request.cls.scenario(spark, folder / case.job.__name__, case),
    ) as futures:
        yield futures


class TestOnABacklog:
    scenario = staticmethod(partial(rows_after_interruptions, live=False))

    @parametrize_cases(CASES)
    def test_job_resumes_after_pause_and_crash(self, runs, case):
        assert runs[case].result() > 0


class TestOnLiveInput:
    scenario = staticmethod(partial(rows_after_interruptions, live=True))

    @parametrize_cases(CASES)
    def test_job_resumes_after_early_finish_and_crash(self, runs, case):
        assert runs[case].result() > 0


class TestInManyBatches:
    scenario = staticmethod(rows_after_many_batches)

    @parametrize_cases(
        [case for case in CASES if case.job in (*DETECTOR_JOBS, *EAGER_OUTPUT_JOBS)]
    )
    def test_late_events_are_not_dropped(self, runs, case):
        assert runs[case].result() > 0


class TestWithinTheDelay:
    scenario = staticmethod(corrections_within_the_delay)

    @parametrize_cases([case for case in CASES if case.job in DETECTOR_JOBS])
    def test_detector_does_not_emit_premature_results(self, runs, case):
        assert runs[case].result() == []
