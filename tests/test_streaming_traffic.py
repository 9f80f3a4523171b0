"""Tests for state storage and edge-case handling in the traffic jobs. All log lines and events are synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.streaming import DataStreamWriter

from storepulse.sources.tables import SHOP_EVENTS
from storepulse.streaming import traffic
from tests.support import numbered, collect_rows, write_parquet


@pytest.fixture
def started_queries(monkeypatch):
    queries = []
    original_start = DataStreamWriter.start

    def start_and_record(writer):
        queries.append(original_start(writer))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_record)
    return queries


def run_dashboard_with_views(folders, views: list[tuple]) -> Counter:
    """Write ``(user_id, item_id, second)`` views to a new input file, run the dashboard job and return its rows."""
    folders.files += 1
    events = numbered(
        ((user, item, 1, "pv", second) for user, item, second in views),
        1000 * folders.files,
    )
    write_parquet(
        Path(folders.source, f"{folders.files}.parquet"), SHOP_EVENTS.schema, events
    )
    return collect_rows(folders.run(traffic.traffic_dashboard))


def count_files_per_partition(folders, table: str) -> list[int]:
    return list(
        Counter(
            path.parent for path in Path(folders.output, table).glob("*=*/part-*")
        ).values()
    )


def test_small_bitmaps_are_stored_once_in_one_file_per_window(folders):
    folders.add(
        *(
            (f"{1000 * user},7,1,pv", 3600 * hour)
            for user in range(100)
            for hour in range(3)
        )
    )
    assert collect_rows(folders.run(traffic.bitmap_visitors), "cnt") == Counter(
        [(100,)] * 3
    )
    assert count_files_per_partition(folders, "state/visitors") == [1, 1, 1]
    assert not Path(folders.output, "checkpoints/visitors/state").exists()


def test_bitmaps_handle_duplicate_late_and_malformed_lines_across_runs(folders):
    # Users 1 and 2 map to the same bitmap word, and users 1386072 and 3000800 collide on the same bit.
    folders.add(
        *((f"{user},7,1,pv", 0) for user in (1, 1, 1386072, -(2**63))),
        ("1,7,1,pv", 3600),
    )
    assert collect_rows(folders.run(traffic.bitmap_visitors)) == Counter(
        [("uv", 3600, 3), ("uv", 7200, 1)]
    )

    folders.add(
        *((f"{user},7,1,pv", 5) for user in (2, "+02", 3000800, "")),
        ("3,7,1,PV", 5),
        ("4,7,1,", 5),
    )
    expected = Counter([("uv", 3600, 4), ("uv", 7200, 1)])
    assert collect_rows(folders.run(traffic.bitmap_visitors)) == expected

    folders.add_text(["", "5,7,1,pv,"])
    assert collect_rows(folders.run(traffic.bitmap_visitors)) == expected
    assert folders.written("quarantine/behavior", "reason") == Counter(
        [("bad_id",), ("empty",), ("bad_time",)]
    )


def test_dashboard_updates_each_state_row_once_per_batch(folders, started_queries):
    for _ in range(2):
        run_dashboard_with_views(folders, [(1, 7, 0), (2, 7, 5)])
        (progress,) = started_queries[-1].recentProgress
        assert progress.stateOperators[0].numRowsUpdated == 4


def test_dashboard_merges_null_duplicate_and_late_views_across_runs(folders):
    assert run_dashboard_with_views(folders, [(1, 7, None)]) == Counter()

    views = [
        (0, 9, 0),
        (0, 9, 0),
        (-1, 0, 1),
        (None, None, 2),
        (None, None, 3),
        (9, None, 4),
        (None, None, 3600),
    ]
    assert run_dashboard_with_views(folders, views) == Counter(
        [(3600, 6, 3, 9, 2), (7200, 1, 0, None, None)]
    )

    late_views = [(0, 0, 3599), (5, None, 10)]
    assert run_dashboard_with_views(folders, late_views) == Counter(
        [(3600, 8, 4, 0, 2), (7200, 1, 0, None, None)]
    )
