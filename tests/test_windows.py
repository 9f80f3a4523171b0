"""Tests that compare sliding windows and leaderboards with a brute-force count of every event in every window."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from storepulse.operators.ranking import (
    apply_changelog,
    leaderboards,
    build_window_changelog,
)
from storepulse.operators.windows import (
    Windows,
    count_by_pane,
    count_by_sliding_window,
    count_distinct_by_sliding_window,
)
from storepulse.plans import items
from storepulse.plans.traffic import TRAILING_HOUR_WINDOWS
from storepulse.sources.tables import SHOP_EVENTS
from tests.support import START_S, timestamp_at, make_df, numbered, collect_rows

SCHEMA = "key bigint, ts timestamp"

parametrize_window_shapes = pytest.mark.parametrize(
    ("size", "slide"), [(60, 5), (60, 60), (50, 20), (7, 3)]
)


def make_random_events() -> list[tuple[int, int]]:
    """Generate events around the start of 2024 and on both sides of the Unix epoch."""
    rng = random.Random(1)
    return [
        (
            int(rng.paretovariate(1)),
            rng.choice([0, -START_S]) + rng.randrange(-600, 600),
        )
        for _ in range(500)
    ]


def compute_reference_counts(events, size: int, slide: int) -> Counter:
    return Counter(
        (key, end)
        for key, second in events
        for end in range(second + 1, second + size + 1)
        if (START_S + end) % slide == 0
    )


def make_windows(size: int, slide: int) -> Windows:
    return Windows(timedelta(seconds=size), timedelta(seconds=slide))


def make_item_views(spark, views):
    return make_df(
        spark,
        SHOP_EVENTS.schema,
        numbered((1, item, 1, "pv", second) for item, second in views),
    )


@parametrize_window_shapes
def test_sliding_counts(spark, size, slide):
    events = [*make_random_events(), (None, 3)]
    counts_df = count_by_sliding_window(
        make_df(spark, SCHEMA, [*events, (1, None)]), make_windows(size, slide), ["key"]
    )
    assert collect_rows(counts_df) == Counter(
        (*group, cnt)
        for group, cnt in compute_reference_counts(events, size, slide).items()
    )


@parametrize_window_shapes
def test_sliding_distinct_counts(spark, size, slide):
    events = make_random_events()
    distinct_counts_df = count_distinct_by_sliding_window(
        make_df(spark, SCHEMA, [*events, (None, 3)]), make_windows(size, slide), "key"
    )
    assert collect_rows(distinct_counts_df) == Counter(
        Counter(end for _, end in compute_reference_counts(events, size, slide)).items()
    )


@parametrize_window_shapes
def test_leaderboards(spark, size, slide):
    events = make_random_events()
    windows = make_windows(size, slide)
    entries_by_window = defaultdict(list)
    for (key, end), cnt in compute_reference_counts(events, size, slide).items():
        entries_by_window[end].append((-cnt, key))
    expected = Counter(
        (end, rank, key, -negated_cnt)
        for end, entries in entries_by_window.items()
        for rank, (negated_cnt, key) in enumerate(sorted(entries)[:3], 1)
    )
    pane_counts_df = count_by_pane(make_df(spark, SCHEMA, events), windows, ["key"])
    assert collect_rows(leaderboards(pane_counts_df, windows, "key", 3)) == expected


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    counts_df = items.count_item_views(
        make_item_views(spark, [(7, 0), (7, 299), (7, 300)])
    )
    expected = [(300, 2), *((end, 3) for end in range(600, 3601, 300)), (3900, 1)]
    assert collect_rows(counts_df, "window_end", "cnt") == Counter(expected)


def test_report_text(spark):
    rankings_df = items.hot_items(
        make_item_views(spark, [(9, 0), (501, 1), (501, 2), (-3, 3)])
    )
    (report,) = collect_rows(
        items.item_reports(
            rankings_df.where(rankings_df.window_end == timestamp_at(300))
        ),
        "report",
    )
    assert report[0].split("\n") == [
        "window end: 2024-01-01 00:05:00.0",
        "No.1: item = 501 views = 2",
        "No.2: item = -3 views = 1",
        "No.3: item = 9 views = 1",
    ]


def test_changelog_replay_rebuilds_each_leaderboard_and_ends_empty(spark):
    rankings_df = items.hot_items(
        make_item_views(
            spark,
            [(key, second * 10) for key, second in make_random_events() if second > 0],
        )
    )
    changelog_df = build_window_changelog(rankings_df, TRAILING_HOUR_WINDOWS)
    for end in (300, 3600, 7200, 100_000):
        snapshot_df = apply_changelog(
            changelog_df.where(changelog_df.window_end <= timestamp_at(end)).drop(
                "window_end"
            )
        )
        assert collect_rows(snapshot_df) == collect_rows(
            rankings_df.where(rankings_df.window_end == timestamp_at(end)).drop(
                "window_end"
            )
        )


@pytest.mark.parametrize(("size", "slide"), [(5, 0), (5, 6), (-5, -5)])
def test_invalid_window_size_or_slide_raises(size, slide):
    with pytest.raises(ValueError, match="slide"):
        make_windows(size, slide)
