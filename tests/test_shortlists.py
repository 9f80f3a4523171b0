"""Top-N candidate pruning filters out most events without changing the rankings."""

import random
from collections import Counter
from datetime import timedelta
from unittest import mock

import pytest

from storepulse.operators.ranking import leaderboards
from storepulse.operators.shortlists import prune_top_n_candidates
from storepulse.operators.windows import Windows, count_by_pane
from storepulse.plans import items
from storepulse.plans.traffic import TRAILING_HOUR_WINDOWS
from storepulse.queries import items_sql
from storepulse.queries.items import hot_items_without_fraud
from storepulse.sources.tables import AD_CLICK_EVENTS, SHOP_EVENTS
from tests.support import (
    START_S,
    assert_matches_sql,
    make_df,
    numbered,
    get_physical_plan,
    collect_rows,
    write_parquet,
)

SCHEMA = "key bigint, ts timestamp"


def places(events_df, windows: Windows, n: int) -> Counter:
    return collect_rows(
        leaderboards(count_by_pane(events_df, windows, ["key"]), windows, "key", n)
    )


@pytest.mark.parametrize(
    ("size", "slide", "n"), [(60, 5, 3), (60, 60, 1), (50, 20, 2), (7, 3, 1)]
)
def test_pruning_preserves_rankings_with_bursts_ties_gaps_and_nulls(
    spark, size, slide, n
):
    rng = random.Random(size)
    windows = Windows(timedelta(seconds=size), timedelta(seconds=slide))
    rows = [
        (int(rng.paretovariate(0.5)), rng.randrange(-300, 300)) for _ in range(4000)
    ]
    for key in (None, *range(-20, 0)):
        start = rng.randrange(-400, 400)
        rows += [
            (key, start + rng.randrange(size)) for _ in range(rng.randrange(2 * size))
        ]
    rows_near_epoch = [(key, second - START_S) for key, second in rows]
    events_df = make_df(spark, SCHEMA, [*rows_near_epoch, (1, None), (999, 0)])
    pruned_df = prune_top_n_candidates(events_df, windows, "key", n)
    assert pruned_df.count() < 0.9 * len(rows)
    assert places(pruned_df, windows, n) == places(events_df, windows, n)


@pytest.mark.parametrize("spread", [(3, 3, 3), (7, 1, 1), (1, 1, 7)])
def test_pruning_keeps_key_tied_across_three_half_windows(spark, spread):
    top_key_rows = [
        (2, second) for second in (9000, 10800, 12600, 14400, 17999, 19799, 21599)
    ] * 9
    tied_key_rows = [
        (1, second)
        for second, cnt in zip((14399, 15000, 16200), spread)
        for _ in range(cnt)
    ]
    pruned_df = prune_top_n_candidates(
        make_df(spark, SCHEMA, [*top_key_rows, *tied_key_rows, (3, 15000)]),
        TRAILING_HOUR_WINDOWS,
        "key",
        1,
    )
    assert collect_rows(pruned_df) == Counter(top_key_rows + tied_key_rows)


def test_pruning_handles_empty_input(spark):
    assert (
        collect_rows(
            prune_top_n_candidates(
                make_df(spark, SCHEMA, []), TRAILING_HOUR_WINDOWS, "key", 5
            )
        )
        == Counter()
    )


def test_pruning_skips_join_when_candidates_exceed_broadcast_limit(
    spark, large_input_plans
):
    rows = [(1, second) for second in range(0, 7200, 100)] + [(2, 3600)]
    pruned_df = prune_top_n_candidates(
        make_df(spark, SCHEMA, rows), TRAILING_HOUR_WINDOWS, "key", 1
    )
    assert "Join" not in get_physical_plan(pruned_df)
    assert collect_rows(pruned_df) == Counter(rows)


def test_hot_items_without_fraud_ranks_only_candidates(spark, tmp_path):
    # Synthetic traffic: user 9 exceeds the click cap. Neither that user's views nor null item IDs may affect the pruning threshold.
    seconds = range(0, 5400, 200)
    views = [(None, item, second) for item in range(5) for second in seconds]
    views += [(9, item, second) for item in range(10, 15) for second in seconds] * 4
    views += [(1, None, second) for second in seconds] * 4 + [(1, 1, None)]
    views += [(1, item, 2000) for item in range(100, 600)]
    events = numbered((user, item, 1, "pv", second) for user, item, second in views)
    clicks = numbered([(9, 1, "north", "alder", 0)] * 101)
    write_parquet(tmp_path / "shop_events.parquet", SHOP_EVENTS.schema, events)
    write_parquet(tmp_path / "ad_click_events.parquet", AD_CLICK_EVENTS.schema, clicks)

    with mock.patch.object(
        items, "leaderboards", wraps=leaderboards
    ) as leaderboards_spy:
        rankings_df = hot_items_without_fraud(spark, str(tmp_path))
    assert set(collect_rows(leaderboards_spy.call_args.args[0], "item_id")) == {
        (item,) for item in range(5)
    }
    assert (
        assert_matches_sql(
            rankings_df, items_sql.HOT_ITEMS_WITHOUT_FRAUD, str(tmp_path)
        )
        > 0
    )
