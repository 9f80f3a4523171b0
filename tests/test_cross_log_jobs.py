"""Behavioral tests for the daily close, topic audit, basket analysis and segmentation. All log lines are synthetic."""

from collections import Counter
from datetime import date
from pathlib import Path
from unittest import mock

import numpy as np
import pytest

from storepulse.jobs import daily_close
from storepulse.models.segments import BEHAVIOR_BY_COUNT_COLUMN
from storepulse.plans.baskets import find_co_purchased_items
from storepulse.queries import items_sql, users
from storepulse.sources.log_formats import MalformedLineError
from storepulse.sources.tables import BEHAVIOR_TOPIC, SHOP_EVENTS
from storepulse.streaming.topics import audit_topic
from tests.support import START_S, assert_matches_sql, collect_rows, write_parquet


def test_failed_daily_close_preserves_published_report(spark, folders):
    folders.add(("1,7,1,pv", 0), ("1,8,1,pv", 16 * 3600), to="in/behavior")
    expected_report = Counter([(date(2024, 1, 1), 2, 2, 1, 0)])
    columns = "day", "n_lines", "views", "visitors", "payments"
    assert (
        collect_rows(folders.run(daily_close.close_days, zone="UTC"), *columns)
        == expected_report
    )

    folders.add(("oops", 0), to="in/login")
    with pytest.raises(MalformedLineError):
        folders.run(daily_close.close_days, strict=True)
    with mock.patch.object(
        daily_close.MarkerStore, "write", side_effect=OSError("made-up")
    ), pytest.raises(OSError):
        folders.run(daily_close.close_days)
    assert (
        collect_rows(daily_close.read_published_report(spark, folders.output), *columns)
        == expected_report
    )


def test_late_message_merges_offset_ranges_and_consumer_groups_are_independent(folders):
    def write_messages(file_index: int, *offsets: int) -> None:
        rows = [
            (
                offset,
                0,
                None,
                f"1,7,1,pv,{START_S}".encode() if offset else None,
                offset,
            )
            for offset in offsets
        ]
        write_parquet(
            Path(folders.source, f"{file_index}.parquet"), BEHAVIOR_TOPIC.schema, rows
        )

    write_messages(0, 0, 0, 2, 7)
    disjoint_ranges = [
        (0, 0, 0, 1, 1, None, 0),
        (0, 2, 2, 0, 0, 1, 2),
        (0, 7, 7, 0, 0, 4, 7),
    ]
    assert collect_rows(folders.run(audit_topic, messages_per_batch=2)) == Counter(
        disjoint_ranges
    )
    write_messages(1, 1, 0)
    merged_ranges = Counter([(0, 0, 2, 2, 1, None, 2), disjoint_ranges[2]])
    assert (
        collect_rows(folders.run(audit_topic))
        == merged_ranges
        == collect_rows(folders.run(audit_topic, group="another/one"))
    )


def test_heavy_buyers_are_counted_without_pair_expansion(spark, sample_dir):
    result = find_co_purchased_items(SHOP_EVENTS.read(spark, sample_dir), heavy_items=1)
    assert assert_matches_sql(result, items_sql.CO_PURCHASED_ITEMS, sample_dir) > 0


def test_segments_explain_at_least_75_percent_of_variance(spark, sample_dir, tmp_path):
    segments_pdf = users.shopper_segments(spark, sample_dir, str(tmp_path)).toPandas()
    features = np.log1p(segments_pdf[list(BEHAVIOR_BY_COUNT_COLUMN)])
    within_cluster_sse = (
        ((features - features.groupby(segments_pdf.segment).transform("mean")) ** 2)
        .sum(axis=0)
        .sum()
    )
    unexplained_share = (
        within_cluster_sse / ((features - features.mean()) ** 2).sum(axis=0).sum()
    )
    assert unexplained_share <= 0.25 and segments_pdf.segment.between(1, 8).all()
    assert (
        segments_pdf.groupby(list(BEHAVIOR_BY_COUNT_COLUMN)).segment.nunique() == 1
    ).all()
    assert spark.read.parquet(
        f"{tmp_path}/quality"
    ).first().unexplained_share == pytest.approx(unexplained_share)
