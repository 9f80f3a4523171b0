"""Compare time-bounded joins with brute-force reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from storepulse.operators.joins import (
    interval_join_first_match,
    interval_join,
    pair_one_to_one,
)
from tests.support import make_df, numbered, collect_rows

SCHEMA = "seq bigint, key string, on_right boolean, ts timestamp"
BEFORE = timedelta(seconds=3)
AFTER = timedelta(seconds=5)

pytestmark = pytest.mark.usefixtures("large_input_plans")


def make_random_rows() -> list[tuple]:
    rng = random.Random(3)
    keys = rng.choices(["hot", "a", "b", "A", None], [10, 2, 1, 1, 1], k=500)
    return numbered((key, rng.random() < 0.5, rng.randrange(-600, 600)) for key in keys)


def collect_seq_pairs(pairs_df) -> Counter:
    return collect_rows(
        pairs_df.selectExpr("left.seq AS left_seq", "right.seq AS right_seq")
    )


def compute_reference_matches(rows, tolerance: float):
    for key, group in groupby(
        sorted(rows, key=lambda r: (str(r[1]), r[3], r[2], r[0])), key=lambda r: r[1]
    ):
        pending = list(group)
        while pending:
            current = [pending.pop(0)]
            if (
                key
                and pending
                and pending[0][2] != current[0][2]
                and pending[0][3] - current[0][3] <= tolerance
            ):
                current.append(pending.pop(0))
            seq_by_side = {on_right: seq for seq, _, on_right, _ in current}
            yield seq_by_side.get(False), seq_by_side.get(True)


def compute_reference_interval_join(rows) -> dict[int, list[int]]:
    right_rows = sorted((r for r in rows if r[2]), key=lambda r: (r[3], r[0]))
    return {
        seq: [r[0] for r in right_rows if key and r[1] == key and -3 <= r[3] - ts <= 5]
        for seq, key, on_right, ts in rows
        if not on_right
    }


@pytest.mark.parametrize("tolerance", [0, 5, None])
def test_one_to_one_pairing(spark, tolerance):
    rows = make_random_rows()
    max_gap = None if tolerance is None else timedelta(seconds=tolerance)
    pairs_df = pair_one_to_one(
        make_df(spark, SCHEMA, rows), "key", F.col("on_right"), max_gap
    )
    expected = compute_reference_matches(
        rows, float("inf") if tolerance is None else tolerance
    )
    assert collect_seq_pairs(pairs_df) == Counter(expected)


def test_pairs_only_adjacent_rows(spark):
    rows = numbered([("t", False, 0), ("t", False, 1), ("t", True, 2), ("t", True, 3)])
    pairs_df = pair_one_to_one(
        make_df(spark, SCHEMA, rows), "key", F.col("on_right"), AFTER
    )
    expected = [(0, None), (1, 2), (None, 3)]
    assert collect_seq_pairs(pairs_df) == Counter(expected)


def test_interval_join(spark):
    df = make_df(spark, SCHEMA, make_random_rows())
    pairs_df = interval_join(
        df.where("NOT on_right"), df.where("on_right"), "key", BEFORE, AFTER
    )
    expected = [
        (left, right)
        for left, matches in compute_reference_interval_join(make_random_rows()).items()
        for right in matches
    ]
    assert collect_seq_pairs(pairs_df) == Counter(expected)


def test_interval_join_first_match(spark):
    df = make_df(spark, SCHEMA, make_random_rows())
    pairs_df = interval_join_first_match(
        df.where("NOT on_right"), df.where("on_right"), "key", BEFORE, AFTER
    )
    expected = [
        (left, next(iter(matches), None))
        for left, matches in compute_reference_interval_join(make_random_rows()).items()
    ]
    assert collect_seq_pairs(pairs_df) == Counter(expected)
