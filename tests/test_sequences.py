"""Test that slicing hot keys mitigates data skew without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storepulse.operators.sequences import KeyedSequences
from tests.support import make_df, numbered, collect_rows

ORDER_COLUMNS = ["ts", "seq"]


@pytest.fixture
def events(spark):
    """Return events with hot keys and many tied timestamps.

    The keys ``(None, 5)`` and ``(5, None)`` have the same hash but very different row counts.
    """
    rng = random.Random(2)
    keys = rng.choices(
        [(1, 1), (None, None), (None, 5), (5, None), (2, 2), (3, 3)],
        [40, 20, 30, 1, 1, 1],
        k=900,
    )
    rows = [
        (*key, rng.randrange(12), rng.choice([None, *range(-3, 9)])) for key in keys
    ]
    return make_df(
        spark,
        "seq bigint, a bigint, b bigint, ts timestamp, value bigint",
        numbered(rows),
    ).repartition(3)


@pytest.mark.usefixtures("large_input_plans")
@pytest.mark.parametrize("keys", [["a", "b"], []], ids=["keyed", "unkeyed"])
class TestAgainstPlainWindows:
    def test_row_numbers(self, events, keys):
        expected_df = events.withColumn(
            "n", F.row_number().over(Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS))
        )
        assert collect_rows(
            KeyedSequences.of(events, keys, ORDER_COLUMNS).numbered("n").rows()
        ) == collect_rows(expected_df)

    @pytest.mark.parametrize("aggregate", [F.sum, F.min, F.max])
    def test_running_aggregates(self, events, keys, aggregate):
        window = Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
        value = F.col("value") * F.col("seq")
        expected_df = events.withColumns(
            {
                "before": aggregate(value).over(
                    window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "after": aggregate(value).over(
                    window.rowsBetween(1, Window.unboundedFollowing)
                ),
            }
        )
        sequences = KeyedSequences.of(events, keys, ORDER_COLUMNS).preceding(
            "before", aggregate, value
        )
        assert collect_rows(
            sequences.following("after", aggregate, value).rows()
        ) == collect_rows(expected_df)

    def test_lag_and_lead_across_multiple_slices(self, events, keys):
        window = Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
        offsets = {"p": -1, "far_p": -40, "n": 1, "far_n": 19}
        row_struct = F.struct("seq", "value")
        expected_df = events.withColumns(
            {
                name: F.lead(row_struct, offset).over(window)
                for name, offset in offsets.items()
            }
        )
        actual_df = (
            KeyedSequences.of(events, keys, ORDER_COLUMNS)
            .neighbours(["seq", "value"], **offsets)
            .rows()
        )
        assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_hot_key_is_sliced_even_with_identical_timestamps(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000).alias("key")
    df = spark.range(1_500_000).select(
        key, F.timestamp_seconds(F.lit(0)).alias("ts"), F.col("id").alias("seq")
    )
    slice_sizes_df = (
        KeyedSequences.of(df, ["key"], ORDER_COLUMNS)
        .sliced.groupBy("key", "_slice")
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 75_000


def test_keys_below_skew_threshold_are_not_sliced(events):
    assert KeyedSequences.of(events, ["a", "b"], ORDER_COLUMNS).sliced is None
