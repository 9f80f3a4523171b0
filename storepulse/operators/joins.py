"""Time-bounded joins of two event streams on a shared key."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.times import (
    to_micros,
    micros_between,
    period_index,
    add_duration,
)
from storepulse.operators.sequences import KeyedSequences

_MIN_BUCKET_DURATION = timedelta(seconds=1)


def tagged_union(**dfs: DataFrame) -> DataFrame:
    """Union DataFrames with different schemas, tagging each row's source in ``side``. Missing columns are null."""
    combined, *others = (df.withColumn("side", F.lit(name)) for name, df in dfs.items())
    for df in others:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined


def interval_join(
    left: DataFrame, right: DataFrame, key: str, before: timedelta, after: timedelta
) -> DataFrame:
    """Join rows with the same key where ``left.ts - before <= right.ts <= left.ts + after``.

    Returns the key and both rows as the structs ``left`` and ``right``. Adding a time bucket to the join key spreads
    a hot key over many tasks and limits comparisons to rows that are close in time. A bucket is several intervals
    long, so few left rows are replicated to a second bucket.
    """
    if before + after < timedelta(0):
        raise ValueError("the interval ends before it starts")
    bucket_size = max(4 * (before + after), _MIN_BUCKET_DURATION)
    buckets = F.sequence(
        period_index(add_duration("ts", -before), bucket_size),
        period_index(add_duration("ts", after), bucket_size),
    )
    left_df = left.select(
        key, F.struct(*left.columns).alias("left"), F.explode(buckets).alias("bucket")
    )
    right_df = right.select(
        key,
        F.struct(*right.columns).alias("right"),
        period_index("ts", bucket_size).alias("bucket"),
    )
    in_interval = micros_between("left.ts", "right.ts").between(
        -to_micros(before), to_micros(after)
    )
    return left_df.join(right_df, [key, "bucket"]).where(in_interval).drop("bucket")


def interval_join_first_match(
    left: DataFrame, right: DataFrame, key: str, before: timedelta, after: timedelta
) -> DataFrame:
    """Join each left row to its first :func:`interval_join` match, ordered by ``(ts, seq)``.

    Returns the structs ``left`` and ``right``; ``right`` is null if there is no match. Uses one ordered pass and
    avoids a per-key cross product, even for a key that is hot on both sides. ``ts`` must not be null.
    """
    ordered_cols = [
        "ts",
        "seq",
        *(name for name in right.columns if name not in ("ts", "seq")),
    ]
    left_df = left.select(
        key,
        add_duration("ts", -before).alias("ts"),
        "seq",
        F.struct(*left.columns).alias("left"),
    )
    right_df = right.where(F.col(key).isNotNull()).select(
        key, "ts", "seq", F.struct(*ordered_cols).alias("right")
    )
    combined = left_df.unionByName(right_df, allowMissingColumns=True).withColumn(
        "is_right", F.col("right").isNotNull()
    )
    in_interval = micros_between("left.ts", "next_right.ts") <= to_micros(after)
    return (
        KeyedSequences.of(combined, [key], ["ts", "is_right", "seq"])
        .following("next_right", F.min, F.col("right"))
        .rows()
        .where(~F.col("is_right"))
        .select("left", F.when(in_interval, F.col("next_right")).alias("right"))
    )


def pair_one_to_one(
    df: DataFrame,
    key: str,
    is_right: Column,
    tolerance: timedelta | None,
    tiebreakers: Sequence[str] = ("seq",),
) -> DataFrame:
    """Greedily match left and right rows one-to-one, so that each row appears exactly once.

    Each key's rows are scanned in order of ``ts``, side (left first) and ``tiebreakers``. A row matches the next row
    if that is from the other side and at most ``tolerance`` later (``None`` for no limit); the scan then resumes
    after both. Rows with a null key never match. Returns the key and the structs ``left`` and ``right``, one of
    which is null for an unmatched row.
    """

    def is_within_tolerance(earlier: Column, later: Column) -> Column:
        return (
            F.lit(True)
            if tolerance is None
            else micros_between(earlier.ts, later.ts) <= to_micros(tolerance)
        )

    return pair_adjacent_rows(
        df, key, is_right, ["ts", "is_right", *tiebreakers], is_within_tolerance
    ).drop("is_last")


def pair_adjacent_rows(
    df: DataFrame,
    key: str,
    is_right: Column,
    order_by: Sequence[str],
    condition: Callable[[Column, Column], Column],
) -> DataFrame:
    """Match rows as in :func:`pair_one_to_one`, with any ``condition`` and any ``order_by`` that includes ``is_right``.

    The additional column ``is_last`` flags an unmatched row that is the last row for its key.

    No iteration is needed. Adjacent rows that can match form chains of alternating sides, so pairs start at exactly
    those rows that are on the same side as the first row of their chain.
    """

    def can_match(earlier: Column, later: Column) -> Column:
        is_eligible = (
            F.col(key).isNotNull()
            & (earlier.is_right != later.is_right)
            & condition(earlier, later)
        )
        return F.coalesce(is_eligible, F.lit(False))

    tagged = df.withColumn("is_right", is_right)
    payload_cols = [name for name in tagged.columns if name != key]
    current_row = F.struct(*payload_cols)
    chain_start = F.when(
        ~can_match(F.col("previous"), current_row), F.struct(*order_by)
    )
    with_neighbours = (
        KeyedSequences.of(tagged, [key], order_by)
        .neighbours(payload_cols, previous=-1, next=1)
        .preceding("earlier_start", F.max, chain_start)
        .rows()
    )
    matched_row = F.when(can_match(current_row, F.col("next")), F.col("next"))
    return with_neighbours.where(
        F.coalesce(chain_start, "earlier_start")["is_right"] == F.col("is_right")
    ).select(
        key,
        F.when(F.col("is_right"), matched_row).otherwise(current_row).alias("left"),
        F.when(F.col("is_right"), current_row).otherwise(matched_row).alias("right"),
        F.col("next").isNull().alias("is_last"),
    )
