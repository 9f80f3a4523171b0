"""Tracking of a topic's consumed offsets as contiguous ranges per partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.sequences import KeyedSequences

OFFSET_RANGE_SCHEMA = (
    "msg_partition int, first_offset bigint, last_offset bigint, "
    "refetched bigint, bad_messages bigint, skipped_before bigint, last_broker_ts timestamp"
)


def merge_offset_ranges(ranges: DataFrame, fetched: DataFrame) -> DataFrame:
    """Merge fetched rows of ``(msg_partition, msg_offset, broker_ts, is_bad)`` into the ranges of their partitions.

    Each message is treated as a single-offset range, and rows are processed in offset order. A row at or below the
    maximum offset of the preceding rows (``reach``) is a duplicate, and a row after an offset gap starts a new range.
    """
    first_offset = F.col("first_offset")
    prev_max_offset = F.col("reach")
    messages = fetched.groupBy(
        "msg_partition", F.col("msg_offset").alias("first_offset")
    ).agg(
        (F.count("*") - 1).alias("refetched"),
        F.bool_or("is_bad").cast("long").alias("bad_messages"),
        F.max("broker_ts").alias("last_broker_ts"),
    )
    existing_ranges = ranges.drop("skipped_before").withColumn("is_new", F.lit(False))
    all_ranges = existing_ranges.unionByName(
        messages.withColumns({"last_offset": first_offset, "is_new": F.lit(True)})
    )
    is_duplicate = F.coalesce(first_offset <= prev_max_offset, F.lit(False))
    range_start = F.when(
        prev_max_offset.isNull()
        | (~is_duplicate & (first_offset - 1 > prev_max_offset)),
        first_offset,
    )
    return (
        KeyedSequences.of(all_ranges, ["msg_partition"], ["first_offset", "is_new"])
        .preceding("reach", F.max, F.col("last_offset"))
        .preceding("earlier_start", F.max, range_start)
        .rows()
        .groupBy(
            "msg_partition", F.coalesce(range_start, "earlier_start").alias("start")
        )
        .agg(
            F.max("last_offset").alias("last_offset"),
            F.sum(F.col("refetched") + is_duplicate.cast("long")).alias("refetched"),
            F.sum(F.when(~is_duplicate, F.col("bad_messages"))).alias("bad_messages"),
            F.max(range_start - prev_max_offset - 1).alias("skipped_before"),
            F.max("last_broker_ts").alias("last_broker_ts"),
        )
        .withColumnRenamed("start", "first_offset")
    )
