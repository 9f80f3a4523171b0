"""Candidate pruning for sliding-window top-N queries, based on coarse counts that are far cheaper to shuffle.

Time is bucketed into half-windows. Every window fully contains one half-window and is covered by that half-window
and its two neighbours. A top-``n`` key has at least the ``n``-th highest count of the contained half-window, called
its **threshold**. It must therefore reach a third of that threshold in one of the three half-windows. Few keys do.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.times import floor_div, period_index
from storepulse.operators.skew import (
    hash_keys,
    lookup_join,
    get_max_broadcast_bytes,
    estimate_size_bytes,
)
from storepulse.operators.windows import Windows
from storepulse.sources.storage import checkpoint_to_shared_dir, materialize

# Candidates are tracked per block of half-windows, which keeps the shortlist small over a long history.
_HALF_WINDOWS_PER_BLOCK = 8


def prune_top_n_candidates(
    events: DataFrame, windows: Windows, key: str, n: int
) -> DataFrame:
    """Drop events that cannot affect the ``n`` most frequent keys of any window. The top-``n`` result stays exact.

    The events are scanned twice. If the candidate shortlist is too large to broadcast, all events are kept, since
    shuffling them for a join would cost more than it saves.
    """
    half_index = F.col("_half")
    bucketed_events = events.withColumn("_half", period_index("ts", windows.size // 2))
    counts = materialize(
        bucketed_events.groupBy("_half", key).agg(F.count("*").alias("cnt"))
    )
    thresholds = checkpoint_to_shared_dir(_compute_pruning_thresholds(counts, n))

    # Windows overlapping a half-window extend up to two half-windows further. Hash collisions only keep extra events.
    affected_blocks = F.sequence(
        floor_div(half_index - 2, _HALF_WINDOWS_PER_BLOCK),
        floor_div(half_index + 2, _HALF_WINDOWS_PER_BLOCK),
    )
    key_block_hash = hash_keys([key, "_block"])
    candidates = lookup_join(counts, thresholds, ["_half"]).where(
        3 * F.col("cnt") >= F.col("_bar")
    )
    candidate_hashes = candidates.withColumn(
        "_block", F.explode(affected_blocks)
    ).select(key_block_hash.alias("_listed"))
    shortlist = checkpoint_to_shared_dir(candidate_hashes.distinct())
    if (
        shortlist.agg(estimate_size_bytes(shortlist)).first()[0] or 0
    ) > get_max_broadcast_bytes(shortlist):
        return events

    return (
        lookup_join(bucketed_events, thresholds.where("_is_barred"), ["_half"], "left")
        .withColumn("_block", floor_div(half_index, _HALF_WINDOWS_PER_BLOCK))
        .join(F.broadcast(shortlist), key_block_hash == F.col("_listed"), "left")
        .where(F.col("_is_barred").isNull() | F.col("_listed").isNotNull())
        .select(*events.columns)
    )


def _compute_pruning_thresholds(counts: DataFrame, n: int) -> DataFrame:
    """Return the minimum threshold (``_bar``) across each half-window and its two neighbours.

    ``_is_barred`` is true if all three have a threshold. A half-window has none if it has fewer than ``n`` keys, or
    if the threshold would be so low that a key with a single event qualifies.
    """
    half_index = F.col("_half")
    cumulative_key_count = F.sum("keys").over(
        Window.partitionBy("_half").orderBy(F.desc("cnt"))
    )
    count_histogram = counts.groupBy("_half", "cnt").agg(F.count("*").alias("keys"))
    thresholds = (
        count_histogram.withColumn("keys", cumulative_key_count)
        .where((F.col("keys") >= n) & (F.col("cnt") > 3))
        .groupBy("_half")
        .agg(F.max("cnt").alias("_bar"))
    )
    return (
        thresholds.withColumn(
            "_half", F.explode(F.sequence(half_index - 1, half_index + 1))
        )
        .groupBy("_half")
        .agg(F.min("_bar").alias("_bar"), (F.count("*") == 3).alias("_is_barred"))
    )
