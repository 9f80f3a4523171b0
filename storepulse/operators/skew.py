"""Hot key detection and skew-tolerant joins that avoid sending all rows of a hot key to one task.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That excludes the most
common lookup, in which rows are joined to an aggregate over the same key.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.sources.storage import checkpoint_to_shared_dir

# Session configs: the approximate row count at which a key is hot, and the maximum size of a broadcast lookup table.
HOT_KEY_ROWS_CONF = "spark.storepulse.hotKeyRows"
MAX_BROADCAST_BYTES_CONF = "spark.storepulse.maxBroadcastBytes"
_CONF_DEFAULTS = {HOT_KEY_ROWS_CONF: 32_768, MAX_BROADCAST_BYTES_CONF: 32 << 20}

# Bounds the sample collected to the driver, regardless of input size.
MAX_SPLIT_POINTS = 16_384

_SPLIT_POINTS_PER_SHUFFLE_PARTITION = 8
_SAMPLES_PER_SPLIT_POINT = 16
_SAMPLE_MERGE_TASKS = 8


def hash_keys(keys: Sequence[str]) -> Column:
    """Hash zero or more key columns into a single 64-bit value."""
    return F.xxhash64(F.lit(0), *keys)


def choose_split_points(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column]
) -> list[tuple[int, ...]]:
    """Return sorted split points ``(key hash, *order_cols)`` that divide hot keys into roughly equal slices.

    ``order_cols`` are 64-bit integers that uniquely identify a row within its key. One scan samples the rows
    uniformly by hash, and each key is split at every sixteenth sample, so small keys are not split. On large inputs,
    the slices grow with the data and remain a fraction of a shuffle partition.
    """
    rows_per_sample = max(
        1, _get_int_conf(df, HOT_KEY_ROWS_CONF) // _SAMPLES_PER_SPLIT_POINT
    )
    max_splits = min(
        MAX_SPLIT_POINTS,
        _SPLIT_POINTS_PER_SHUFFLE_PARTITION * _get_shuffle_partitions(df),
    )
    position_cols = [hash_keys(keys), *order_cols]
    samples = (
        df.select(
            F.xxhash64(*position_cols).alias("lot"),
            F.array(*position_cols).alias("position"),
        )
        .where(F.pmod("lot", F.lit(rows_per_sample)) == 0)
        .repartition(_SAMPLE_MERGE_TASKS, "lot")
        .orderBy("lot")
        .limit(max_splits * _SAMPLES_PER_SPLIT_POINT)
        .collect()
    )
    positions_by_key = groupby(
        sorted(tuple(sample.position) for sample in samples),
        key=lambda position: position[0],
    )
    return [
        point
        for _, positions in positions_by_key
        for point in list(positions)[_SAMPLES_PER_SPLIT_POINT::_SAMPLES_PER_SPLIT_POINT]
    ]


def build_split_key_filter(
    keys: Sequence[str], split_points: Sequence[tuple[int, ...]]
) -> Column | None:
    """Return a predicate matching the keys that have a split point, or ``None`` if there are no split points."""
    return (
        hash_keys(keys).isin(sorted({point[0] for point in split_points}))
        if split_points
        else None
    )


def build_hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys of ``df``, or ``None`` if it has none. Assumes distinct rows."""
    return build_split_key_filter(
        keys, choose_split_points(df, keys, [F.xxhash64(*df.columns)])
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, salting the hot keys in ``df`` and replicating their ``lookup_df`` rows for every salt.

    ``how`` must be an inner join or any kind of left join. The join keys must have the same types on both sides.
    """
    if is_hot is None:
        return df.join(lookup_df, list(keys), how)
    num_salts = F.when(is_hot, _get_shuffle_partitions(df)).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame of distinct rows to a lookup table with a flat schema and few rows per key.

    The lookup table is checkpointed and its size estimated. If it is small it is broadcast, which avoids shuffling
    ``df``; otherwise the join is salted.
    """
    lookup_df = checkpoint_to_shared_dir(lookup_df)
    if (
        lookup_df.agg(estimate_size_bytes(lookup_df)).first()[0] or 0
    ) <= get_max_broadcast_bytes(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, build_hot_key_filter(df, keys), how)


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of a DataFrame with a flat schema."""
    byte_lengths = (
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    return F.sum(sum(byte_lengths, F.lit(8 * (len(df.columns) + 1))))


def get_max_broadcast_bytes(df: DataFrame) -> int:
    """Return the broadcast size limit configured in the Spark session of ``df``."""
    return _get_int_conf(df, MAX_BROADCAST_BYTES_CONF)


def _get_int_conf(df: DataFrame, conf_key: str) -> int:
    return int(df.sparkSession.conf.get(conf_key, str(_CONF_DEFAULTS[conf_key])))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
