"""Space-bounded summaries of large sets: bitmaps, Bloom filters and frequent-items sketches."""

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.bits import WORD_BITS, WORD_BITS_LOG2, word_mask, word_index
from storepulse.operators.skew import lookup_join

# With 24 bits per member and 6 bits set per member, the Bloom filter's false positive rate is about 1 in 1,000.
_BLOOM_BITS_PER_MEMBER = 24
_BLOOM_PROBES = 6

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the total row count.
_FREQUENT_ITEMS_ERROR = 3.5


def build_bitmap_words(
    df: DataFrame, group_cols: Sequence[Column | str], offset_col: str
) -> DataFrame:
    """Set each row's bit in its group's bitmap, returning one row ``(*group_cols, word, bits)`` per non-zero word."""
    bit_offset = F.col(offset_col)
    return df.groupBy(*group_cols, word_index(bit_offset).alias("word")).agg(
        F.bit_or(word_mask(bit_offset)).alias("bits")
    )


def build_bloom_filters(
    members: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Build one Bloom filter per group of distinct members, as rows ``(group_col, n_words, word, bits)``.

    Each filter is sized for its group. All bits of a member are in one word, so a lookup is an equi-join and no
    filter has to fit on a single machine.
    """
    n_words = F.ceil(F.count("*") * _BLOOM_BITS_PER_MEMBER / WORD_BITS)
    filter_sizes = members.groupBy(group_col).agg(n_words.alias("n_words"))
    return (
        lookup_join(members, filter_sizes, [group_col])
        .groupBy(group_col, "n_words", _bloom_word_index(member_col).alias("word"))
        .agg(F.bit_or(_bloom_bit_mask(member_col)).alias("bits"))
    )


def probe_bloom_filters(
    candidates: DataFrame, filters: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Add ``is_member`` from the group's Bloom filter, with no false negatives and a low false positive rate."""
    probe_mask = _bloom_bit_mask(member_col)
    is_member = F.coalesce(
        F.col("bits").bitwiseAND(probe_mask) == probe_mask, F.lit(False)
    )
    # Fall back to the member's hash for groups without a filter, so that null join keys do not skew the join.
    word = F.coalesce(_bloom_word_index(member_col), F.xxhash64(member_col))
    return (
        lookup_join(
            candidates,
            filters.select(group_col, "n_words").distinct(),
            [group_col],
            "left",
        )
        .withColumn("word", word)
        .join(filters.drop("n_words"), [group_col, "word"], "left")
        .select(*candidates.columns, is_member.alias("is_member"))
    )


def _bloom_word_index(member_col: str) -> Column:
    return F.pmod(F.xxhash64(member_col), F.col("n_words"))


def _bloom_bit_mask(member_col: str) -> Column:
    digest = F.xxhash64(member_col, F.lit("bits"))
    probe_masks = (
        word_mask(F.shiftright(digest, probe * WORD_BITS_LOG2))
        for probe in range(_BLOOM_PROBES)
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), probe_masks)


def find_frequent_items(
    df: DataFrame, group_col: str, item_col: str, share: float, error: float
) -> DataFrame:
    """Find items that make up at least ``share`` of their group, as ``(group_col, item_col, estimate, total)``.

    Estimates are within ``error * total``. No item at or above ``share`` is missed, and none below
    ``share - error`` is reported. Memory per group depends on ``error`` only.
    """
    if not 0 < error < share <= 1:
        raise ValueError("expected 0 < error < share <= 1")
    max_items = ceil(1 / (share - error))
    num_counters = max(max_items, ceil(_FREQUENT_ITEMS_ERROR / (error / 2)))
    top_items = F.call_function(
        "approx_top_k", F.col(item_col), F.lit(max_items), F.lit(num_counters)
    )
    return (
        df.groupBy(group_col)
        .agg(top_items.alias("leaders"), F.count("*").alias("total"))
        .select(group_col, F.inline("leaders").alias(item_col, "estimate"), "total")
        .where(F.col("estimate") >= (share - error / 2) * F.col("total"))
    )
