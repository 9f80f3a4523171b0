"""Market basket analysis: items purchased by the same users.

Counting common buyers self-joins each user's items, which is quadratic for a reseller who buys half the catalogue.
Such heavy buyers are excluded from the self-join. Each item stores them in a bitmask instead, and the bitwise AND of
two masks gives the heavy buyers that the items have in common. The result is exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.operators.ranking import top_n
from storepulse.plans.items import TOP_ITEMS
from storepulse.plans.traffic import BUY
from storepulse.sources.storage import materialize

HEAVY_BUYER_ITEMS = 500

_MASK_BITS = 63


def find_co_purchased_items(
    events: DataFrame, n: int = TOP_ITEMS, heavy_items: int = HEAVY_BUYER_ITEMS
) -> DataFrame:
    """Return each item's top ``n`` co-purchased items by common buyers, with confidence and lift.

    Ties are broken by ascending item ID. Heavy buyers are users with more than ``heavy_items`` distinct items,
    limited to the ``_MASK_BITS`` users with the largest baskets.
    """
    purchases = events.where(F.col("behavior") == BUY).dropna(
        subset=["user_id", "item_id", "ts"]
    )
    baskets = materialize(purchases.select("user_id", "item_id").distinct())
    basket_sizes = baskets.groupBy("user_id").count()
    heavy_buyers = (
        basket_sizes.where(F.col("count") > heavy_items)
        .orderBy(F.desc("count"), "user_id")
        .limit(_MASK_BITS)
    )
    heavy_buyer_rank = F.array_position(
        F.lit([row.user_id for row in heavy_buyers.collect()]).cast("array<bigint>"),
        F.col("user_id"),
    )
    buyer_bit = F.when(
        heavy_buyer_rank > 0,
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), heavy_buyer_rank.cast("int") - 1
        ),
    ).otherwise(0)
    items = materialize(
        baskets.groupBy("item_id").agg(
            F.count("*").alias("buyers"), F.bit_or(buyer_bit).alias("mask")
        )
    )
    other_items = items.toDF("other_item_id", "other_buyers", "other_mask")

    light_baskets = baskets.where(heavy_buyer_rank == 0)
    light_pairs = light_baskets.join(
        light_baskets.toDF("user_id", "other_item_id"), "user_id"
    )
    candidates = light_pairs.unionByName(
        _find_heavy_buyer_candidates(items, other_items, n), allowMissingColumns=True
    )
    grouped_pairs = candidates.where(
        F.col("item_id") != F.col("other_item_id")
    ).groupBy("item_id", "other_item_id")
    pair_counts = (
        grouped_pairs.agg(F.count("user_id").alias("light_buyers"))
        .join(other_items, "other_item_id")
        .join(items, "item_id")
        .withColumn("both_buyers", F.col("light_buyers") + _count_common_heavy_buyers())
    )
    confidence = F.col("both_buyers") / F.col("buyers")
    return top_n(
        pair_counts, ["item_id"], [F.desc("both_buyers"), "other_item_id"], n
    ).select(
        *("item_id", "row_num", "other_item_id", "both_buyers"),
        confidence.alias("confidence"),
        (confidence * basket_sizes.count() / F.col("other_buyers")).alias("lift"),
    )


def _find_heavy_buyer_candidates(
    items: DataFrame, other_items: DataFrame, n: int
) -> DataFrame:
    """Return the item pairs that could reach the top ``n`` through heavy buyers alone.

    Items with equal masks have the same candidates. Each step keeps ``n + 1`` rows, because an item may be among
    its own candidates.
    """
    single_bit_masks = F.lit([1 << position for position in range(_MASK_BITS)])

    def explode_set_bits(df: DataFrame, mask_col: str) -> DataFrame:
        return df.withColumn(
            "bit",
            F.explode(
                F.filter(
                    single_bit_masks, lambda bit: bit.bitwiseAND(F.col(mask_col)) != 0
                )
            ),
        )

    lowest_ids_per_mask = top_n(
        other_items.where(F.col("other_mask") != 0),
        ["other_mask"],
        ["other_item_id"],
        n + 1,
    )
    overlapping_pairs = explode_set_bits(items.select("mask").distinct(), "mask").join(
        explode_set_bits(lowest_ids_per_mask, "other_mask"), "bit"
    )
    common_bits = F.col("mask").bitwiseAND(F.col("other_mask"))
    deduplicated_pairs = overlapping_pairs.where(
        common_bits.bitwiseAND(F.col("bit") - 1) == 0
    )
    top_candidates = top_n(
        deduplicated_pairs,
        ["mask"],
        [_count_common_heavy_buyers().desc(), "other_item_id"],
        n + 1,
    )
    return items.join(
        materialize(top_candidates.select("mask", "other_item_id")), "mask"
    ).select("item_id", "other_item_id")


def _count_common_heavy_buyers() -> Column:
    return F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask")))
