"""Last-click attribution: each purchase is attributed to the user's most recent billable ad click."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.times import DAY, to_micros, micros_between
from storepulse.operators.joins import tagged_union
from storepulse.operators.sequences import KeyedSequences
from storepulse.plans.traffic import BUY


def attribute_purchases(
    events: DataFrame, billable_clicks: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """As-of join each timestamped purchase to the user's latest billable click at or before it.

    The click columns are null unless that click was less than ``lookback`` earlier. The join is one ordered pass
    over the union of clicks and purchases, which avoids a many-to-many blowup for users with many of both.
    """
    purchases = events.where(
        (F.col("behavior") == BUY) & F.col("ts").isNotNull()
    ).select("seq", "user_id", "item_id", "ts")
    clicks = billable_clicks.select(
        "seq",
        "user_id",
        "ts",
        F.struct("ts", "seq", "ad_id", "province").alias("click"),
    )
    combined = purchases.unionByName(clicks, allowMissingColumns=True).withColumn(
        "is_buy", F.col("click").isNull()
    )
    with_latest_click = (
        KeyedSequences.of(combined, ["user_id"], ["ts", "is_buy", "seq"])
        .preceding("latest", F.max, F.col("click"))
        .rows()
    )
    attributed_click = F.when(
        micros_between("latest.ts", "ts") < to_micros(lookback), F.col("latest")
    )
    field_aliases = {
        "seq": "click_seq",
        "ad_id": "ad_id",
        "province": "province",
        "ts": "click_ts",
    }
    return with_latest_click.where("is_buy").select(
        *purchases.columns,
        *(attributed_click[field].alias(name) for field, name in field_aliases.items())
    )


def summarize_sales_by_ad(
    billable_clicks: DataFrame, attributed_purchases: DataFrame
) -> DataFrame:
    """Count billable clicks and attributed purchases per ad and province."""
    combined = tagged_union(
        click=billable_clicks,
        buy=attributed_purchases.where(F.col("click_seq").isNotNull()),
    )
    return combined.groupBy("ad_id", "province").agg(
        F.count_if(F.col("side") == "click").alias("billable_clicks"),
        F.count_if(F.col("side") == "buy").alias("credited_buys"),
    )
