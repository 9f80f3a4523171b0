"""App marketing analytics: activity per channel, the install funnel and install-to-purchase conversion."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.times import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    period_index,
)
from storepulse.operators.sequences import KeyedSequences
from storepulse.operators.windows import Windows, count_by_sliding_window
from storepulse.plans.traffic import BUY

PROMO_WINDOWS = Windows(size=HOUR, slide=timedelta(seconds=5))
CHANNEL_KEYS = ("channel", "behavior")

# Funnel behaviours in stage order, mapped to their output count columns.
FUNNEL_STAGES = {
    "CLICK": "clicked",
    "DOWNLOAD": "downloaded",
    "INSTALL": "installed",
    "UNINSTALL": "uninstalled",
}


def exclude_uninstalls(promos: DataFrame) -> DataFrame:
    """Drop promotion events with a null ``ts`` or a behaviour of exactly ``UNINSTALL``; null behaviours are kept."""
    return promos.where(
        F.col("ts").isNotNull() & ~F.col("behavior").eqNullSafe("UNINSTALL")
    )


def label_as_total(promos: DataFrame) -> DataFrame:
    """Set ``channel`` and ``behavior`` to ``total`` on every event."""
    return promos.withColumns({key: F.lit("total") for key in CHANNEL_KEYS})


def count_promotions_by_channel(
    promos: DataFrame, windows: Windows = PROMO_WINDOWS
) -> DataFrame:
    """Count promotion events per channel, behaviour and sliding window, excluding uninstalls."""
    return count_by_sliding_window(exclude_uninstalls(promos), windows, CHANNEL_KEYS)


def count_total_promotions(
    promos: DataFrame, windows: Windows = PROMO_WINDOWS
) -> DataFrame:
    """Count promotion events across all channels per sliding window, excluding uninstalls."""
    return count_by_sliding_window(
        label_as_total(exclude_uninstalls(promos)), windows, CHANNEL_KEYS
    )


def compute_channel_shares(
    promos: DataFrame, windows: Windows = PROMO_WINDOWS
) -> DataFrame:
    """Compute each channel's share of promotion events per sliding window, excluding uninstalls."""
    filtered_promos = exclude_uninstalls(promos)
    totals = count_by_sliding_window(filtered_promos, windows).withColumnRenamed(
        "cnt", "total_cnt"
    )
    return (
        count_by_sliding_window(filtered_promos, windows, ["channel"])
        .join(totals, "window_end")
        .withColumn("channel_share", F.col("cnt") / F.col("total_cnt"))
    )


def build_funnel(promos: DataFrame) -> DataFrame:
    """Count the users per channel who reach each funnel stage in event-time order, without skipping a stage."""
    funnel_events = (
        promos.dropna(subset=["user_id", "ts"])
        .withColumn(
            "stage", F.array_position(F.lit(list(FUNNEL_STAGES)), F.col("behavior"))
        )
        .where(F.col("stage") > 0)
    )
    journeys = KeyedSequences.of(
        funnel_events, ["user_id", "channel"], ["ts", "stage", "seq"]
    )
    reached_stage = F.when(F.col("stage") == 1, 1)
    max_stage = reached_stage
    for stage in range(2, len(FUNNEL_STAGES) + 1):
        journeys = journeys.preceding(f"before_{stage}", F.max, reached_stage)
        reached_stage = F.when(
            (F.col("stage") == stage) & F.col(f"before_{stage}").isNotNull(), stage
        )
        max_stage = F.coalesce(reached_stage, max_stage)
    return (
        journeys.rows()
        .where(max_stage.isNotNull())
        .groupBy("user_id", "channel")
        .agg(F.max(max_stage).alias("furthest"))
        .groupBy("channel")
        .agg(
            *(
                F.count_if(F.col("furthest") >= stage).alias(name)
                for stage, name in enumerate(FUNNEL_STAGES.values(), 1)
            )
        )
    )


def compute_install_to_buy_conversion(
    promos: DataFrame, events: DataFrame, within: timedelta = DAY
) -> DataFrame:
    """Attribute users to their first install's channel and compute the share who buy less than ``within`` after it."""
    first_installs = (
        promos.where(F.col("behavior") == "INSTALL")
        .dropna(subset=["user_id", "ts"])
        .groupBy("user_id")
        .agg(F.min(F.struct("ts", "seq", "channel")).alias("install"))
    )
    # Keep only the first and last purchase per time bucket. The conversion window is one bucket long, so if it
    # contains any purchase, it also contains the first or last purchase of some bucket.
    purchases = (
        events.where(F.col("behavior") == BUY)
        .dropna(subset=["user_id", "ts"])
        .groupBy("user_id", period_index("ts", within))
        .agg(F.array(F.min("ts"), F.max("ts")).alias("buy_times"))
    )
    is_converted = F.exists(
        "buy_times",
        lambda ts: micros_between("install.ts", ts).between(0, to_micros(within) - 1),
    )
    return (
        first_installs.join(purchases, "user_id", "left")
        .groupBy("user_id", F.col("install.channel").alias("channel"))
        .agg(F.bool_or(is_converted).alias("bought"))
        .groupBy("channel")
        .agg(F.count("*").alias("installers"), F.count_if("bought").alias("buyers"))
        .withColumn("rate", F.col("buyers") / F.col("installers"))
    )
