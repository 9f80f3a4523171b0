"""Ad click analytics: a click cap that excludes click fraud from billing, and statistics on billable clicks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.times import STORE_TIMEZONE, to_local_date
from storepulse.operators.ranking import leaderboards, top_n
from storepulse.operators.sequences import KeyedSequences
from storepulse.operators.windows import Windows, count_by_pane, count_by_sliding_window
from storepulse.plans.traffic import TRAILING_HOUR_WINDOWS

# A user's first 100 clicks on an ad in a day are billed.
CLICK_CAP = 100
TOP_ADS = 5
WARNING_OUTPUT = "black-user"

USER_AD_KEYS = ("user_id", "ad_id")
USER_AD_DAY_KEYS = (*USER_AD_KEYS, "day")


def is_valid_click() -> Column:
    """Return a predicate matching rows with a non-null user, ad and timestamp."""
    return (
        F.col("user_id").isNotNull()
        & F.col("ad_id").isNotNull()
        & F.col("ts").isNotNull()
    )


def prepare_clicks(df: DataFrame, timezone: str = STORE_TIMEZONE) -> DataFrame:
    """Filter to valid clicks and add the local ``day``. Other functions here expect this output as ``clicks``."""
    return df.where(is_valid_click()).withColumn("day", to_local_date("ts", timezone))


def count_daily_clicks(clicks: DataFrame) -> DataFrame:
    """Count clicks per user, ad and day, as ``(user_id, ad_id, day, clicks)``."""
    return clicks.groupBy(*USER_AD_DAY_KEYS).agg(F.count("*").alias("clicks"))


def apply_click_cap(
    clicks: DataFrame, cap: int = CLICK_CAP, per: Sequence[str] = USER_AD_DAY_KEYS
) -> DataFrame:
    """Keep the clicks within the cap and add ``click_no``. Uses arrival order, so a kept click is never retracted."""
    return (
        top_n(clicks, per, ["seq"], cap)
        .withColumn("click_no", F.col("row_num").cast("bigint"))
        .drop("row_num")
    )


def number_clicks(clicks: DataFrame) -> DataFrame:
    """Add ``click_no``, the row number in arrival order per user, ad and day."""
    return (
        KeyedSequences.of(clicks, USER_AD_DAY_KEYS, ["seq"]).numbered("click_no").rows()
    )


def number_clicks_incrementally(
    clicks: DataFrame, prior_counts: DataFrame
) -> DataFrame:
    """Like :func:`number_clicks`, but continue from ``prior_counts``, the output of :func:`count_daily_clicks`.

    Each prior count is prepended as a single weighted row; a join would send all clicks of a hot key to one task.
    """
    seed_rows = prior_counts.groupBy(*USER_AD_DAY_KEYS).agg(
        F.sum("clicks").alias("clicks"), F.lit(0).alias("seq")
    )
    combined = clicks.unionByName(seed_rows, allowMissingColumns=True).withColumn(
        "is_new", F.col("clicks").isNull()
    )
    return (
        KeyedSequences.of(combined, USER_AD_DAY_KEYS, ["is_new", "seq"])
        .preceding("before", F.sum, F.coalesce("clicks", F.lit(1)))
        .rows()
        .where("is_new")
        .select(*clicks.columns, (F.coalesce("before", F.lit(0)) + 1).alias("click_no"))
    )


def format_cap_message(cap: int) -> Column:
    """Return the ``message`` column of a click cap warning."""
    return F.lit(f"click over {cap}times.").alias("message")


def build_cap_warnings(
    numbered_clicks: DataFrame, cap: int = CLICK_CAP, warn_once: bool = False
) -> DataFrame:
    """Return a warning for every click over the cap, or only for the first such click if ``warn_once`` is set."""
    should_warn = F.col("click_no") == cap + 1 if warn_once else F.col("click_no") > cap
    return numbered_clicks.where(should_warn).select(
        "seq", *USER_AD_KEYS, "ts", "click_no", format_cap_message(cap)
    )


def build_blacklist(clicks: DataFrame, cap: int = CLICK_CAP) -> DataFrame:
    """Return the user, ad and day combinations whose click count exceeds the cap."""
    return count_daily_clicks(clicks).where(F.col("clicks") > cap)


def build_lifetime_cap_warnings(clicks: DataFrame, cap: int = CLICK_CAP) -> DataFrame:
    """Return one warning per user and ad that exceeds a lifetime cap, flagging those also over the daily cap."""
    over_cap_totals = (
        count_daily_clicks(clicks)
        .groupBy(*USER_AD_KEYS)
        .agg(
            (F.sum("clicks") - cap).alias("dropped"),
            (F.max("clicks") > cap).alias("over_daily_cap"),
        )
        .where(F.col("dropped") > 0)
    )
    return (
        apply_click_cap(clicks, cap + 1, per=USER_AD_KEYS)
        .where(F.col("click_no") > cap)
        .select(
            *USER_AD_KEYS, F.col("seq").alias("warn_seq"), F.col("ts").alias("warn_ts")
        )
        .join(over_cap_totals, list(USER_AD_KEYS))
    )


def summarize_fraud_impact(clicks: DataFrame, cap: int = CLICK_CAP) -> DataFrame:
    """Count billable clicks, dropped clicks, users and users over the cap, per ad and day."""
    billable_count = F.least("clicks", F.lit(cap))
    return (
        count_daily_clicks(clicks)
        .groupBy("ad_id", "day")
        .agg(
            F.sum(billable_count).alias("passed"),
            F.sum(F.col("clicks") - billable_count).alias("dropped"),
            F.count("*").alias("clickers"),
            F.count_if(F.col("clicks") > cap).alias("offenders"),
        )
        .withColumn(
            "dropped_share", F.col("dropped") / (F.col("passed") + F.col("dropped"))
        )
    )


def count_clicks_by_province(
    billable_clicks: DataFrame, windows: Windows = TRAILING_HOUR_WINDOWS
) -> DataFrame:
    """Count billable clicks per province and sliding window."""
    return count_by_sliding_window(billable_clicks, windows, ["province"])


def rank_ads_by_province(
    billable_clicks: DataFrame,
    windows: Windows = TRAILING_HOUR_WINDOWS,
    n: int = TOP_ADS,
) -> DataFrame:
    """Return the top ``n`` ads by billable clicks per province and sliding window."""
    return leaderboards(
        count_by_pane(billable_clicks, windows, ["ad_id", "province"]),
        windows,
        "ad_id",
        n,
        within=["province"],
    )
