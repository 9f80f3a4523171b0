"""User profiles aggregated from the event logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.times import STORE_TIMEZONE, to_local_date
from storepulse.operators.joins import tagged_union
from storepulse.plans.logins import is_failure
from storepulse.plans.traffic import BUY, VIEW

INSTALL = "INSTALL"


def build_user_profiles(
    shop_events: DataFrame,
    clicks: DataFrame,
    login_attempts: DataFrame,
    promo_events: DataFrame,
    timezone: str = STORE_TIMEZONE,
) -> DataFrame:
    """Build one row per user with a timestamped event in any of the four logs. All metrics use map-side aggregation."""
    events = tagged_union(
        shop=shop_events, ad=clicks, login=login_attempts, promo=promo_events
    ).dropna(subset=["user_id", "ts"])

    def is_behavior(source: str, behavior: str) -> Column:
        return (F.col("side") == source) & (F.col("behavior") == behavior)

    is_click = F.col("ad_id").isNotNull()
    metrics = {
        "first_ts": (F.min, F.col("ts")),
        "last_ts": (F.max, F.col("ts")),
        "views": (F.sum, is_behavior("shop", VIEW).cast("long")),
        "buys": (F.sum, is_behavior("shop", BUY).cast("long")),
        "ad_clicks": (F.sum, is_click.cast("long")),
        "failed_logins": (F.sum, is_failure().cast("long")),
        "last_click": (
            F.max,
            F.when(
                is_click & (F.col("province") != ""), F.struct("ts", "seq", "province")
            ),
        ),
        "install": (
            F.min,
            F.when(is_behavior("promo", INSTALL), F.struct("ts", "seq", "channel")),
        ),
    }
    totals = (
        events.groupBy("user_id", to_local_date("ts", timezone))
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in metrics.items()
            )
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("active_days"),
            *(agg_func(name).alias(name) for name, (agg_func, _) in metrics.items()),
        )
        .fillna(0, ["views", "buys"])
    )
    top_categories = (
        events.where(is_behavior("shop", VIEW) & F.col("category_id").isNotNull())
        .groupBy("user_id", "category_id")
        .agg((-F.count("*")).alias("minus_views"))
        .groupBy("user_id")
        .agg(
            F.min(F.struct("minus_views", "category_id"))["category_id"].alias(
                "top_category_id"
            )
        )
    )
    return totals.join(top_categories, "user_id", "left").select(
        *(
            "user_id",
            "first_ts",
            "last_ts",
            "active_days",
            "views",
            "buys",
            "top_category_id",
            "ad_clicks",
        ),
        F.col("last_click.province").alias("last_province"),
        "failed_logins",
        F.col("install.channel").alias("install_channel"),
    )
