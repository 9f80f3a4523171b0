"""User profile and segmentation queries."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.models.segments import segment_shoppers
from storepulse.plans import users
from storepulse.sources.sinks import write_table
from storepulse.sources.storage import generate_output_path
from storepulse.sources.tables import (
    AD_CLICK_EVENTS,
    LOGIN_ATTEMPTS,
    PROMO_EVENTS,
    SHOP_EVENTS,
)


def user_profiles_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build one profile per user from the shop, ad, login and promotion logs, and write them to ``profiles``."""
    event_dfs = (
        table.read(spark, data_dir)
        for table in (SHOP_EVENTS, AD_CLICK_EVENTS, LOGIN_ATTEMPTS, PROMO_EVENTS)
    )
    return write_table(
        users.build_user_profiles(*event_dfs),
        f"{output or generate_output_path(spark)}/profiles",
    )


def shopper_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster users into up to eight segments by their view, cart, favourite and purchase counts."""
    return segment_shoppers(
        SHOP_EVENTS.read(spark, data_dir), output or generate_output_path(spark)
    )
