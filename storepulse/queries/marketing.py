"""Queries for app marketing metrics."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans import marketing
from storepulse.sources.storage import generate_output_path
from storepulse.sources.tables import PROMO_EVENTS, SHOP_EVENTS
from storepulse.streaming import marketing as streaming


def filter_uninstalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promotion events that have a timestamp, excluding uninstalls."""
    return marketing.exclude_uninstalls(PROMO_EVENTS.read(spark, data_dir))


def marketing_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count promotion events per channel and behaviour in one-hour windows sliding every five seconds."""
    return marketing.count_promotions_by_channel(PROMO_EVENTS.read(spark, data_dir))


def marketing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count promotion events across all channels in one-hour windows sliding every five seconds."""
    return marketing.count_total_promotions(PROMO_EVENTS.read(spark, data_dir))


def marketing_channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's share of promotion events in one-hour windows sliding every five seconds."""
    return marketing.compute_channel_shares(PROMO_EVENTS.read(spark, data_dir))


def marketing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per channel at each funnel stage: click, download, install and uninstall."""
    return marketing.build_funnel(PROMO_EVENTS.read(spark, data_dir))


def install_to_buy_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's conversion rate from install to purchase within 24 hours."""
    return marketing.compute_install_to_buy_conversion(
        PROMO_EVENTS.read(spark, data_dir), SHOP_EVENTS.read(spark, data_dir)
    )


def marketing_by_channel_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream promotion event counts per channel and behaviour in one-hour windows sliding every five seconds."""
    return streaming.promotions_by_channel(
        spark, PROMO_EVENTS.path(data_dir), output or generate_output_path(spark)
    )


def marketing_total_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream total promotion event counts in one-hour windows sliding every five seconds."""
    return streaming.promotion_totals(
        spark, PROMO_EVENTS.path(data_dir), output or generate_output_path(spark)
    )
