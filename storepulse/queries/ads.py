"""Ad click and click-fraud queries."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans import ads, attribution
from storepulse.sources.sinks import write_table
from storepulse.sources.storage import generate_output_path, materialize
from storepulse.sources.tables import AD_CLICK_EVENTS, LOG_LINES, SHOP_EVENTS
from storepulse.streaming import ads as streaming


def ad_click_cap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write billable clicks (at most 100 per user, ad and day) to ``passed`` and invalid rows to ``set-aside``."""
    output = output or generate_output_path(spark)
    write_table(
        AD_CLICK_EVENTS.read(spark, data_dir).where(~ads.is_valid_click()),
        f"{output}/set-aside",
    )
    return write_table(
        ads.apply_click_cap(_load_clicks(spark, data_dir)).drop("day"),
        f"{output}/passed",
    )


def ad_blacklist_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warning for each click that exceeds the daily cap per user and ad."""
    return ads.build_cap_warnings(ads.number_clicks(_load_clicks(spark, data_dir)))


def ad_lifetime_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning per user and ad with more than 100 lifetime clicks."""
    return ads.build_lifetime_cap_warnings(_load_clicks(spark, data_dir))


def ad_fraud_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billable clicks and clicks dropped by the cap, per ad and day."""
    return ads.summarize_fraud_impact(_load_clicks(spark, data_dir))


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billable clicks per province in one-hour windows sliding every five minutes."""
    return ads.count_clicks_by_province(
        ads.apply_click_cap(_load_clicks(spark, data_dir))
    )


def top_ads_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each province's top five ads by billable clicks in one-hour windows sliding every five minutes."""
    return ads.rank_ads_by_province(ads.apply_click_cap(_load_clicks(spark, data_dir)))


def ad_province_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream raw ad-click logs into click counts per province, filtering out and reporting click fraud."""
    return streaming.clicks_by_province(
        spark, LOG_LINES.path(data_dir), output or generate_output_path(spark)
    )


def ad_blacklist_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream ad clicks into a blacklist with one entry per user, ad and day that exceeds the cap."""
    return streaming.click_blacklist(
        spark, AD_CLICK_EVENTS.path(data_dir), output or generate_output_path(spark)
    )


def ad_attribution_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each purchase with its attributed billable click to ``buys``, and totals per ad to ``per-ad``."""
    output = output or generate_output_path(spark)
    billable_clicks = materialize(
        ads.apply_click_cap(_load_clicks(spark, data_dir).drop("city"))
    )
    attributed_purchases = write_table(
        attribution.attribute_purchases(
            SHOP_EVENTS.read(spark, data_dir), billable_clicks
        ),
        f"{output}/buys",
    )
    write_table(
        attribution.summarize_sales_by_ad(billable_clicks, attributed_purchases),
        f"{output}/per-ad",
    )
    return attributed_purchases


def _load_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.prepare_clicks(AD_CLICK_EVENTS.read(spark, data_dir))
