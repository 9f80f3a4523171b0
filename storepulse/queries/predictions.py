"""Scoring, recommendation and forecasting queries. Each writes its model and an evaluation report under ``output``."""

from pyspark.sql import DataFrame, SparkSession

from storepulse.models.buy_propensity import score_buyers
from storepulse.models.click_fraud import score_clickers
from storepulse.models.recommendations import recommend_items
from storepulse.models.traffic_forecast import forecast_traffic
from storepulse.sources.storage import generate_output_path
from storepulse.sources.tables import AD_CLICK_EVENTS, FRAUD_REVIEWS, SHOP_EVENTS


def click_fraud_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a fraud score for every user who clicked an ad, using a model trained on reviewed accounts."""
    clicks = AD_CLICK_EVENTS.read(spark, data_dir)
    reviews = FRAUD_REVIEWS.read(spark, data_dir)
    return score_clickers(clicks, reviews, output or generate_output_path(spark))


def buy_propensity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each user's purchase probability on the last day from the preceding days."""
    return score_buyers(
        SHOP_EVENTS.read(spark, data_dir), output or generate_output_path(spark)
    )


def item_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend five items to each user, excluding items they have already viewed."""
    return recommend_items(
        SHOP_EVENTS.read(spark, data_dir), output or generate_output_path(spark)
    )


def traffic_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each category's hourly views on the last day from the preceding days."""
    return forecast_traffic(
        SHOP_EVENTS.read(spark, data_dir), output or generate_output_path(spark)
    )
