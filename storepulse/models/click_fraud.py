"""Per-user click fraud scores, trained on reviewed accounts. Also detects bots that stay under the click limit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.times import HOUR, MINUTE, STORE_TIMEZONE, period_index
from storepulse.models.training import (
    evaluate_classifier,
    write_quality_report,
    train_classifier,
    with_scores,
)
from storepulse.plans.ads import prepare_clicks
from storepulse.sources.sinks import write_table

# Local hours before this one count as night, when few people shop.
_NIGHT_END_HOUR = 6


def build_click_profiles(
    clicks: DataFrame, timezone: str = STORE_TIMEZONE
) -> DataFrame:
    """Aggregate each user's click volume and its spread across ads, provinces and time."""
    local_hour = F.pmod(
        period_index(F.from_utc_timestamp("ts", timezone), HOUR), F.lit(24)
    )
    time_buckets = {
        "minute": period_index("ts", MINUTE),
        "hour": period_index("ts", HOUR),
    }
    return (
        prepare_clicks(clicks, timezone)
        .withColumns(time_buckets)
        .groupBy("user_id", "ad_id", "province", *time_buckets)
        .agg(
            F.count("*").alias("n_clicks"),
            F.count_if(local_hour < _NIGHT_END_HOUR).alias("night_clicks"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("n_clicks").alias("n_clicks"),
            F.count_distinct("ad_id").alias("ads"),
            F.count_distinct("province").alias("provinces"),
            F.count_distinct("minute").alias("minutes"),
            F.count_distinct("hour").alias("hours"),
            F.sum("night_clicks").alias("night_clicks"),
        )
    )


def score_clickers(clicks: DataFrame, reviews: DataFrame, output: str) -> DataFrame:
    """Train on the labels in the ``train`` fold, score all users with clicks, and evaluate on the ``test`` fold.

    Writes ``profiles``, ``model``, ``scores`` and ``quality`` under ``output``; returns ``(user_id, n_clicks, score)``.
    """

    def get_labels(fold: str) -> DataFrame:
        return reviews.where((F.col("fold") == fold) & F.col("is_fraud").isNotNull())

    model_path = f"{output}/model"
    profiles = write_table(build_click_profiles(clicks), f"{output}/profiles")
    train_classifier(
        profiles.join(get_labels("train"), "user_id"),
        _feature_columns(),
        "is_fraud",
        model_path,
    )
    scored = with_scores(profiles, _feature_columns(), model_path).select(
        "user_id", "n_clicks", "score"
    )
    scores = write_table(scored, f"{output}/scores")
    write_quality_report(
        evaluate_classifier(scores.join(get_labels("test"), "user_id"), "is_fraud"),
        output,
    )
    return scores


def _feature_columns() -> list[Column]:
    """Return the features. Counts are log-scaled so the linear model can learn ratios like clicks per active minute."""
    count_cols = ("n_clicks", "ads", "provinces", "minutes", "hours")
    return [*map(F.log1p, count_cols), F.col("night_clicks") / (F.col("n_clicks") + 1)]
