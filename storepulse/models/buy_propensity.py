"""Next-day purchase propensity model, trained on earlier behaviour with the previous day's purchases as labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.models.training import (
    evaluate_classifier,
    epoch_day,
    get_holdout_day,
    write_quality_report,
    train_classifier,
    with_scores,
)
from storepulse.plans.traffic import BUY, VIEW
from storepulse.sources.sinks import write_table

_BEHAVIORS = (VIEW, "cart", "fav", BUY)


def aggregate_daily_activity(events: DataFrame) -> DataFrame:
    """Count events per user and UTC day, in total and by behaviour."""
    return (
        events.dropna(subset=["user_id", "ts"])
        .groupBy("user_id", epoch_day().alias("day"))
        .agg(
            F.count("*").alias("events"),
            *(
                F.count_if(F.col("behavior") == behavior).alias(behavior)
                for behavior in _BEHAVIORS
            ),
        )
    )


def build_user_histories(activity: DataFrame, label_day: int) -> DataFrame:
    """Build cumulative counts, previous-day counts and a purchase label for each user active before ``label_day``."""

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    is_history = F.col("day") < label_day
    is_previous_day = F.col("day") == label_day - 1
    return (
        activity.groupBy("user_id")
        .agg(
            sum_if("events", is_history).alias("n_events"),
            (sum_if(BUY, F.col("day") == label_day) > 0).alias("bought"),
            F.count_if(is_history).alias("active_days"),
            *(
                sum_if(behavior, is_history).alias(f"{behavior}_before")
                for behavior in _BEHAVIORS
            ),
            *(
                sum_if(behavior, is_previous_day).alias(f"{behavior}_on_eve")
                for behavior in _BEHAVIORS
            ),
        )
        .where(F.col("n_events") > 0)
    )


def score_buyers(events: DataFrame, output: str) -> DataFrame:
    """Score every known user for the last day of ``events``, which is held out and used only for evaluation.

    Writes ``activity``, ``model``, ``scores`` and ``quality`` under ``output``, and returns
    ``(user_id, n_events, bought, score)``.
    """
    holdout_day = get_holdout_day(events.where(F.col("user_id").isNotNull()))
    model_path = f"{output}/model"
    activity = write_table(aggregate_daily_activity(events), f"{output}/activity")
    train_classifier(
        build_user_histories(activity, holdout_day - 1),
        _feature_columns(),
        "bought",
        model_path,
    )
    scored = with_scores(
        build_user_histories(activity, holdout_day), _feature_columns(), model_path
    )
    scores = write_table(
        scored.select("user_id", "n_events", "bought", "score"), f"{output}/scores"
    )
    write_quality_report(evaluate_classifier(scores, "bought"), output)
    return scores


def _feature_columns() -> list[Column]:
    count_cols = (
        f"{behavior}_{period}"
        for behavior in _BEHAVIORS
        for period in ("before", "on_eve")
    )
    return [F.log1p("active_days"), *map(F.log1p, count_cols)]
