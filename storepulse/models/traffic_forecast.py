"""Next-day forecast of hourly page views per category.

The forecast is the site's typical daily total, times the category's share of it, times the hour's share of the day.
Hourly profiles are noisy for low-traffic categories, so each is shrunk towards the site-wide profile.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.times import HOUR, to_micros, period_index
from storepulse.models.training import (
    epoch_day,
    get_holdout_day,
    round_prediction,
    write_quality_report,
)
from storepulse.plans.traffic import filter_views
from storepulse.sources.sinks import write_table
from storepulse.sources.storage import cached

_HOURS_PER_DAY = 24

# Daily weights decay with a one-week half-life. Age is capped at a year so that weights never underflow to zero.
_HALF_LIFE_DAYS = 7
_MAX_AGE_DAYS = 365

# Weight of the site-wide hourly profile, as a pseudo-count of category views.
_GLOBAL_PROFILE_WEIGHT = 5_000


def aggregate_hourly_views(category_views: DataFrame) -> DataFrame:
    """Count views per category, epoch day and UTC hour, as ``(category_id, day, hour, views)``."""
    hour = (
        F.pmod(period_index("ts", HOUR), F.lit(_HOURS_PER_DAY))
        .cast("int")
        .alias("hour")
    )
    return category_views.groupBy("category_id", epoch_day().alias("day"), hour).agg(
        F.count("*").alias("views")
    )


def fit_profiles(hourly_views: DataFrame, forecast_day: int) -> DataFrame:
    """Fit the model on the days before ``forecast_day``, returning ``(category_id, hour, daily_views, hour_share)``."""
    decay_weight = F.pow(
        0.5,
        F.least(forecast_day - F.col("day"), F.lit(_MAX_AGE_DAYS)) / _HALF_LIFE_DAYS,
    )
    history = hourly_views.where(F.col("day") < forecast_day).withColumn(
        "weighted", decay_weight * F.col("views")
    )

    # Weight each day by its view count so that days with only a few events do not drag down the typical total.
    daily_totals = history.groupBy("day").agg(
        F.sum("views").alias("views"), F.sum("weighted").alias("weighted")
    )
    site_total, typical_daily_views = daily_totals.agg(
        F.sum("weighted"), F.sum(F.col("views") * F.col("weighted")) / F.sum("weighted")
    ).first()

    # The site-wide profile has at most 24 rows, so it is broadcast.
    site_profile = history.groupBy("hour").agg(
        (F.sum("weighted") / F.lit(site_total)).alias("site_share")
    )
    category_profiles = history.groupBy("category_id", "hour").agg(
        F.sum("weighted").alias("in_hour")
    )
    smoothed_views = _coalesce_zero(
        "in_hour"
    ) + _GLOBAL_PROFILE_WEIGHT * _coalesce_zero("site_share")
    return (
        history.groupBy("category_id")
        .agg(F.sum("weighted").alias("total"))
        .withColumn("hour", F.explode(F.lit(list(range(_HOURS_PER_DAY)))))
        .join(category_profiles, ["category_id", "hour"], "left")
        .join(F.broadcast(site_profile), "hour", "left")
        .select(
            "category_id",
            "hour",
            (F.lit(typical_daily_views) * F.col("total") / F.lit(site_total)).alias(
                "daily_views"
            ),
            (smoothed_views / (F.col("total") + _GLOBAL_PROFILE_WEIGHT)).alias(
                "hour_share"
            ),
        )
    )


def forecast_traffic(events: DataFrame, output: str) -> DataFrame:
    """Forecast the last day of ``events`` from earlier days, and compare against a naive previous-day baseline.

    Writes ``model``, ``forecasts`` and ``quality`` under ``output``, and returns
    ``(category_id, window_end, actual, forecast)``.
    """
    category_views = filter_views(events).where(F.col("category_id").isNotNull())
    holdout_day = get_holdout_day(category_views)

    def sum_views_on(day: int) -> Column:
        return F.sum(F.when(F.col("day") == day, F.col("views")))

    with cached(aggregate_hourly_views(category_views)) as hourly_views:
        model = write_table(fit_profiles(hourly_views, holdout_day), f"{output}/model")
        actuals = hourly_views.groupBy("category_id", "hour").agg(
            sum_views_on(holdout_day).alias("actual"),
            sum_views_on(holdout_day - 1).alias("day_before"),
        )
        hours_since_epoch = holdout_day * _HOURS_PER_DAY + F.col("hour").cast("bigint")
        comparison = model.join(actuals, ["category_id", "hour"], "left").select(
            "category_id",
            F.timestamp_micros((hours_since_epoch + 1) * to_micros(HOUR)).alias(
                "window_end"
            ),
            _coalesce_zero("actual").alias("actual"),
            round_prediction(F.col("daily_views") * F.col("hour_share")).alias(
                "forecast"
            ),
            _coalesce_zero("day_before").alias("day_before"),
        )
        forecasts = write_table(comparison, f"{output}/forecasts")

    errors = (
        F.sum(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "day_before")
    )
    write_quality_report(forecasts.agg(F.sum("actual").alias("views"), *errors), output)
    return forecasts.drop("day_before")


def _coalesce_zero(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit(0))
