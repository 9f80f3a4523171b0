"""Test the models for holdout accuracy, data leakage and handling of very small datasets."""

import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from storepulse.models.buy_propensity import score_buyers
from storepulse.models.click_fraud import score_clickers
from storepulse.models.recommendations import recommend_items
from storepulse.models.traffic_forecast import forecast_traffic
from storepulse.queries import predictions
from storepulse.sources.tables import AD_CLICK_EVENTS, FRAUD_REVIEWS, SHOP_EVENTS
from tests.support import run_duckdb_query, make_df, numbered, collect_rows

DAY_S = 86_400
VIEWS_SQL = "FROM shop_events WHERE behavior = 'pv' AND ts IS NOT NULL"


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def quality(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/quality").first()


def make_shop_events(spark, last_day_seed: int):
    """Generate four days of shop events, where only the last day depends on ``last_day_seed``."""

    def make_day_rows(day: int, rng: random.Random) -> list[tuple]:
        ids = [None, *range(25)]
        behaviors = ["pv", "pv", "pv", "cart", "buy", None]
        return [
            (
                *rng.choices(ids, k=2),
                rng.choice(ids[:4]),
                rng.choice(behaviors),
                day * DAY_S + rng.randrange(DAY_S),
            )
            for _ in range(150)
        ]

    daily_rows = [make_day_rows(day, random.Random(day)) for day in range(3)] + [
        make_day_rows(3, random.Random(last_day_seed))
    ]
    return make_df(
        spark, SHOP_EVENTS.schema, numbered(row for rows in daily_rows for row in rows)
    )


def test_fraud_scores_meet_auc_threshold_on_test_fold(
    spark, large_sample_dir, tmp_path
):
    scores_df = predictions.click_fraud_scores(spark, large_sample_dir, str(tmp_path))
    labels_df = FRAUD_REVIEWS.read(spark, large_sample_dir).where(
        "fold = 'test' AND is_fraud IS NOT NULL"
    )
    labeled_pdf = scores_df.join(labels_df, "user_id").toPandas()
    auc = area_under_roc(labeled_pdf.score, labeled_pdf.is_fraud)
    assert auc >= 0.85
    assert quality(spark, tmp_path).area_under_roc == pytest.approx(auc, abs=0.005)


def test_fraud_scores_ignore_test_fold_labels(spark, hostile_dir, tmp_path):
    clicks_df = AD_CLICK_EVENTS.read(spark, hostile_dir)
    reviews_df = FRAUD_REVIEWS.read(spark, hostile_dir)
    flipped_df = reviews_df.withColumn(
        "is_fraud", F.col("is_fraud") == (F.col("fold") == "train")
    )
    original_scores, flipped_scores = (
        dict(
            score_clickers(clicks_df, labels_df, str(tmp_path))
            .select("user_id", "score")
            .collect()
        )
        for labels_df in (reviews_df, flipped_df)
    )
    assert len(set(original_scores.values())) > 1
    assert original_scores == pytest.approx(flipped_scores, abs=1e-9)


@pytest.mark.parametrize("kept", ["is_fraud", "false"])
def test_fraud_scores_are_constant_without_both_classes(
    spark, hostile_dir, tmp_path, kept
):
    clicks_df = AD_CLICK_EVENTS.read(spark, hostile_dir)
    reviews_df = FRAUD_REVIEWS.read(spark, hostile_dir)
    assert set(
        collect_rows(
            score_clickers(clicks_df, reviews_df.where(kept), str(tmp_path)), "score"
        )
    ) == {(0.5,)}


def test_propensity_scores_meet_auc_threshold_and_are_calibrated(
    spark, large_sample_dir
):
    users_pdf = predictions.buy_propensity(spark, large_sample_dir).toPandas()
    assert area_under_roc(users_pdf.score, users_pdf.bought) >= 0.73
    assert 0.5 <= users_pdf.score.mean() / users_pdf.bought.mean() <= 2

    expected_sql = """
        WITH events AS (SELECT *, CAST(ts AS DATE) = CAST(max(ts) OVER () AS DATE) AS is_last FROM shop_events
                        WHERE user_id IS NOT NULL AND ts IS NOT NULL)
        SELECT user_id, count(*) FILTER (NOT is_last) AS n, count(*) FILTER (is_last AND behavior = 'buy') > 0
        FROM events GROUP BY user_id HAVING n > 0
    """
    assert sorted(users_pdf.drop(columns="score").itertuples(index=False)) == sorted(
        run_duckdb_query(large_sample_dir, expected_sql)
    )


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir, tmp_path):
    recommended = defaultdict(set)
    seen = defaultdict(set)
    holdout = defaultdict(set)
    for user, _, item in collect_rows(
        predictions.item_recommendations(spark, large_sample_dir, str(tmp_path))
    ):
        recommended[user].add(item)
    first_views_sql = f"""
        SELECT user_id, item_id, CAST(min(ts) AS DATE) = CAST(max(max(ts)) OVER () AS DATE)
        {VIEWS_SQL} AND user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id, item_id
    """
    for user, item, on_last_day in run_duckdb_query(large_sample_dir, first_views_sql):
        (holdout if on_last_day else seen)[user].add(item)
    assert recommended.keys() == seen.keys()
    assert all(len(recommended[user] - seen[user]) == 5 for user in seen)

    viewer_counts = Counter(item for user_items in seen.values() for item in user_items)
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    users = holdout.keys() & seen.keys()
    baseline = {
        user: [
            item
            for item in popular_items[: len(seen[user]) + 5]
            if item not in seen[user]
        ][:5]
        for user in users
    }
    hit_rate, baseline_hit_rate = (
        sum(not holdout[user].isdisjoint(top_items[user]) for user in users)
        / len(users)
        for top_items in (recommended, baseline)
    )
    assert hit_rate >= 1.1 * baseline_hit_rate
    assert tuple(quality(spark, tmp_path)) == pytest.approx(
        (len(users), hit_rate, baseline_hit_rate)
    )


def test_recommends_fewer_items_only_when_few_are_unseen(spark, tmp_path):
    views = (
        [(1, item) for item in range(8)] + [(2, item) for item in range(6)] + [(3, 0)]
    )
    rows = [(user, item, item % 3 or None, "pv", 0) for user, item in views] + [
        (4, 99, 1, "pv", DAY_S)
    ]
    recommendations_df = recommend_items(
        make_df(spark, SHOP_EVENTS.schema, numbered(rows)), str(tmp_path)
    )
    assert collect_rows(recommendations_df, "user_id") == {(2,): 2, (3,): 5}
    assert collect_rows(recommendations_df.where("user_id = 2"), "item_id") == Counter(
        [(6,), (7,)]
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir, tmp_path):
    hourly_sql = f"SELECT category_id, epoch_us(ts) // 3600000000 + 1, count(*) {VIEWS_SQL} GROUP BY ALL"
    views = Counter(
        {
            (category, end): n
            for category, end, n in run_duckdb_query(large_sample_dir, hourly_sql)
        }
    )
    forecasts_df = predictions.traffic_forecast(spark, large_sample_dir, str(tmp_path))
    rows = forecasts_df.withColumn(
        "window_end", F.unix_seconds("window_end") / 3600
    ).collect()

    assert set(Counter(row.category_id for row in rows).values()) == {24}
    assert all(row.actual == views[row.category_id, row.window_end] for row in rows)
    error = sum(abs(row.forecast - row.actual) for row in rows)
    baseline_error = sum(
        abs(views[row.category_id, row.window_end - 24] - row.actual) for row in rows
    )
    assert error <= 0.9 * baseline_error
    assert quality(spark, tmp_path)[1:] == pytest.approx((error, baseline_error))


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (score_buyers, ["user_id", "score"]),
        (recommend_items, ["user_id", "row_num", "item_id"]),
        (forecast_traffic, ["category_id", "window_end", "forecast"]),
    ],
    ids=["propensity", "recommendations", "forecast"],
)
def test_holdout_day_does_not_leak_into_predictions(spark, tmp_path, model, columns):
    first, second = (
        {
            row[:-1]: row[-1]
            for row in collect_rows(
                model(make_shop_events(spark, seed), str(tmp_path)), *columns
            )
        }
        for seed in (10, 11)
    )
    assert first
    assert first == pytest.approx(second, abs=1e-9)
