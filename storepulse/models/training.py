"""Shared model utilities: holdout day selection, logistic regression training and scoring, and quality reports."""

import logging
from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.times import DAY, period_index
from storepulse.sources.sinks import write_table
from storepulse.sources.storage import checkpoint_to_shared_dir

log = logging.getLogger(__name__)

_REGULARISATION = 0.003


def epoch_day() -> Column:
    """Return the UTC day of ``ts`` as days since the Unix epoch."""
    return period_index("ts", DAY)


def get_holdout_day(events: DataFrame) -> int:
    """Return the :func:`epoch_day` of the latest event, which is held out from training, or 0 for empty input."""
    return events.agg(F.max(epoch_day())).first()[0] or 0


def train_classifier(
    examples: DataFrame, features: Sequence[Column], label_col: str, model_path: str
) -> None:
    """Fit a logistic regression for a boolean label and save it.

    If either class is missing from the training data, the saved model predicts 0.5 for every row.
    """
    train_df = checkpoint_to_shared_dir(
        examples.select(
            _assemble_features(features), F.col(label_col).cast("double").alias("label")
        )
    )
    if train_df.select("label").distinct().count() < 2:
        zero_features = _assemble_features([F.lit(0)] * len(features))
        train_df = examples.sparkSession.range(2).select(
            zero_features, F.col("id").cast("double").alias("label")
        )
    # With few features, iteratively reweighted least squares needs a few passes where gradient methods need dozens.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=_REGULARISATION, predictionCol="score"
    )
    estimator.fit(train_df).write().overwrite().save(model_path)


def with_scores(
    df: DataFrame, features: Sequence[Column], model_path: str
) -> DataFrame:
    """Add ``score``, the positive-class probability predicted by the model saved at ``model_path``."""
    scored = GeneralizedLinearRegressionModel.load(model_path).transform(
        df.select("*", _assemble_features(features))
    )
    return scored.select(*df.columns, round_prediction(F.col("score")).alias("score"))


def round_prediction(prediction: Column) -> Column:
    """Round a prediction to remove floating-point noise caused by nondeterministic summation order across tasks."""
    return F.round(prediction, 8)


def evaluate_classifier(scored: DataFrame, label_col: str) -> DataFrame:
    """Return one row of metrics for ``score`` against a holdout label. ROC AUC is null unless both classes occur."""
    scores_and_labels = scored.select(
        "score", F.col(label_col).cast("double").alias("label")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
        scores_and_labels
    )
    return scores_and_labels.agg(
        F.count("*").alias("examples"),
        F.avg("label").alias("positive_share"),
        F.avg("score").alias("mean_score"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
    )


def write_quality_report(metrics: DataFrame, output: str) -> None:
    """Write a one-row quality report to the ``quality`` table and log it."""
    log.info(
        "quality of %s: %s",
        output,
        write_table(metrics, f"{output}/quality").first().asDict(),
    )


def _assemble_features(features: Sequence[Column]) -> Column:
    return array_to_vector(
        F.array(*(feature.cast("double") for feature in features))
    ).alias("features")
