"""User segmentation with k-means on log-scaled view, cart, favourite and purchase counts."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.models.training import write_quality_report
from storepulse.sources.sinks import write_table
from storepulse.sources.storage import materialize

DEFAULT_NUM_SEGMENTS = 8

# Maps each count column to the behaviour it counts.
BEHAVIOR_BY_COUNT_COLUMN = {
    "views": "pv",
    "carts": "cart",
    "favs": "fav",
    "buys": "buy",
}

_RESTARTS = 3


def segment_shoppers(
    events: DataFrame, output: str, num_segments: int = DEFAULT_NUM_SEGMENTS
) -> DataFrame:
    """Assign every user with a timestamped event to one of up to ``num_segments`` segments, numbered from 1.

    Writes ``model``, ``users``, ``segments`` (sizes and mean counts) and ``quality`` under ``output``.
    """
    events_by_user = events.dropna(subset=["user_id", "ts"]).groupBy("user_id")
    users = materialize(
        events_by_user.agg(
            *(
                F.count_if(F.col("behavior") == behavior).alias(name)
                for name, behavior in BEHAVIOR_BY_COUNT_COLUMN.items()
            )
        )
    )
    _fit_best_kmeans(users, num_segments).write().overwrite().save(f"{output}/model")

    predictions = KMeansModel.load(f"{output}/model").transform(
        users.withColumn("features", _feature_vector())
    )
    segment = (F.col("prediction") + 1).alias("segment")
    assignments = write_table(
        predictions.select(*users.columns, segment), f"{output}/users"
    )
    means = (F.avg(name).alias(f"mean_{name}") for name in BEHAVIOR_BY_COUNT_COLUMN)
    summary = write_table(
        assignments.groupBy("segment").agg(F.count("*").alias("users"), *means),
        f"{output}/segments",
    )
    write_quality_report(
        _unexplained_variance_ratio(assignments).withColumn(
            "segments", F.lit(summary.count())
        ),
        output,
    )
    return assignments


def _fit_best_kmeans(users: DataFrame, num_segments: int) -> KMeansModel:
    """Return the lowest-cost model of several restarts. Identical users form one weighted point to shrink the input."""
    points = users.groupBy(*BEHAVIOR_BY_COUNT_COLUMN).agg(F.count("*").alias("users"))
    if users.isEmpty():
        points = users.sparkSession.range(1).select(
            *(F.lit(0).alias(name) for name in BEHAVIOR_BY_COUNT_COLUMN),
            F.lit(1).alias("users"),
        )
    points = materialize(points.orderBy(*BEHAVIOR_BY_COUNT_COLUMN)).withColumn(
        "features", _feature_vector()
    )
    # Unlike the block solver, the row solver handles fewer points than clusters.
    models = (
        KMeans(k=num_segments, weightCol="users", solver="row", seed=seed).fit(points)
        for seed in range(_RESTARTS)
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _feature_vector() -> Column:
    return array_to_vector(F.array(*map(F.log1p, BEHAVIOR_BY_COUNT_COLUMN)))


def _unexplained_variance_ratio(assignments: DataFrame) -> DataFrame:
    """Compute the within-cluster sum of squares as a fraction of the total sum of squares."""
    sum_of_squares = F.count("*") * sum(
        F.var_pop(F.log1p(name)) for name in BEHAVIOR_BY_COUNT_COLUMN
    )
    rollup = assignments.rollup("segment").agg(sum_of_squares.alias("scatter"))
    within_ss, total_ss = (
        F.sum(F.when(F.col("segment").isNull() == is_total, F.col("scatter")))
        for is_total in (False, True)
    )
    return rollup.agg(F.try_divide(within_ss, total_ss).alias("unexplained_share"))
