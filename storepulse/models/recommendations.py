"""Personalized recommendations of items that a user has not viewed yet.

A view is modelled as two choices: the user picks a category by preference, then an item by its popularity within that
category. Preferences are the user's viewed-item counts per category, smoothed towards a global prior.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.models.training import epoch_day, get_holdout_day, write_quality_report
from storepulse.operators.joins import tagged_union
from storepulse.operators.ranking import top_n
from storepulse.operators.sequences import KeyedSequences
from storepulse.plans.items import TOP_ITEMS, item_views
from storepulse.sources.sinks import write_table
from storepulse.sources.storage import materialize

# Weight of the global prior, as a pseudo-count of viewed items.
_GLOBAL_PRIOR_WEIGHT = 10

# The ``shelf`` value of the global ranking. Each item is ranked both globally and within its category.
_GLOBAL_KEY = "all"


@dataclass(frozen=True)
class TasteModel:
    """Item rankings by viewer count (``shelves``), with per-user viewed ranks (``taken``) and weights (``tastes``)."""

    shelves: DataFrame
    taken: DataFrame
    tastes: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TasteModel":
        """Load a model saved by :func:`train_preference_model`."""
        return cls(
            *(
                spark.read.parquet(f"{path}/{name}")
                for name in ("shelves", "taken", "tastes")
            )
        )

    def candidates(self, n: int) -> DataFrame:
        """Return the top ``n`` unseen items per user and ranking, as ``(user_id, shelf, item_id, score)``.

        Lower-ranked items cannot beat those ``n``, so pruning them does not change the recommendations. Unseen ranks
        are derived from the gaps between viewed ranks, which also works for a crawler that has viewed almost every item.
        """
        keys = ["user_id", "shelf"]
        sentinels = self.tastes.select(*keys, F.lit(0).alias("place"))
        viewed_ranks = self.taken.unionByName(sentinels)

        rank = F.col("place")
        nth_unseen_rank = F.col("position") - 1 + n
        gap_end = F.least(F.col("next.place") - 1, nth_unseen_rank)
        unseen_ranks = (
            KeyedSequences.of(viewed_ranks, keys, ["place"])
            .numbered("position")
            .neighbours(["place"], next=1)
            .rows()
            .where(rank < gap_end)
            .join(self.tastes, keys)
            .select(
                *keys, "weight", F.explode(F.sequence(rank + 1, gap_end)).alias("place")
            )
        )
        return unseen_ranks.join(self.shelves, ["shelf", "place"]).select(
            *keys, "item_id", (F.col("weight") * F.col("viewers")).alias("score")
        )


def train_preference_model(views: DataFrame, path: str) -> None:
    """Train on distinct ``(user_id, item_id)`` pairs with a ``category_id``, and save the model."""
    top_category = F.max(F.struct("viewers", "category_id"))["category_id"]
    item_popularity = materialize(
        views.groupBy("item_id", "category_id")
        .agg(F.count("*").alias("viewers"))
        .groupBy("item_id")
        .agg(
            F.sum("viewers").alias("viewers"),
            F.coalesce(top_category.cast("string"), F.lit("none")).alias("shelf"),
        )
        .withColumn("shelf", F.explode(F.array("shelf", F.lit(_GLOBAL_KEY))))
        .withColumn("minus_viewers", -F.col("viewers"))
    )
    ranked = (
        KeyedSequences.of(item_popularity, ["shelf"], ["minus_viewers", "item_id"])
        .numbered("place")
        .rows()
    )
    rankings = write_table(ranked.drop("minus_viewers"), f"{path}/shelves")

    # Every join here has a materialized table on one side, so Spark either broadcasts it or splits skewed partitions.
    viewed_ranks = write_table(
        views.join(rankings, "item_id").select("user_id", "shelf", "place"),
        f"{path}/taken",
    )
    viewer_totals = materialize(
        rankings.groupBy("shelf").agg(F.sum("viewers").alias("shelf_viewers"))
    )
    user_counts = viewed_ranks.groupBy("user_id", "shelf").agg(
        F.count("*").alias("seen_items")
    )
    user_weight = F.when(
        F.col("shelf") != _GLOBAL_KEY, F.col("seen_items") / F.col("shelf_viewers")
    ).otherwise(0)
    weight = user_weight + _GLOBAL_PRIOR_WEIGHT / max(views.count(), 1)
    preferences = user_counts.join(viewer_totals, "shelf").select(
        "user_id", "shelf", weight.alias("weight")
    )
    write_table(preferences, f"{path}/tastes")


def select_top_candidates(candidates: DataFrame, n: int) -> DataFrame:
    """Return each user's ``n`` highest-scoring items, as ``(user_id, row_num, item_id)``."""
    scored = candidates.groupBy("user_id", "item_id").agg(F.max("score").alias("score"))
    return top_n(scored, ["user_id"], [F.desc("score"), "item_id"], n).select(
        "user_id", "row_num", "item_id"
    )


def recommend_items(events: DataFrame, output: str, n: int = TOP_ITEMS) -> DataFrame:
    """Generate recommendations from all days but the last, and evaluate their hit rate on the last day.

    Writes ``model``, ``recommendations`` and ``quality`` under ``output``, and returns the recommendations.
    """
    views = (
        item_views(events)
        .where(F.col("user_id").isNotNull())
        .withColumn("day", epoch_day())
    )
    is_training = F.col("day") < get_holdout_day(views)
    first_views = views.groupBy("user_id", "item_id").agg(
        F.min("day").alias("day"),
        F.min(F.when(is_training, F.col("category_id"))).alias("category_id"),
    )
    first_views = materialize(first_views)
    train_preference_model(first_views.where(is_training), f"{output}/model")
    candidates = materialize(
        TasteModel.load(events.sparkSession, f"{output}/model").candidates(n)
    )
    recommendations = write_table(
        select_top_candidates(candidates, n), f"{output}/recommendations"
    )
    holdout_views = first_views.where(~is_training)
    baseline = candidates.where(F.col("shelf") == _GLOBAL_KEY)
    write_quality_report(
        _compute_hit_rates(
            holdout_views, hit_share=recommendations, most_viewed_hit_share=baseline
        ),
        output,
    )
    return recommendations


def _compute_hit_rates(
    holdout_views: DataFrame, **recommendations: DataFrame
) -> DataFrame:
    """Compute each recommendation set's hit rate among users with both a recommendation and a holdout view."""
    join_keys = ["user_id", "item_id"]
    recommended = tagged_union(
        **{name: df.select(*join_keys) for name, df in recommendations.items()}
    )
    is_hit = F.col("day").isNotNull()
    return (
        recommended.join(holdout_views.select("user_id").distinct(), "user_id")
        .join(holdout_views, join_keys, "left")
        .groupBy("user_id")
        .agg(
            *(
                F.max((is_hit & (F.col("side") == name)).cast("int")).alias(name)
                for name in recommendations
            )
        )
        .agg(
            F.count("*").alias("users"),
            *(F.avg(name).alias(name) for name in recommendations),
        )
    )
