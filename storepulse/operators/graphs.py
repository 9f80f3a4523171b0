"""Connected components and PageRank as iterative joins. Lineage is truncated with reliable checkpoints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.operators.skew import build_hot_key_filter, lookup_join, salted_join
from storepulse.sources.storage import checkpoint_to_shared_dir

_WALK_STEPS_PER_CHECKPOINT = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected edges ``(a, b)`` with the smallest node in its component.

    Returns ``(node, component)``. Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), until the edges form a star forest. Long paths shrink geometrically,
    and no step collects all of a node's neighbours in one task.
    """
    oriented_edges = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    ).distinct()
    oriented_edges = checkpoint_to_shared_dir(oriented_edges)
    nodes = oriented_edges.select(
        F.explode(F.array("high", "low")).alias("node")
    ).distinct()
    oriented_edges = oriented_edges.where(F.col("high") != F.col("low"))
    while not _is_star_forest(oriented_edges):
        oriented_edges = checkpoint_to_shared_dir(
            _small_star(_large_star(oriented_edges))
        )
    labelled = nodes.join(oriented_edges, F.col("node") == F.col("high"), "left")
    return labelled.select("node", F.coalesce("low", "node").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of every edge with that endpoint's smallest neighbour, if that is smaller."""
    joined = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), ["low"], "left"
    )
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and all its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _min_neighbours(edges), ["high"])
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute PageRank for distinct ``node`` values over ``(source, target, weight)`` edges. Scores sum to 1.

    The random walk follows an edge with probability ``damping`` and otherwise teleports to a random node; dangling
    nodes always teleport. Iterates until the L1 change in scores between two checkpoints is below ``tolerance``.
    The teleport mass is recomputed only at each checkpoint, which preserves the fixed point and lets the iterations
    in between run as one query.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    out_weights = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("outflow")
    )
    teleport_prob = (
        F.when(F.col("outflow").isNull(), 1.0)
        .otherwise(1 - damping)
        .alias("jump_chance")
    )
    scores = checkpoint_to_shared_dir(
        nodes.join(out_weights, "node", "left").select(
            "node",
            teleport_prob,
            F.lit(1.0).alias("score"),
            F.lit(0.0).alias("previous"),
        )
    )

    # Scores are scaled so that every node receives a teleport mass of exactly 1, added through a self-loop row.
    edge_transitions = lookup_join(
        edges.withColumnRenamed("source", "node"), out_weights, ["node"]
    ).select(
        "node",
        "target",
        (damping * F.col("weight") / F.col("outflow")).alias("chance"),
        F.lit(0.0).alias("jumped"),
    )
    transitions = checkpoint_to_shared_dir(
        edge_transitions.union(scores.select("node", "node", F.lit(0.0), F.lit(1.0)))
    )
    is_hot_key = build_hot_key_filter(transitions, ["node"])

    while True:
        total_score, teleport_mass_per_node, l1_delta = scores.agg(
            F.sum("score"),
            F.avg(F.col("score") * F.col("jump_chance")),
            F.sum(F.abs(F.col("score") - F.col("previous"))),
        ).first()
        if total_score is None or l1_delta < tolerance * total_score:
            return scores.select(
                "node", (F.col("score") / F.lit(total_score)).alias("score")
            )
        scaled_scores = scores.select(
            "node",
            "jump_chance",
            (F.col("score") / teleport_mass_per_node).alias("score"),
        )
        new_scores = scaled_scores
        for _ in range(_WALK_STEPS_PER_CHECKPOINT):
            new_scores = _page_rank_step(new_scores, transitions, is_hot_key)
        scores = checkpoint_to_shared_dir(
            new_scores.join(
                scaled_scores.withColumnRenamed("score", "previous"), "node"
            )
        )


def _page_rank_step(
    scores: DataFrame, transitions: DataFrame, is_hot_key: Column | None
) -> DataFrame:
    incoming_score = F.sum(F.col("score") * F.col("chance") + F.col("jumped"))
    scored_transitions = salted_join(transitions, scores, ["node"], is_hot_key)
    return scored_transitions.groupBy(F.col("target").alias("node")).agg(
        incoming_score.alias("score")
    )
