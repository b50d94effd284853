"""Iterative graph algorithms. Edges have the columns `source` and `target`.

Iterations are checkpointed to shared storage, which truncates lineage and limits recomputation
after an executor failure to a few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tunelake.functions.events import total
from tunelake.operators.frames import union_all
from tunelake.operators.skew import with_group_aggregate
from tunelake.session import IterationCheckpointer, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node of its `component`. These root nodes have no row of their own.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The number of edges never grows, and a chain of n nodes takes
    about log n steps.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession, "components")
    edges = checkpointer.store(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = checkpointer.store(_small_star(checkpointer.store(_large_star(edges))))
    return edges.toDF("node", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger to the smaller node, dropping self-loops and duplicates."""
    oriented = edges.select(
        greatest("source", "target"), least("source", "target")
    ).toDF("source", "target")
    return oriented.filter(col("source") != col("target")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf pointing to one root, or a root with no outgoing edges."""
    endpoints = edges.select(posexplode(array("source", "target")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), bool_or(col("end") == 0).alias("points")
    )
    return degrees.filter(col("points") & (col("edges") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = union_all([edges, edges.toDF("target", "source")])
    with_min = with_group_aggregate(
        symmetric_edges, ["target"], ["source"], "least", F.min, "source"
    )
    larger_neighbours = with_min.filter(col("source") > col("target"))
    return larger_neighbours.select(
        "source", least("least", "target").alias("target")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_aggregate(
        edges, ["source"], ["target"], "least", F.min, "target"
    )
    return _canonicalize_edges(
        with_min.select(explode(array("source", "target")), "least").toDF(
            "source", "target"
        )
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each `node` after `steps` iterations over edges with a `weight`.

    Dangling nodes (no outgoing edges) distribute their score over all nodes, so the scores sum to 1.
    """
    transitions = _normalize_edge_weights(edges).withColumnRenamed("source", "node")
    flagged = union_all(
        [nodes.select("node"), transitions.select("node", lit(True).alias("has_edges"))]
    )
    initial_scores = flagged.groupBy("node").agg(
        F.max("has_edges").alias("has_edges"), lit(0.0).alias("inflow")
    )

    # A score is `base_score + inflow`. The uniform term `base_score` is a scalar, so it needs no join.
    checkpointer = IterationCheckpointer(nodes.sparkSession, "scores")
    is_dangling = col("has_edges").isNull()
    scores = checkpointer.store(
        initial_scores, nodes=count("*"), dead_ends=count_if(is_dangling)
    )
    num_nodes = max(checkpointer.metrics["nodes"], 1)
    num_dangling = checkpointer.metrics["dead_ends"]
    base_score, dangling_inflow = 1 / num_nodes, 0.0
    for _ in range(steps):
        contribution = damping * col("share") * (col("inflow") + base_score)
        inflows = transitions.join(scores, "node").select(
            col("target").alias("node"), contribution.alias("inflow")
        )
        next_scores = (
            union_all([scores.drop("inflow"), inflows])
            .groupBy("node")
            .agg(F.max("has_edges").alias("has_edges"), total("inflow").alias("inflow"))
        )
        base_score = (
            1 - damping + damping * (dangling_inflow + num_dangling * base_score)
        ) / num_nodes
        scores = checkpointer.store(
            next_scores, stranded=total(when(is_dangling, col("inflow")))
        )
        dangling_inflow = checkpointer.metrics["stranded"]
    return scores.select("node", (col("inflow") + base_score).alias("score"))


def _normalize_edge_weights(edges: DataFrame) -> DataFrame:
    """Compute each edge's `share` of its source's total outgoing weight.

    The result is materialized so that AQE can split the edges of high-degree nodes in downstream joins.
    """
    weighted = with_group_aggregate(
        edges, ["source"], ["target"], "weight_out", F.sum, "weight"
    )
    share = (col("weight") / col("weight_out")).alias("share")
    return materialize(weighted.select("source", "target", share), "shares")


def compute_hitting_probabilities(
    edges: DataFrame, goal: str, tolerance: float = 1e-10, steps_per_round: int = 4
) -> DataFrame:
    """Compute the probability (`chance`) that a random walk from each `source` reaches `goal` before terminating.

    States are strings, edges have a `weight`, and a null target terminates the walk. Every target must
    also be a source, and termination must be reachable from every state.

    Each round extends all walks by `steps_per_round` steps. Of the walks absorbed in a round, some fraction
    reaches the goal. Later rounds only average these fractions over states, so their minimum and maximum bound
    the hitting probability of the `undecided` walks. The bounds converge long before all walks are absorbed.
    """
    # Self-loops don't affect hitting probabilities, and dropping them makes walks terminate much sooner.
    transitions = _normalize_edge_weights(
        edges.filter(~col("source").eqNullSafe(col("target")))
    )
    checkpointer = IterationCheckpointer(edges.sparkSession, "chances")
    is_goal = col("source") == goal
    hit_prob = col("chance")
    undecided = col("undecided")
    step_aggs = (
        when(is_goal, 1.0).otherwise(total(col("share") * hit_prob)).alias("chance"),
        when(is_goal, 0.0)
        .otherwise(total(col("share") * undecided))
        .alias("undecided"),
    )
    absorbed = col("undecided_before") - undecided
    hit_rate = when(
        absorbed > 0,
        least(greatest(hit_prob - col("chance_before"), lit(0)) / absorbed, lit(1)),
    )

    walks = transitions.select(
        "source", is_goal.cast("double"), (~is_goal).cast("double")
    ).distinct()
    while True:
        previous = walks.toDF("source", "chance_before", "undecided_before")
        for _ in range(steps_per_round):
            successors = transitions.join(
                walks.toDF("target", "chance", "undecided"), "target", "left"
            )
            walks = successors.groupBy("source").agg(*step_aggs)
        stored = checkpointer.store(
            walks.join(previous, "source"),
            rest=F.max(undecided),
            low=F.min(hit_rate),
            high=F.max(hit_rate),
        )
        walks = stored.select("source", hit_prob, undecided)
        residual, min_rate, max_rate = (
            checkpointer.metrics[name] or 0.0 for name in ("rest", "low", "high")
        )
        if residual * (max_rate - min_rate) <= tolerance:
            return walks.select(
                "source",
                least(hit_prob + undecided * min_rate, lit(1.0)).alias("chance"),
            )
