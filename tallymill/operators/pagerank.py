"""PageRank on a weighted directed graph (Page et al., 1999)."""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.scratch import materialize


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    checkpoint_steps: int = 8,
) -> DataFrame:
    """Return each ``node`` with its ``outgoing`` and ``incoming`` weight and PageRank ``score``.

    ``edges`` has ``source`` and ``target`` IDs and a positive ``weight``. The random walk follows
    an edge with probability ``damping``. Otherwise, or at a dangling node, it teleports to a random
    node. Iteration stops when a step's relative L1 change in scores is below ``tolerance``.

    Teleportation is uniform, so it only scales the scores and can be held constant. This lets
    ``checkpoint_steps`` iterations run in one query plan. The limit is then extrapolated from
    their materialized score history.
    """
    edges = materialize(edges.select("source", "target", "weight"))
    is_source = F.col("end") == "source"
    score = F.col("score")
    nodes = materialize(
        edges.unpivot("weight", ["source", "target"], "end", "node")
        .groupBy("node")
        .agg(
            F.sum(F.when(is_source, F.col("weight")).otherwise(0)).alias("outgoing"),
            F.sum(F.when(~is_source, F.col("weight")).otherwise(0)).alias("incoming"),
        )
    )
    probability = (damping * F.col("weight") / F.col("outgoing")).alias("chance")
    out_edges = edges.withColumnRenamed("source", "node").join(nodes, "node")
    # Zero-probability self-loops keep every node in the output and carry its score history forward.
    self_loops = nodes.select("node", "node", F.lit(0.0))
    transitions = materialize(
        out_edges.select("node", "target", probability).union(self_loops)
    )

    scores = nodes.withColumn("score", F.lit(1.0))
    delta_bound = np.inf
    extrapolate = True
    while True:
        history = scores.select("node", F.array(score).alias("course"))
        for _ in range(checkpoint_steps):
            history = _power_iteration_step(history, transitions, 1 - damping)
        history = materialize(history)

        latest, previous = (F.element_at("course", index) for index in (-1, -2))
        total, delta = history.agg(
            F.sum(latest), F.sum(F.abs(latest - previous))
        ).first()
        if total is None or delta < tolerance * total:
            return nodes.join(
                history.select("node", (latest / F.lit(total)).alias("score")), "node"
            )

        # Plain power iteration guarantees this rate, so fall back to it if extrapolation is slower.
        extrapolate = extrapolate and delta <= delta_bound
        delta_bound = delta * damping**checkpoint_steps
        weights = (
            _extrapolation_weights(history, checkpoint_steps) if extrapolate else [1.0]
        )
        terms = [
            F.element_at("course", -i) * w for i, w in enumerate(weights[::-1], start=1)
        ]
        scores = history.withColumn("score", reduce(add, terms))


def _power_iteration_step(
    history: DataFrame, transitions: DataFrame, teleport: float
) -> DataFrame:
    incoming_score = F.sum(F.element_at("course", -1) * F.col("chance"))
    scores = F.first(
        F.when(F.col("node") == F.col("target"), F.col("course")), ignorenulls=True
    )
    by_target = history.join(transitions, "node").groupBy(F.col("target").alias("node"))
    return by_target.agg(
        F.array_append(scores, incoming_score + teleport).alias("course")
    )


def _extrapolation_weights(history: DataFrame, steps: int) -> list[float]:
    """Compute iteration weights that minimize the residual (reduced rank extrapolation)."""
    deltas = F.expr(
        f"transform(slice(course, 2, {steps}), (score, step) -> score - course[step])"
    )
    outer = F.expr(
        "flatten(transform(changes, one -> transform(changes, other -> one * other)))"
    )
    products = history.select(deltas.alias("changes")).select(F.posexplode(outer))
    sums = products.groupBy("pos").agg(F.sum("col").alias("sum"))
    flat_gram = sums.agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"]
    ).first()[0]

    gram = np.reshape(flat_gram, (steps, steps))
    norms = np.sqrt(gram.diagonal())
    regularized = gram / np.outer(norms, norms) + 1e-13 * np.eye(steps)
    weights = np.linalg.solve(regularized, 1 / norms) / norms
    return (weights / weights.sum()).tolist()
