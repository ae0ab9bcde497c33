"""Connected components of a graph of any size and diameter.

The algorithm follows Liu and Tarjan, "Simple Concurrent Connected Components Algorithms" (2022).
Each node takes its smallest neighbor as its parent. Edges to a parent are then shortcut to the
grandparent, halving every path, and all other edges move to the parents of their endpoints. The
edge count never grows, and the graph converges to one star per component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import LookupTable
from tallymill.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest node id in it.

    ``input_edges`` has two columns of node ids. Component roots are omitted from the result.
    """
    edges = _materialize_edges(input_edges, *input_edges.columns)
    while True:
        # The root of a large component ends up in most edges, so this join must handle skew.
        parents = LookupTable(_find_parents(edges), ["node"], "degree")
        if parents.table.filter("is_unsettled").isEmpty():
            return edges.toDF("node", "component")
        for endpoint in ("high", "low"):
            joined = parents.attach(edges.withColumn("node", F.col(endpoint)))
            edges = joined.select(
                *edges.columns, F.col("parent").alias(f"{endpoint}_parent")
            )
        is_parent_edge = F.col("low") == F.col("high_parent")
        new_high = F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent"))
        edges = _materialize_edges(edges, new_high, "low_parent")


def _materialize_edges(
    df: DataFrame, src: Column | str, dst: Column | str
) -> DataFrame:
    edges = df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return materialize(edges.filter(F.col("high") != F.col("low")).distinct())


def _find_parents(edges: DataFrame) -> DataFrame:
    """Find each node's parent and flag unconverged nodes. Only a star's root has degree > 1."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("parent"), F.count("*").alias("degree")
    )
    is_unconverged = (F.col("parent") < F.col("node")) & (F.col("degree") > 1)
    return nodes.withColumn("is_unsettled", is_unconverged)
