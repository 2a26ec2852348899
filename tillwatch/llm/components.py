"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected components in MapReduce and beyond" (2014). Both steps preserve
connectivity and never increase the edge count. Adjacency lists are never collected: each node's
minimum neighbour is aggregated and joined back, with salting for high-degree nodes.
"""

from collections.abc import Callable
from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillwatch.operators.skew import skew_aware_join
from tillwatch.sources.scratch import materialize, materialize_with_metrics


def star_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum node id of its connected component as ``component``.

    The minimum node itself is omitted. ``edges_df`` has two columns of node ids. Duplicate edges, self-loops
    and edges with a null endpoint are ignored. Every iteration is materialized in the checkpoint directory.
    """
    oriented = (
        edges_df.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges = materialize(oriented.distinct())
    for step in cycle([_large_star, _small_star]):
        endpoints = edges.selectExpr(
            "stack(2, high, low, low, NULL) AS (node, smaller)"
        )
        nodes = endpoints.groupBy("node").agg(
            F.min("smaller").alias("component"), count("*").alias("degree")
        )
        # The graph has converged to stars once every node with a smaller neighbour has degree 1.
        minima, metrics = materialize_with_metrics(
            nodes.where("component IS NOT NULL"), unsettled=count_if(col("degree") > 1)
        )
        if not metrics["unsettled"]:
            return minima.drop("degree")
        edges = materialize(step(edges, minima.drop("degree")).distinct())


def _large_star(edges: DataFrame, minima: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = skew_aware_join(
        edges,
        minima.withColumnRenamed("node", "low"),
        ["low"],
        "left",
        spread_by="high",
    )
    return joined.selectExpr("high", "coalesce(component, low) AS low")


def _small_star(edges: DataFrame, minima: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_aware_join(
        edges, minima.withColumnRenamed("node", "high"), ["high"], spread_by="low"
    )
    return joined.selectExpr(
        "if(low = component, high, low) AS high", "component AS low"
    )


def find_local_roots(
    members: np.ndarray, are_linked: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Map each of a task's ``members`` to the first member of its connected component.

    ``are_linked`` compares one member against many. Visited members are not searched for again, so a
    group of duplicates takes a single call and the result is only a spanning forest.
    """
    roots = members.copy()
    unvisited = np.arange(len(members))
    while len(unvisited) > 1:
        root = members[unvisited[0]]
        unvisited = unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_linked = are_linked(frontier.pop(), members[unvisited])
            neighbours = unvisited[is_linked]
            unvisited = unvisited[~is_linked]
            roots[neighbours] = root
            frontier += members[neighbours].tolist()
    return roots
