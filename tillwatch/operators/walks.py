"""Random walks on a directed graph, given as an edge list of ``source``, ``target`` and ``weight``.

Each iteration joins the edges with one value per node, then sums. The edges are not reshuffled
between iterations, and a hub's edges are spread over several tasks.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id, when

from tillwatch.operators.skew import SkewedRows, skew_aware_join
from tillwatch.sources.scratch import materialize, materialize_with_metrics

_STEPS_PER_TABLE = 8


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score``, with a relative error below ``tolerance``.

    The walk follows an edge with probability ``damping``; otherwise, or at a dangling node, it teleports to a
    random node. The teleport term is the same for every node and does not affect the normalized scores, so an
    iteration needs no global sum. The term is adjusted between batches to keep the total steady, which converges fastest.
    """
    if not 0 < damping < 1:
        raise ValueError(f"The damping must lie between 0 and 1, not {damping}")
    indexed_nodes = nodes.select("node", monotonically_increasing_id().alias("id"))
    indexed_nodes, graph_metrics = materialize_with_metrics(
        indexed_nodes, nodes=count("*")
    )
    if not graph_metrics["nodes"]:
        return indexed_nodes.selectExpr("node", "0D AS score")

    ranks = indexed_nodes.selectExpr("id AS node", "1D AS value")
    teleport = 1 - damping
    with SkewedRows(
        _build_indexed_transitions(indexed_nodes, edges, damping), ["source"], "target"
    ) as transitions:
        steps = _STEPS_PER_TABLE
        while steps > 0:
            prev_ranks = _propagate(transitions, ranks, steps, landing=teleport)
            next_ranks = _propagate_once(transitions, prev_ranks, prev_ranks, teleport)
            ranks, step_metrics = materialize_with_metrics(
                next_ranks.join(
                    prev_ranks.selectExpr("node", "value AS before"), "node"
                ),
                error=_error_bound(graph_metrics["nodes"], damping, teleport),
                gain=expr("avg(value - before)"),
                total=F.sum("value"),
            )
            teleport -= step_metrics["gain"]
            error_ratio = step_metrics["error"] / (tolerance / (1 + tolerance))
            steps = min(
                math.ceil(math.log(max(error_ratio, 1), 1 / damping)), _STEPS_PER_TABLE
            )
    scores = ranks.select(
        col("node").alias("id"), (col("value") / step_metrics["total"]).alias("score")
    )
    return indexed_nodes.join(scores, "id").drop("id")


def compute_reach_probability(
    edges: DataFrame, goal: str | int, max_steps: int
) -> DataFrame:
    """Compute each ``node``'s probability of reaching ``goal`` within ``max_steps``, as column ``chance``.

    Nodes that cannot reach it are omitted. An edge with a null target ends the walk.
    The goal must be the source of at least one edge.
    """
    is_goal = col("source") == goal
    forward = _transition_probabilities(
        edges.withColumn(
            "target", when(is_goal, col("source")).otherwise(col("target"))
        )
    )
    backward = materialize(
        forward.where("target IS NOT NULL").toDF("target", "source", "probability")
    )
    initial = (
        edges.where(is_goal).selectExpr("source AS node", "1D AS value").distinct()
    )
    with SkewedRows(backward, ["source"], "target") as transitions:
        return _propagate(transitions, initial, max_steps, bound=backward).selectExpr(
            "node", "least(value, 1D) AS chance"
        )


def _transition_probabilities(edges: DataFrame) -> DataFrame:
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    joined = skew_aware_join(edges, out_weights, ["source"], spread_by="target")
    return joined.selectExpr("source", "target", "weight / total AS probability")


def _build_indexed_transitions(
    numbered: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Build the damped transition probabilities between node ids.

    Nodes with no incoming edges get a zero-probability self-loop so that they appear in every iteration.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    sources = materialize(
        out_weights.join(numbered.toDF("source", "source_id"), "source")
    )
    joined = skew_aware_join(edges, sources, ["source"], spread_by="target")
    joined = skew_aware_join(
        joined,
        numbered.toDF("target", "target_id"),
        ["target"],
        spread_by="source_id",
        like=edges,
    )
    joined = joined.selectExpr("source_id", "target_id", f"{damping}D * weight / total")
    root_nodes = numbered.join(
        edges.selectExpr("target AS node").distinct(), "node", "left_anti"
    )
    return materialize(
        joined.union(root_nodes.selectExpr("id", "id", "0D")).toDF(
            "source", "target", "probability"
        )
    )


def _error_bound(nodes: int, damping: float, landing: float) -> Column:
    """Return an aggregate ``b`` such that no score's relative error exceeds ``b / (1 - b)``.

    It is computed over one iteration, from ``before`` to ``value``. If no node changes by more than some fraction
    of the teleport term ``landing``, that fraction bounds every node's relative error. This gets stricter for hubs
    as the graph grows, so they are handled separately: each adds its relative change, times the 1 / (1 - damping)
    visits that it can get between teleports. The total's relative change is added in the same way.
    """
    delta = expr("abs(value - before)")
    is_hub = col("before") > landing * math.sqrt(nodes)
    non_hub_error = F.max(when(is_hub, 0).otherwise(delta / landing))
    hub_error = F.sum(when(is_hub, delta / col("before")).otherwise(0))
    return non_hub_error + (hub_error + F.sum(delta) / F.sum("value")) / (1 - damping)


def _propagate_once(
    transitions: SkewedRows, values: DataFrame, bound: DataFrame, landing: float
) -> DataFrame:
    contribs = transitions.join(
        values.selectExpr("node AS source", "value"), bound=bound
    )
    return contribs.groupBy(expr("target AS node")).agg(
        (expr("sum(probability * value)") + landing).alias("value")
    )


def _propagate(
    transitions: SkewedRows,
    values: DataFrame,
    steps: int,
    bound: DataFrame | None = None,
    landing: float = 0.0,
) -> DataFrame:
    """Run ``steps`` iterations. Unless ``values`` covers all nodes, ``bound`` must be a materialized table that does."""
    for completed_steps in range(0, steps, _STEPS_PER_TABLE):
        checkpoint = values
        for _ in range(min(_STEPS_PER_TABLE, steps - completed_steps)):
            values = _propagate_once(
                transitions, values, checkpoint if bound is None else bound, landing
            )
        values = materialize(values)
    return values
