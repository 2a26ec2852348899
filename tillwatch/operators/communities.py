"""Community detection on weighted graphs, merging neighbours and moving nodes until modularity stops improving."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from tillwatch.operators.skew import skew_aware_join
from tillwatch.operators.timeline import Timeline, total
from tillwatch.sources.scratch import materialize, materialize_with_metrics

_EPSILON = 1e-12


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` to a ``community``, labelled by its smallest node.

    ``edges`` is undirected and has columns ``a``, ``b`` and ``weight``. Every node starts in its own
    community. Each iteration merges many communities into a neighbour and contracts the graph, so later
    iterations process far fewer rows. Once no merge improves modularity, individual nodes move to their
    best community, which corrects early merges made on little evidence.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, a, b, b, a) AS (a, b)", "CAST(weight AS double)"
    )
    stored_edges, edge_metrics = materialize_with_metrics(
        symmetric_edges, weight=F.sum("weight")
    )
    original_graph = graph = stored_edges.withColumn(
        "weight", col("weight") / (edge_metrics["weight"] or 1)
    )
    members = materialize(
        original_graph.selectExpr("a AS node", "a AS community").distinct()
    )
    while True:
        merges, merge_metrics = materialize_with_metrics(
            _select_merges(graph), gain=F.sum("gain")
        )
        if not merge_metrics["gain"]:
            break
        label_mapping = merges.select("a", "b")
        members = materialize(_relabel(members, label_mapping, "community", "node"))
        contracted = _relabel(
            _relabel(graph, label_mapping, "a", "b"),
            label_mapping,
            "b",
            "a",
            like=graph,
        )
        graph = materialize(
            contracted.groupBy("a", "b").agg(F.sum("weight").alias("weight"))
        )

    members = _move_nodes(original_graph, members.select("node", "community"))
    labels = members.groupBy("community").agg(F.min("node").alias("smallest"))
    return skew_aware_join(members, labels, ["community"], spread_by="node").selectExpr(
        "node", "smallest AS community"
    )


def _move_nodes(graph: DataFrame, members: DataFrame) -> DataFrame:
    """Move nodes in parallel. If modularity does not improve, discard the moves and halve the fraction moved."""
    proposals, metrics = _propose_moves(graph, members)
    move_fraction = 1.0
    for attempt in count():
        if metrics["movers"] * move_fraction < 1:
            return proposals.select("node", "community")
        is_sampled = (
            f"pmod(xxhash64(node, {attempt}), {2**52}) < {move_fraction * 2**52}"
        )
        new_members = proposals.selectExpr(
            "node", f"if({is_sampled}, target, community) AS community"
        )
        new_proposals, new_metrics = _propose_moves(graph, new_members)
        if new_metrics["modularity"] > metrics["modularity"] + _EPSILON:
            proposals, metrics = new_proposals, new_metrics
        else:
            move_fraction /= 2


def _propose_moves(graph: DataFrame, members: DataFrame) -> tuple[DataFrame, dict]:
    """Return each node's ``community`` and best ``target``, plus the ``modularity`` and ``movers`` count metrics."""
    target_edges = skew_aware_join(
        graph, members.toDF("b", "target"), ["b"], spread_by="a"
    ).selectExpr(
        "a AS node", "target", "if(a = b, 0, weight) AS tie", "weight AS volume"
    )
    own_community = members.selectExpr(
        "node", "community AS target", "0D AS tie", "0D AS volume"
    )
    weights = materialize(
        target_edges.union(own_community)
        .groupBy("node", "target")
        .agg(*map(_sum_column, ["tie", "volume"]))
    )
    nodes = materialize(
        members.join(weights.groupBy("node").agg(_sum_column("volume")), "node")
    )
    community_volumes = nodes.groupBy(col("community").alias("target")).agg(
        F.sum("volume").alias("size")
    )
    candidates = skew_aware_join(
        weights.drop("volume"), nodes, ["node"], spread_by="target"
    )
    candidates = skew_aware_join(
        candidates, community_volumes, ["target"], spread_by="node", like=weights
    )
    gain_sql = "tie - volume * size + if(target = community, volume * volume, 0)"
    best_moves = candidates.groupBy("node", "community").agg(
        expr(
            f"max_by(target, struct({gain_sql}, target = community, target)) AS target"
        ),
        expr("sum(if(target = community, tie - volume * size, 0)) AS part"),
    )
    return materialize_with_metrics(
        best_moves,
        modularity=F.sum("part"),
        movers=expr("count_if(target <> community)"),
    )


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)


def _compute_volumes(graph: DataFrame) -> DataFrame:
    return graph.groupBy("a").agg(F.sum("weight").alias("volume"))


def _select_merges(graph: DataFrame) -> DataFrame:
    """Select this iteration's merges of community ``a`` into ``b``, with a lower bound on each one's ``gain``.

    Each community proposes merging into the neighbour with the highest modularity gain, if that neighbour
    is larger. A community with no proposal of its own accepts incoming ones, most strongly connected
    first, while their gain stays positive given the earlier merges. Without this limit, the whole graph
    would collapse into a hub's community.
    """
    volumes = _compute_volumes(graph)
    with_volumes = skew_aware_join(
        graph.where("a <> b"), volumes.toDF("a", "volume_a"), ["a"], spread_by="b"
    )
    with_volumes = skew_aware_join(
        with_volumes, volumes.toDF("b", "volume_b"), ["b"], spread_by="a", like=graph
    )
    # Break ties by hash. Breaking them by ID would block a whole chain of merges on its last node.
    candidates = with_volumes.selectExpr(
        "*", "weight - volume_a * volume_b AS surplus", "xxhash64(b) AS lot"
    )
    best_target_expr = expr(
        "max(struct(surplus, volume_b, lot, b, volume_a, weight)) AS choice"
    )
    best_targets = (
        candidates.where("surplus > 0")
        .groupBy("a")
        .agg(best_target_expr)
        .select("a", "choice.*")
    )
    proposals = materialize(
        best_targets.where(
            "volume_b > volume_a OR (volume_b = volume_a AND lot > xxhash64(a))"
        )
    )

    timeline = Timeline.of(
        proposals.selectExpr("*", "volume_a / weight AS looseness"),
        ["b"],
        ["looseness", "a"],
    )
    gain_sql = "2 * (weight - volume_a * (volume_b + coalesce(ahead, 0))) AS gain"
    accepted = (
        timeline.before(ahead=total("volume_a"))
        .rows.selectExpr("a", "b", gain_sql)
        .where("gain > 0")
    )
    return skew_aware_join(
        accepted,
        proposals.selectExpr("a AS b"),
        ["b"],
        "left_anti",
        spread_by="a",
        like=proposals,
    )


def _relabel(
    df: DataFrame,
    label_mapping: DataFrame,
    column: str,
    spread_by: str,
    like: DataFrame | None = None,
) -> DataFrame:
    joined = skew_aware_join(
        df, label_mapping.toDF(column, "joins"), [column], "left", spread_by, like
    )
    return joined.withColumn(column, coalesce("joins", column)).drop("joins")
