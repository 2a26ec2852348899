"""Connected components and distances. Each iteration is materialized, so executor loss recomputes at most one."""

from functools import reduce
from itertools import count, cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from tillwatch.functions.columns import count_where
from tillwatch.operators.skew import SkewedRows, skew_aware_join
from tillwatch.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of edges ``a``-``b`` to the smallest node in its ``component``, which itself gets no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which take a logarithmic number of iterations even on long chains.
    """
    links = materialize(
        edges.where("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    unchanged_steps = 0
    for step in cycle((_large_star, _small_star)):
        relinked = (
            step(links).groupBy("high", "low").agg(bool_or("moved").alias("moved"))
        )
        links, metrics = materialize_with_metrics(relinked, moved=count_where("moved"))
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
        if unchanged_steps == 2:
            return links.selectExpr("high AS node", "low AS component")


def _with_min_neighbour(links: DataFrame, join_key: str, salt_col: str) -> DataFrame:
    min_neighbours = links.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )
    return skew_aware_join(
        links.select("high", "low"),
        min_neighbours,
        [join_key],
        "left",
        spread_by=salt_col,
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    return _with_min_neighbour(links, "low", "high").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return _with_min_neighbour(links, "high", "low").selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low", "low <> lowest AS moved"
    )


def bipartite_bfs(
    links: DataFrame, member_col: str, hub_col: str, source_hubs: DataFrame
) -> DataFrame:
    """Run a breadth-first search over ``links`` between members and hubs, starting from ``source_hubs``.

    Members of a source hub have ``distance`` 1, and each hop through a shared hub adds 1. Unreachable members
    are omitted. A new level can only overlap the previous two, so earlier levels are never rescanned.
    """
    links = materialize(links.select(member_col, hub_col).distinct())
    levels: list[DataFrame] = []
    hubs = source_hubs.select(hub_col)
    with SkewedRows(links, [hub_col], member_col) as by_hub, SkewedRows(
        links, [member_col], hub_col
    ) as by_member:
        for distance in count(1):
            reached = by_hub.join(hubs, "left_semi").selectExpr(
                member_col, f"{distance}L AS distance"
            )
            recent_levels = reduce(DataFrame.union, levels[-2:], reached)
            distances = recent_levels.groupBy(member_col).agg(
                F.min("distance").alias("distance")
            )
            frontier, metrics = materialize_with_metrics(
                distances.where(f"distance = {distance}"), members=F.count("*")
            )
            if not metrics["members"]:
                return reduce(DataFrame.union, levels, frontier)
            levels.append(frontier)
            hubs = (
                by_member.join(frontier.select(member_col), "left_semi")
                .select(hub_col)
                .distinct()
            )
