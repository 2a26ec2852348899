"""Analyze the bipartite graph of accounts and IP addresses linked by login events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, expr

from tillwatch.operators.graphs import connected_components, bipartite_bfs
from tillwatch.operators.skew import skew_aware_join
from tillwatch.plans.logins.address_model import get_latest_verdicts
from tillwatch.plans.logins.alerts import IS_FAILURE, IS_SUCCESS
from tillwatch.sources.scratch import materialize

_HAS_USER_AND_IP = "user_id IS NOT NULL AND ip IS NOT NULL"


def find_attack_rings(logins: DataFrame) -> DataFrame:
    """Return each (user, IP) pair whose login attempts all failed, with its attack ring (connected component).

    Pairs that share a user or an IP belong to the same ring, identified by its minimum user ID.
    Each IP's users are connected to its minimum user ID rather than pairwise.
    """
    attempts = logins.where(
        f"{_HAS_USER_AND_IP} AND ({IS_FAILURE} OR {IS_SUCCESS})"
    ).groupBy("user_id", "ip")
    failed_links = materialize(
        attempts.agg(expr(f"every({IS_FAILURE}) AS hostile"))
        .where("hostile")
        .drop("hostile")
    )
    min_user_per_ip = failed_links.groupBy("ip").agg(F.min("user_id").alias("b"))
    edges = skew_aware_join(
        failed_links, min_user_per_ip, ["ip"], spread_by="user_id"
    ).withColumnRenamed("user_id", "a")
    ring_links = skew_aware_join(
        failed_links,
        connected_components(edges).toDF("user_id", "ring_id"),
        ["user_id"],
        "left",
        spread_by="ip",
    )
    ring_links = materialize(
        ring_links.withColumn("ring_id", coalesce("ring_id", "user_id"))
    )
    ring_sizes = ring_links.groupBy("ring_id").agg(
        count_distinct("user_id").alias("ring_users"),
        count_distinct("ip").alias("ring_ips"),
    )
    links_with_sizes = skew_aware_join(
        ring_links, ring_sizes, ["ring_id"], spread_by="struct(user_id, ip)"
    )
    return links_with_sizes.select("user_id", "ip", "ring_id", "ring_users", "ring_ips")


def compute_risk_distances(logins: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each account's distance from an IP labeled malicious, in shared-IP hops over successful logins."""
    edges = logins.where(f"{_HAS_USER_AND_IP} AND {IS_SUCCESS}")
    return bipartite_bfs(
        edges, "user_id", "ip", get_latest_verdicts(reviews).where("verdict")
    )
