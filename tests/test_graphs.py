"""Tests comparing graph, similarity and clustering operators with brute-force results on adversarial inputs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.support import at, create_dataframe, collect_sorted_rows
from tillwatch.operators import walks
from tillwatch.operators.communities import find_communities
from tillwatch.operators.graphs import connected_components, bipartite_bfs
from tillwatch.operators.similarity import find_similar_sets
from tillwatch.operators.skew import SkewedRows
from tillwatch.operators.walks import compute_reach_probability, page_rank
from tillwatch.plans.shop import recommendations

EDGES_SCHEMA = "source string, target string, weight bigint"


def test_connected_components_on_long_shuffled_chain_and_star(spark, no_broadcasts):
    chain = random.Random(0).sample(range(-20, 40), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (500, 500),
    ]
    expected = [(node, -20) for node in range(-19, 40)] + [
        (node, 100) for node in [*range(101, 300), 999]
    ]
    assert (
        collect_sorted_rows(
            connected_components(create_dataframe(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )


def test_bipartite_bfs_distances_on_cycle(spark, no_broadcasts):
    cycle_edges = [
        (user, f"ip{(user + step) % 7}") for user in range(7) for step in (0, 1)
    ]
    edges_df = create_dataframe(
        spark, [*cycle_edges, *cycle_edges, (8, "apart")], "user bigint, ip string"
    )
    distances_df = bipartite_bfs(
        edges_df,
        "user",
        "ip",
        create_dataframe(spark, [("ip0",), ("unknown",)], "ip string"),
    )
    assert collect_sorted_rows(distances_df) == list(enumerate([1, 2, 3, 4, 3, 2, 1]))


def test_page_rank_with_dangling_and_isolated_nodes(spark, no_broadcasts):
    nodes_df = create_dataframe(spark, [("a",), ("b",), ("c",)], "node string")
    scores = dict(
        collect_sorted_rows(
            page_rank(nodes_df, create_dataframe(spark, [("a", "b", 3)], EDGES_SCHEMA))
        )
    )
    assert scores == pytest.approx(
        {"a": 1 / 3.85, "b": 1.85 / 3.85, "c": 1 / 3.85}, rel=0.001
    )


def test_page_rank_handles_hub_and_rank_sink_without_joining_teleport_edges(
    spark, monkeypatch
):
    join_input_counts = []

    def record_row_count(df, *args):
        join_input_counts.append(df.count())
        return SkewedRows(df, *args)

    monkeypatch.setattr(walks, "SkewedRows", record_row_count)
    edges = [(0, leaf, leaf) for leaf in range(1, 198)] + [
        (leaf, 0, 1) for leaf in range(1, 150)
    ]
    edges += [(7, 198, 2), (198, 199, 1), (199, 198, 1)]
    weights = np.zeros((200, 200))
    for source, target, weight in edges:
        weights[target, source] = weight
    exact_scores = np.linalg.solve(
        np.eye(200) - 0.85 * weights / weights.sum(axis=0).clip(1), np.ones(200)
    )
    ranks_df = page_rank(
        spark.range(200).toDF("node"),
        create_dataframe(spark, edges, "source bigint, target bigint, weight bigint"),
    )
    np.testing.assert_allclose(
        [score for _, score in collect_sorted_rows(ranks_df)],
        exact_scores / exact_scores.sum(),
        rtol=0.001,
    )
    assert join_input_counts == [len(edges)]


def test_reach_probability_respects_step_limit(spark):
    edges = [
        ("far", "a", 1),
        ("a", "a", 1),
        ("a", "goal", 1),
        ("a", None, 2),
        ("goal", "far", 5),
    ]
    probabilities_df = compute_reach_probability(
        create_dataframe(spark, edges, EDGES_SCHEMA), "goal", 2
    )
    assert dict(collect_sorted_rows(probabilities_df)) == {
        "a": 5 / 16,
        "far": 1 / 4,
        "goal": 1,
    }


def test_communities_sharing_a_hub_are_not_merged(spark, no_broadcasts):
    cliques = [range(start, start + 5) for start in (10, 20, 30, 40)]
    edges = [(a, b, 2) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(node, 99, 2) for clique in cliques for node in clique]
    community_by_node = dict(
        collect_sorted_rows(
            find_communities(
                create_dataframe(spark, edges, "a bigint, b bigint, weight bigint")
            )
        )
    )
    assert [{community_by_node[node] for node in clique} for clique in cliques] == [
        {10},
        {20},
        {30},
        {40},
    ]


def test_equal_weight_chain_splits_into_contiguous_communities(spark):
    chain_df = create_dataframe(
        spark,
        [(node, node + 1, 2) for node in range(99)],
        "a bigint, b bigint, weight bigint",
    )
    communities = [
        community for _, community in collect_sorted_rows(find_communities(chain_df))
    ]
    assert communities == sorted(communities)
    assert 5 <= len(set(communities)) <= 20


@pytest.mark.parametrize("threshold", [0.4, 0.75])
def test_similar_sets_match_brute_force_jaccard(spark, no_broadcasts, threshold):
    rng = random.Random(2)
    sets = [
        {-1, *rng.sample(range(pool_size), rng.randrange(1, pool_size))}
        for pool_size in (8, 30, 60)
        for _ in range(40)
    ]
    expected = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if min(len(left), len(right)) >= 3
        and len(left & right) / len(left | right) >= threshold
    ]
    rows = [
        (set_id, member)
        for set_id, members in enumerate(sets)
        for member in [*members, -1, None]
    ]
    assert (
        collect_sorted_rows(
            find_similar_sets(
                create_dataframe(spark, rows, "set_id bigint, member bigint"),
                threshold,
                3,
            )
        )
        == expected
    )


def test_recommends_top_scoring_unseen_items(spark, no_broadcasts, tmp_path):
    rng = random.Random(3)
    model_path = str(tmp_path / "model")
    seen_by_user = {
        user: set(rng.sample(range(30), size))
        for user, size in enumerate([1, 2, 5, 9, 14, 25, 30] * 3)
    }
    rows = [
        (0, user, item, item % 4 or None, "pv", at(0))
        for user, items in seen_by_user.items()
        for item in items
    ]
    recommendations.train(
        create_dataframe(spark, rows + rows[:9], "behaviors"), model_path
    )

    item_popularity_df, user_preferences_df = (
        spark.read.parquet(f"{model_path}/{name}") for name in ("shelves", "tastes")
    )
    candidates = collect_sorted_rows(
        item_popularity_df.join(user_preferences_df, "shelf").selectExpr(
            "user_id", "item_id", "weight * shoppers"
        )
    )
    scores = {(user, item): score for user, item, score in candidates}
    expected = [
        (user, rank, item)
        for user, seen_items in seen_by_user.items()
        for rank, item in enumerate(
            sorted(
                set(range(30)) - seen_items,
                key=lambda item: (-scores[user, item], item),
            )[:10],
            1,
        )
    ]
    assert (
        collect_sorted_rows(
            recommendations.recommend(spark, model_path),
            "user_id",
            "rank_no",
            "item_id",
        )
        == expected
    )


def test_detects_large_noisy_communities(spark):
    rng, edges = random.Random(0), set()
    while len(edges) < 24_000:
        a = rng.randrange(4800)
        b = (
            a // 100 * 100 + rng.randrange(100)
            if rng.random() < 0.7
            else rng.randrange(4800)
        )
        edges |= {(min(a, b), max(a, b), 2)} if a != b else set()

    def compute_modularity(get_community) -> float:
        volumes = Counter(get_community(node) for a, b, _ in edges for node in (a, b))
        internal_edge_count = sum(
            get_community(a) == get_community(b) for a, b, _ in edges
        )
        return internal_edge_count / len(edges) - sum(
            (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
        )

    community_by_node = dict(
        collect_sorted_rows(
            find_communities(
                create_dataframe(
                    spark, list(edges), "a bigint, b bigint, weight bigint"
                )
            )
        )
    )
    assert compute_modularity(community_by_node.get) > 0.95 * compute_modularity(
        lambda node: node // 100
    )


def test_high_frequency_members_do_not_cause_all_pairs_join(spark):
    members_expr = (
        "explode(concat(sequence(-5L, -1L), sequence(5 * id, 5 * id + 4))) AS member"
    )
    memberships_df = spark.range(30_000).selectExpr("id AS set_id", members_expr)
    duplicate_set_df = memberships_df.where("set_id = 0").selectExpr(
        "-1L AS set_id", "member"
    )
    assert collect_sorted_rows(
        find_similar_sets(memberships_df.union(duplicate_set_df), 0.4, 5)
    ) == [(-1, 0, 10, 1.0)]
