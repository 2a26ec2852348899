"""Tests for MinHash and connected components against a brute-force pairwise reference."""

import random

import pytest

from tests.llm.corpus import (
    preserves_conflicting_columns,
    brute_force_near_duplicates,
    edge_case_documents,
    sort_rows,
    find_component_roots,
    table,
    with_conflicting_columns,
    words,
)
from tillwatch.llm.components import star_components
from tillwatch.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillwatch.llm.shingles import SimilarityConfig, find_prefix_candidates


def mutate_text(base: list[str], seed: int, num_edits: int) -> str:
    mutated = list(base)
    for position in random.Random(seed).sample(range(len(base)), num_edits):
        mutated[position] = f"edit{seed}"
    return " ".join(mutated)


def test_chains_thresholds_and_edge_cases_match_brute_force(spark):
    chain_words = words(1, 400)
    at_threshold = words(2, 104)
    below_threshold = words(3, 104)
    rows = [
        *(
            (50 - step, " ".join(chain_words[5 * step : 5 * step + 100]))
            for step in range(12)
        ),
        *[
            (100, " ".join(at_threshold)),
            (101, " ".join(at_threshold[:89])),
            (102, " ".join(below_threshold)),
            (103, " ".join(below_threshold[:88])),
        ],
        *[
            (110, "Two Words"),
            (111, " two\twords\n"),
            (112, "two words more"),
            (113, "É"),
            (114, "é"),
        ],
        *((200 + i, mutate_text(words(i // 4, 150), i, i % 4)) for i in range(40, 120)),
        *edge_case_documents(),
    ]
    expected = brute_force_near_duplicates(rows, 85)
    assert {
        (50, 96, 39, False),
        (101, 85, 100, False),
        (103, 84, 103, True),
        (111, 1, 110, False),
    } <= set(expected)
    result_df = find_near_duplicates(
        with_conflicting_columns(table(spark, rows)),
        MinHashConfig(SimilarityConfig(85)),
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_skewed_buckets_and_large_clusters_match_brute_force(spark, no_broadcasts):
    base, passage = words(1, 140), words(2, 150)
    rows = [
        *((i, mutate_text(base, i, 1 + i % 3)) for i in range(500)),
        *(
            (1000 + i, mutate_text(base, i, 1 + i % 3) + " tail")
            for i in range(0, 500, 7)
        ),
        *(
            (2000 + i, " ".join(passage + words(i + 10, 5 + i % 60)))
            for i in range(200)
        ),
        *((3000 + i, "the very same few words again") for i in range(300)),
    ]
    result_df = find_near_duplicates(
        table(spark, rows), MinHashConfig(SimilarityConfig(85), crowded=20)
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_near_duplicates(rows, 85)
    )


def test_shared_boilerplate_alone_produces_no_candidates(spark):
    rows = [(i, i, " ".join(words(0, 150) + words(i, 25))) for i in range(1, 400)]
    members_df = table(spark, rows, "member bigint, doc_id bigint, text string")
    assert find_prefix_candidates(members_df, SimilarityConfig(85)).count() == 0


def test_dedup_preserves_all_columns(spark):
    base = words(1, 200)
    rows = [
        (3, mutate_text(base, 1, 1)),
        (2, mutate_text(base, 2, 1)),
        (None, mutate_text(base, 3, 1)),
        (4, None),
        (5, "other"),
    ]
    deduped_rows = drop_near_duplicates(
        with_conflicting_columns(table(spark, rows))
    ).collect()
    assert sort_rows((row.doc_id, row.text) for row in deduped_rows) == sort_rows(
        rows[1:]
    )
    assert preserves_conflicting_columns(deduped_rows)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_finds_components_of_paths_stars_and_random_edges(spark):
    rng = random.Random(0)
    path = rng.sample(range(1000, 1100), 40)
    edges = [
        *zip(path, path[1:]),
        *((5000, 4000 + n) for n in range(200)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)]
    actual = star_components(
        table(spark, [*edges, (1, None)], "a bigint, b bigint")
    ).collect()
    assert sort_rows(actual) == sort_rows(
        pair for pair in find_component_roots(edges).items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_lsh_bands_meet_configured_false_negative_rate(percent):
    config = MinHashConfig(SimilarityConfig(percent))
    assert (1 - (percent / 100) ** config.band_rows) ** config.bands <= config.miss
    assert 0 < config.least_agreement <= percent / 100 * config.bands * config.band_rows
