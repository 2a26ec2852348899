"""Tests for greedy string tiling and benchmark contamination detection."""

import math
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    preserves_conflicting_columns,
    edge_case_documents,
    sort_rows,
    table,
    with_conflicting_columns,
    words,
)
from tillwatch.llm.decontamination import drop_contaminated, find_contamination
from tillwatch.llm.tiling import greedy_string_tiling

BENCHMARK_SCHEMA = "item_id bigint, text string"
TOKENS = st.lists(st.integers(0, 2), max_size=70)


def brute_force_tiles(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        best = (0, 0, 0)
        for p in range(len(pattern)):
            for t in range(len(text)):
                length = 0
                while (
                    p + length < len(pattern)
                    and t + length < len(text)
                    and pattern[p + length] == text[t + length]
                ):
                    length += 1
                best = (p, t, length) if length > best[2] else best
        p, t, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        pattern[p : p + length], text[t : t + length] = ["used"] * length, [
            "gone"
        ] * length


@settings(deadline=None, max_examples=300)
@given(TOKENS, TOKENS, st.integers(1, 5))
def test_rolling_hash_tiling_matches_brute_force(pattern, text, min_match):
    assert greedy_string_tiling(pattern, text, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


def test_detects_copied_reordered_and_reformatted_items(spark):
    item, filler = words(1, 40), words(2, 30)
    benchmark = [
        (7, " ".join(item)),
        (9, " ".join(item)),
        (3, None),
        (4, "too short"),
        (None, "漢字の試験問題です"),
    ]
    rows = [
        (1, " ".join(filler + item + filler)),
        (2, " ".join(item[25:] + filler + item[10:25] + filler + item[:10])),
        (3, "“" + ",\n".join(item).upper() + "”"),
        (4, " ".join(item[:20] + filler)),
        (5, " ".join((item[:19] + filler) * 3)),
        (6, " ".join(reversed(item))),
        (7, "too short"),
        (8, "これは漢字の試験問題です。"),
        (None, " ".join(item)),
        (9008, " ".join(words(3, 30_000) + item)),
    ]
    docs = with_conflicting_columns(table(spark, rows + edge_case_documents()))
    benchmark_df = with_conflicting_columns(table(spark, benchmark, BENCHMARK_SCHEMA))
    results = find_contamination(docs, benchmark_df).collect()
    contaminated_by_id = {row.doc_id: row for row in results if row.contaminated}
    assert len(results) == len(rows + edge_case_documents())
    assert {
        doc_id: (row.item_id, row.coverage)
        for doc_id, row in contaminated_by_id.items()
    } == {
        **dict.fromkeys([1, 2, 3, None, 9008], (7, 1.0)),
        4: (7, 0.5),
        8: (None, 1.0),
    }
    assert contaminated_by_id[2].tiles == [(0, 90, 10), (10, 45, 15), (25, 0, 15)]
    assert all(row[2:] == (0, None, 0.0, []) for row in results if not row.contaminated)

    clean_rows = drop_contaminated(docs, benchmark_df).collect()
    assert sort_rows((row.doc_id, row.text) for row in clean_rows) == sort_rows(
        rows[4:7] + edge_case_documents()
    )
    assert preserves_conflicting_columns(clean_rows)


def test_seed_join_finds_all_pairs_when_items_share_an_instruction(
    spark, no_broadcasts
):
    rng, instruction = random.Random(0), words(0, 12)
    benchmark = [
        (item_id, " ".join(instruction + words(item_id, 2 + item_id)))
        for item_id in range(1, 30)
    ]
    rows = []
    for i in range(150):
        source = rng.choice(benchmark)[1].split()
        parts = []
        for _ in range(4):
            start = rng.randrange(len(source))
            parts += source[start : start + rng.randint(3, 12)] + words(
                1000 + i, rng.randint(0, 3)
            )
        rows.append((i, " ".join(parts)))

    def count_leaked_items(text: str) -> int:
        count = 0
        for _, item in benchmark:
            pattern, tokens = (
                [hash(word) % 2**60 for word in re.findall(r"\w+", content)]
                for content in (item, text)
            )
            covered = sum(
                length for _, _, length in greedy_string_tiling(pattern, tokens, 4)
            )
            count += covered >= max(math.ceil(len(pattern) / 2), 10)
        return count

    results = find_contamination(
        table(spark, rows), table(spark, benchmark, BENCHMARK_SCHEMA)
    ).collect()
    assert {row.doc_id: row.n_items for row in results} == {
        doc_id: count_leaked_items(text) for doc_id, text in rows
    }
    assert 30 < sum(row.contaminated for row in results) < 140


def test_handles_empty_documents_or_empty_benchmark(spark):
    text = " ".join(words(1, 20))
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, text)], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    rows = [(1, text), (2, ""), (3, None)]
    assert (
        sorted(
            drop_contaminated(
                table(spark, rows), table(spark, [], BENCHMARK_SCHEMA)
            ).collect()
        )
        == rows
    )
