"""Tests for splitting documents into pieces and packing them into sequences."""

from collections import defaultdict
from itertools import accumulate, product

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    preserves_conflicting_columns,
    edge_case_documents,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillwatch.llm.grouping_ga import Island
from tillwatch.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from tillwatch.llm.tokenizing import get_tokenizer_path


def validate_sequences(rows: list, capacity: int) -> dict:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length)):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return sequences


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 21), min_size=1, max_size=5))
@example([0, 0])
@example([0, 0, 5])
@example([21, 0])
@example([0, 21, 0, 21])
def test_small_inputs_pack_optimally_and_is_optimal_has_no_false_positives(lengths):
    island = Island(np.array(lengths), 21, np.random.default_rng(0))
    candidates = (
        np.array(bins)
        for bins in product(*(range(count + 1) for count in range(len(lengths))))
    )
    feasible = [
        packing for packing in candidates if np.bincount(packing, lengths).max() <= 21
    ]
    optimal_last_bin = min(packing.max() for packing in feasible)
    assert all(
        packing.max() == optimal_last_bin
        for packing in feasible
        if island.is_optimal(packing)
    )
    best = island.evolve([np.arange(len(lengths))], size=4, generations=30)[0]
    assert best.max() == optimal_last_bin and np.bincount(best, lengths).max() <= 21


def test_genetic_algorithm_outperforms_best_fit_decreasing(spark):
    lengths = np.random.default_rng(0).integers(230, 490, 240)
    greedy_bin_count = (
        Island(lengths, 1000, np.random.default_rng(0)).founders(1)[0].max() + 1
    )
    packed_rows = pack_pieces(
        table(spark, [(length,) for length in lengths], "length bigint"), 1000
    ).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert len(validate_sequences(packed_rows, 1000)) <= greedy_bin_count - 3


def test_sequences_contain_all_document_tokens(spark):
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    capacity = 256
    rows = [
        *((i, generate_text(i, i)) for i in range(150)),
        (200, "a " * 255),
        (201, "a " * 256),
    ]
    rows += edge_case_documents()
    pieces_df = tokenize_and_split(
        with_conflicting_columns(table(spark, rows)),
        tokenizer_path,
        end_id=1,
        capacity=capacity,
    )
    packed_df = pack_pieces(pieces_df, capacity, EvolutionConfig(shard_pieces=50))
    packed_rows = packed_df.collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes())
            )
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(expected)
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(piece.ids for piece in sequence_pieces)
        for sequence_id, sequence_pieces in validate_sequences(
            packed_rows, capacity
        ).items()
    }


def test_invalid_lengths_get_null_positions_and_other_columns_are_preserved(spark):
    lengths_df = table(
        spark, [(None,), (-1,), (11,), (10,), (5,), (5,), (0,)], "length int"
    )
    packed_rows = pack_pieces(
        with_conflicting_columns(lengths_df).withColumn("offset", lit("old")), 10
    ).collect()
    assert {
        row.length
        for row in packed_rows
        if row.sequence_id is None and row.offset is None
    } == {None, -1, 11}
    assert (
        len(
            validate_sequences(
                [row for row in packed_rows if row.sequence_id is not None], 10
            )
        )
        == 2
    )
    assert preserves_conflicting_columns(packed_rows)


def test_empty_input_returns_no_rows(spark):
    pieces_df = tokenize_and_split(
        table(spark, []), get_tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=16
    )
    assert pack_pieces(pieces_df, 16).collect() == []
