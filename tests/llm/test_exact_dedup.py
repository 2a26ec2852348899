"""Tests for Golomb coding and exact deduplication by fingerprint exchange."""

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    preserves_conflicting_columns,
    edge_case_documents,
    sort_rows,
    generate_text,
    get_sample_dir,
    table,
    with_conflicting_columns,
)
from tillwatch.llm import exact_dedup, queries, sql
from tillwatch.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tillwatch.llm.golomb import golomb_decode, golomb_encode
from tillwatch.session import temporary_settings

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n\x0b\x0c b",
    " a b",
    "\na b",
    "a b ",
    "A b",
    "a\u00a0b",
    "a\x1cb",
]
ROWS = [
    *enumerate(WHITESPACE_VARIANTS),
    *(
        (doc_id, "hot" if doc_id % 3 else generate_text(doc_id, 8))
        for doc_id in range(100, 700)
    ),
    *edge_case_documents(),
]


def run_reference_sql(documents) -> list[tuple]:
    connection = duckdb.connect()
    connection.register("documents", documents.toArrow())
    return sort_rows(connection.sql(sql.EXACT_DEDUP).fetchall())


@given(st.lists(st.integers(0, 2**62) | st.integers(0, 20), min_size=1).map(sorted))
def test_golomb_encoding_round_trips(values):
    assert (
        golomb_decode(golomb_encode(np.array(values)), len(values)).tolist() == values
    )


def test_golomb_overhead_is_under_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(10_000 * 1024, size=10_000))
    assert 8 * len(golomb_encode(values)) / len(values) < 10 + 2


@pytest.mark.parametrize("false_suspects", [0.001, 50])
def test_duplicate_groups_are_exact_despite_fingerprint_collisions(
    spark, no_broadcasts, false_suspects
):
    docs = table(spark, ROWS)
    assert sort_rows(
        find_exact_duplicates(with_conflicting_columns(docs), false_suspects).collect()
    ) == run_reference_sql(docs)


def test_query_matches_reference_sql(spark):
    sf_dir = get_sample_dir("sf0.01")
    expected = run_reference_sql(queries.read_input(spark, sf_dir, "documents"))
    assert sort_rows(queries.exact_dedup(spark, sf_dir).collect()) == expected


def test_dedup_keeps_one_complete_row_per_group(spark):
    docs = table(spark, ROWS)
    deduped_rows = drop_exact_duplicates(with_conflicting_columns(docs)).collect()
    keep_id_by_digest = {
        digest: keep_id for _, keep_id, _, _, digest in run_reference_sql(docs)
    }
    assert sort_rows((row.doc_id,) for row in deduped_rows) == sort_rows(
        (keep_id,) for keep_id in keep_id_by_digest.values()
    )
    assert {(row.doc_id, row.text) for row in deduped_rows} <= set(ROWS)
    assert preserves_conflicting_columns(deduped_rows)


def test_candidates_have_few_false_positives_and_survive_repartitioning(
    spark, tmp_path
):
    docs = spark.range(4000, numPartitions=40).selectExpr(
        "id AS doc_id", "string(id % 3900) AS text"
    )
    docs.write.parquet(str(tmp_path / "docs"))
    flagged_df = exact_dedup._flag_duplicate_candidates(
        spark.read.parquet(str(tmp_path / "docs")), false_suspects=0.001
    )
    duplicate_ids = {*range(100), *range(3900, 4000)}
    candidate_ids = {
        row.doc_id for row in flagged_df.where("suspect").select("row.doc_id").collect()
    }
    assert (
        duplicate_ids <= candidate_ids and len(candidate_ids) < len(duplicate_ids) + 20
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        repartitioned_candidate_ids = {
            row.doc_id
            for row in flagged_df.where("suspect").select("row.doc_id").collect()
        }
    assert candidate_ids < repartitioned_candidate_ids


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []
    assert drop_exact_duplicates(table(spark, [])).collect() == []
