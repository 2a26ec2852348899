"""Tests that compare query results with their DuckDB reference SQL."""

import duckdb

from tests.llm.corpus import edge_case_documents, sort_rows, get_sample_dir, table
from tillwatch.llm import queries, sql


def test_near_duplicate_groups_match_pairwise_reference_sql(spark, tmp_path):
    sample_df = queries.read_input(spark, get_sample_dir("sf0.01"), "documents").select(
        "doc_id", "text"
    )
    documents = sample_df.union(table(spark, edge_case_documents()))
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    connection = duckdb.connect()
    connection.register("documents", documents.toArrow())
    expected = connection.sql(sql.NEAR_DUPLICATE_GROUPS).fetchall()
    assert not all(is_kept for *_, is_kept in expected)
    assert sort_rows(
        queries.minhash_near_dedup(spark, str(tmp_path)).collect()
    ) == sort_rows(expected)
