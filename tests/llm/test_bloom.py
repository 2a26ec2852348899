"""Tests for Bloom filters and the joins that use them to prefilter rows."""

import numpy as np
import pytest

from tests.llm.corpus import sort_rows, table
from tillwatch.llm.bloom import (
    bloom_anti_join,
    might_contain,
    bloom_prefilter,
    broadcast_bloom_filter,
)


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash")
    bloom_filter = broadcast_bloom_filter(
        hashes.where("id < 5000").select("hash"), 5000
    ).value
    matches = might_contain(
        bloom_filter, hashes.orderBy("id").toArrow()["hash"].to_numpy()
    )
    assert matches[:5000].all() and np.mean(matches[5000:]) < 0.01


@pytest.mark.parametrize("unwanted", [[], [3, 3, 500, -1, None]])
def test_anti_join_only_joins_candidate_rows(spark, no_broadcasts, unwanted):
    rows = [(key, f"text {key}") for key in [*range(1000), 3, 4, None]]
    excluded_df = table(spark, [(key,) for key in unwanted], "doc_id bigint")
    candidate_counts = []

    def anti_join(candidates_df):
        candidate_counts.append(candidates_df.count())
        return candidates_df.join(excluded_df, "doc_id", "left_anti")

    actual = bloom_anti_join(table(spark, rows), excluded_df, anti_join).collect()
    assert sort_rows(actual) == sort_rows(
        row for row in rows if row[0] is None or row[0] not in unwanted
    )
    assert sum(candidate_counts) < 10


def test_prefilter_keeps_all_matching_rows_with_few_false_positives(
    spark, no_broadcasts
):
    docs = table(spark, [(key, f"text {key}") for key in [*range(1000), 3, None]])
    lookup_df = table(
        spark, [(3, "a"), (500, "b"), (-1, "c")], "doc_id bigint, note string"
    )
    keys = [row.doc_id for row in bloom_prefilter(docs, lookup_df, "doc_id").collect()]
    assert keys.count(3) == 2 and 500 in keys and len(keys) < 10
