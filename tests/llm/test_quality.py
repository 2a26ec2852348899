"""Tests for the document quality classifier trained with positive-unlabelled (PU) learning."""

import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    preserves_conflicting_columns,
    edge_case_documents,
    sort_rows,
    generate_text,
    get_sample_dir,
    table,
    with_conflicting_columns,
    words,
)
from tillwatch.llm import queries
from tillwatch.llm.pu_learning import estimate_prior, fit_contrast, minimise_risk
from tillwatch.llm.quality import (
    drop_low_quality,
    extract_features,
    score_features,
    train_quality_model,
)


def junk(seed: int) -> str:
    # Intentionally garbled text.
    variants = [
        " | ".join(words(seed, 90)),
        "!! ".join(words(seed, 90)).upper(),
        " ".join(sorted(words(seed, 4) * 30)),
    ]
    return variants[seed % len(variants)]


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_prior_and_classes_are_recovered_without_negative_labels(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4000) < prior
    positives = rng.normal(size=(1500, 3))
    unlabelled = rng.normal(size=(4000, 3)) + np.outer(~is_positive, [4, -3, 0])
    contrast_model = fit_contrast(positives, unlabelled)
    estimated_prior = estimate_prior(
        *(
            np.histogram(contrast_model.scores(features), 12, (0, 1))[0]
            for features in (positives, unlabelled)
        )
    )
    assert estimated_prior == pytest.approx(prior, abs=0.04)
    scores = minimise_risk(
        contrast_model, positives, unlabelled, estimated_prior
    ).scores(unlabelled)
    assert np.mean((scores >= 0.5) == is_positive) > 0.97


def test_held_out_documents_are_classified_correctly(spark):
    sf_dir = get_sample_dir("sf0.01")
    rows = (
        queries.quality_scores(spark, sf_dir)
        .join(queries.read_input(spark, sf_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in rows
                    if row.held_out and row.quality == quality
                ]
            )
            > 0.9
        )


def test_drops_low_quality_documents_and_scores_edge_cases(spark, no_broadcasts):
    rows = [
        (i, generate_text(i, 40 + i % 200) if i % 5 else junk(i)) for i in range(900)
    ]
    docs = with_conflicting_columns(table(spark, rows + edge_case_documents()))
    trusted_ids_df = table(
        spark,
        [(doc_id,) for doc_id in [*range(1, 900, 5), *range(2, 900, 5), 1, None, -7]],
        "doc_id bigint",
    )
    features_df = extract_features(docs)
    model = train_quality_model(features_df, trusted_ids_df, sample_rows=600)
    assert model.prior == pytest.approx(0.8, abs=0.05)

    scores = score_features(features_df, model).collect()
    assert len(scores) == len(rows + edge_case_documents()) and all(
        0 <= row.score <= 1 for row in scores
    )
    accepted_rows = drop_low_quality(docs, model).collect()
    assert sort_rows((row.doc_id,) for row in accepted_rows) == sort_rows(
        (row.doc_id,) for row in scores if row.score >= 0.5
    )
    misclassified_ids = {row.doc_id for row in accepted_rows}.intersection(
        range(900)
    ) ^ {doc_id for doc_id, _ in rows if doc_id % 5}
    assert len(misclassified_ids) < 9
    assert preserves_conflicting_columns(accepted_rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, junk(2))]])
def test_keeps_all_rows_when_no_documents_are_trusted(spark, rows):
    docs = table(spark, rows)
    model = train_quality_model(
        extract_features(docs), table(spark, [], "doc_id bigint")
    )
    assert sorted(drop_low_quality(docs, model).collect()) == rows
