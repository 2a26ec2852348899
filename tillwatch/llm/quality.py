"""A text quality classifier that needs labels only for trusted, high-quality examples.

The rest of the corpus is treated as an unlabelled mix of mostly high-quality and some low-quality text.
Features are extracted from the full text of every document in one pass. Training then alternates between
estimating the class prior on all documents and fitting the model on a bounded sample.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    floor,
    lit,
    pmod,
    xxhash64,
)

from tillwatch.llm.batches import list_array, split_batches
from tillwatch.llm.columns import cast_id_to_long, sanitize_utf8
from tillwatch.llm.memory import map_and_materialize
from tillwatch.llm.pu_learning import (
    Scorer,
    estimate_prior,
    fit_contrast,
    minimise_risk,
)
from tillwatch.llm.text_features import FEATURES, compute_text_features
from tillwatch.operators.skew import skew_aware_join
from tillwatch.sources.scratch import materialize, materialize_with_metrics

_TRAINING_ROUNDS = 3


@dataclass(frozen=True)
class QualityModel:
    """A fitted ``scorer`` (None without training data) and ``prior``, the estimated fraction of high-quality texts."""

    scorer: Scorer | None = None
    prior: float | None = None

    def scores(self, features: np.ndarray) -> pa.Array:
        """Return scores in [0, 1]. Without a scorer every row gets 0.5, which passes the default threshold."""
        return pa.array(
            self.scorer.scores(features) if self.scorer else np.full(len(features), 0.5)
        )


def extract_features(docs: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of each row's ``doc_id`` and ``features``. Null text is treated as empty."""

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = list_array(
                compute_text_features(batch["text"]).ravel(),
                np.arange(len(batch) + 1) * len(FEATURES),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})

    texts = docs.select(cast_id_to_long(), sanitize_utf8().alias("text"))
    return map_and_materialize(
        texts, featurize_batches, "doc_id bigint, features array<float>"
    ).drop("row")


def train_quality_model(
    features_df: DataFrame, trusted_ids: DataFrame, sample_rows: int = 30_000
) -> QualityModel:
    """Train on the output of ``extract_features``, using rows with a ``doc_id`` in ``trusted_ids`` as positives.

    Weights are fitted on hash-based samples of trusted and unlabelled rows, each capped at ``sample_rows``.
    Null, duplicate and unmatched trusted ids are tolerated. If no ids match, the model rejects nothing.
    """
    trusted_flags = materialize(
        trusted_ids.select(cast_id_to_long())
        .distinct()
        .withColumn("is_trusted", lit(True))
    )
    flagged_df = skew_aware_join(
        features_df, trusted_flags, ["doc_id"], "left", spread_by="features"
    ).fillna(False, ["is_trusted"])
    training_df, metrics = materialize_with_metrics(
        flagged_df, all=count("*"), trusted=count_if("is_trusted")
    )
    if not metrics["trusted"]:
        return QualityModel()
    positives = _sample_features(
        training_df.where("is_trusted"), metrics["trusted"], sample_rows
    )
    unlabelled = _sample_features(training_df, metrics["all"], sample_rows)
    base_scorer = fit_contrast(positives, unlabelled)
    # Use fewer bins when there are few positives, so that score noise is not mistaken for a threshold.
    model = QualityModel(base_scorer)
    n_bins = math.ceil(math.cbrt(len(positives)))
    for _ in range(_TRAINING_ROUNDS):
        prior = estimate_prior(
            *_compute_score_histograms(score_features(training_df, model), n_bins)
        )
        model = QualityModel(
            minimise_risk(base_scorer, positives, unlabelled, prior), prior
        )
    return model


def score_features(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Replace ``features`` with a ``score`` in [0, 1]. It depends only on the text, so duplicates score the same."""

    @arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return model.scores(_to_feature_matrix(features))

    return features_df.withColumn("score", score("features")).drop("features")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose text scores at least ``min_score``. Preserves all columns and requires no shuffle.

    Null and empty texts are scored like any other, ids are ignored, and duplicate rows get the same result.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return model.scores(compute_text_features(texts))

    return docs.where(score(sanitize_utf8()) >= min_score)


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def _sample_features(df: DataFrame, row_count: int, sample_size: int) -> np.ndarray:
    hashed_df = df.select(
        "features",
        (pmod(xxhash64("doc_id", "features"), lit(1 << 52)) / 2**52).alias("draw"),
    )
    min_hash = hashed_df.agg(F.min("draw")).first()[0]
    sample_df = (
        hashed_df.where(col("draw") <= min_hash + 2 * sample_size / row_count)
        .orderBy("draw")
        .limit(sample_size)
    )
    return _to_feature_matrix(sample_df.toArrow()["features"].combine_chunks())


def _compute_score_histograms(
    scored_df: DataFrame, n_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trusted and total row counts per score bin, in ascending score order."""
    counts = scored_df.groupBy(floor(col("score") * n_bins)).agg(
        count_if("is_trusted"), count("*")
    )
    _, trusted_counts, total_counts = np.array(sorted(counts.collect())).T
    return trusted_counts, total_counts
