"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables,
and processes the full output of the previous stage. Every stage except the last filters ``docs`` and leaves
its columns unchanged. All stages treat null text as empty and return empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm.decontamination import drop_contaminated
from tillwatch.llm.exact_dedup import drop_exact_duplicates
from tillwatch.llm.minhash import MinHashConfig, drop_near_duplicates
from tillwatch.llm.quality import (
    drop_low_quality,
    extract_features,
    train_quality_model,
)
from tillwatch.llm.queries import build_packing_plan, read_input, read_trusted_ids
from tillwatch.llm.shingles import SimilarityConfig
from tillwatch.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a classifier trained on trusted documents. Keep all rows if none are trusted."""
    model = train_quality_model(extract_features(docs), read_trusted_ids(spark, sf_dir))
    return drop_low_quality(docs, model)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest ID (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each cluster linked by at least 80% Jaccard similarity of five-word shingles.

    Rows with no words or a null ID are always kept.
    """
    return drop_near_duplicates(
        docs, MinHashConfig(SimilarityConfig(percent=80, width=5))
    )


def remove_contaminated_docs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains at least half of a benchmark item, even if its passages are reordered."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its position in a 4,096-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated_docs),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
