"""Personalized item recommendations.

The model assumes that a user first picks a category, by their own affinity smoothed toward the global
distribution, and then an item by its popularity in that category. The weight of the global prior is
chosen by leave-one-out likelihood.

Items are ranked by descending popularity in lists keyed by ``shelf``: one per category and one global.
Scores never increase down a list, so a user's best items are among the first unseen items of the
global list and of the categories they have interacted with. This gives the exact top N per user in
work proportional to the interaction history, without a cross join of users and items.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    desc,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from tillwatch.operators.ranking import top_n
from tillwatch.operators.skew import skew_aware_join
from tillwatch.operators.timeline import Timeline, nearest, total
from tillwatch.sources.scratch import materialize, materialize_with_metrics

# Sentinel ``shelf`` values outside the range of category ids.
_UNCATEGORISED_ID = 1 << 32
_ALL_CATEGORIES_ID = 1 << 33

# Candidate weights for the global prior, as pseudo-counts of items added to a user's history.
_BLEND_WEIGHTS = (0.25, 0.5, 1, 2, 4, 8, 16, 32, 64)


def train(behaviors: DataFrame, model_path: str) -> None:
    """Fit the model and save it as three tables under ``model_path``, which must be a new path."""
    events = behaviors.where("user_id IS NOT NULL AND item_id IS NOT NULL")
    latest_category = F.max(
        when(isnotnull("category_id"), struct("seq", "category_id"))
    ).alias("latest")
    items = events.groupBy("item_id").agg(
        count_distinct("user_id").alias("shoppers"), latest_category
    )
    items, metrics = materialize_with_metrics(
        items.selectExpr(
            "item_id",
            "shoppers",
            f"coalesce(latest.category_id, {_UNCATEGORISED_ID}L) AS shelf",
        ),
        pairs=F.sum("shoppers"),
    )
    category_items = items.selectExpr(
        "item_id",
        "shoppers",
        "-shoppers AS rarity",
        f"explode(array(shelf, {_ALL_CATEGORIES_ID}L)) AS shelf",
    )
    item_ranks = (
        Timeline.of(category_items, ["shelf"], ["rarity", "item_id"])
        .numbered("place")
        .rows.drop("rarity")
    )
    item_ranks = _write_and_reload(item_ranks, f"{model_path}/shelves")

    interactions = events.select("user_id", "item_id").distinct()
    seen = skew_aware_join(
        interactions, item_ranks, ["item_id"], spread_by="user_id", like=events
    ).select("user_id", "shelf", "place")
    _write_and_reload(
        _compute_category_affinities(
            _write_and_reload(seen, f"{model_path}/seen"),
            items,
            max(metrics["pairs"] or 0, 1),
        ),
        f"{model_path}/tastes",
    )


def recommend(spark: SparkSession, model_path: str, n: int = 10) -> DataFrame:
    """Return the ``n`` unseen items with the highest ``score`` for each user in the saved model."""
    item_ranks, seen, affinities = (
        spark.read.parquet(f"{model_path}/{name}")
        for name in ("shelves", "seen", "tastes")
    )
    start_rows = affinities.withColumn("place", lit(0))
    timeline = Timeline.of(
        seen.unionByName(start_rows, allowMissingColumns=True),
        ["user_id", "shelf"],
        ["place"],
    )
    gaps = (
        timeline.before(passed=total("1"), taste=nearest("weight"))
        .after(next_seen=nearest("place"))
        .rows
    )
    # With ``passed`` items seen so far, the first n unseen items end at rank passed + n.
    gaps = gaps.withColumn(
        "last", expr(f"least(next_seen - 1, coalesce(passed, 0) + {n})")
    ).where("last > place")
    unseen = gaps.selectExpr(
        "user_id",
        "shelf",
        "coalesce(weight, taste) AS weight",
        "explode(sequence(place + 1, last)) AS place",
    )
    top_ranks = affinities.selectExpr("shelf", f"explode(sequence(1L, {n}L)) AS place")
    candidates = skew_aware_join(
        unseen, item_ranks, ["shelf", "place"], spread_by="user_id", like=top_ranks
    )
    scored = candidates.groupBy("user_id", "item_id").agg(
        expr("max(weight * shoppers) AS score")
    )
    return top_n(scored, ["user_id"], [desc("score"), "item_id"], n)


def _compute_category_affinities(
    seen: DataFrame, items: DataFrame, num_interactions: int
) -> DataFrame:
    """Compute a ``weight`` per user and ``shelf`` in their history. An item's score is ``weight * shoppers``."""
    counts = materialize(
        seen.groupBy("user_id", "shelf").agg(count("*").alias("picked"))
    )
    user_totals = counts.where(f"shelf = {_ALL_CATEGORIES_ID}").selectExpr(
        "user_id", "picked AS history"
    )
    category_totals = items.groupBy("shelf").agg(F.sum("shoppers").alias("demand"))
    user_category_stats = skew_aware_join(
        counts, category_totals, ["shelf"], "left", spread_by="user_id"
    ).join(user_totals, "user_id")

    log_likelihoods = [
        f"coalesce(sum(picked * log((picked - 1 + {prior_weight}D * demand / {num_interactions}) / (history - 1 + {prior_weight}D))), 0)"
        for prior_weight in _BLEND_WEIGHTS
    ]
    _, prior_weight = max(
        zip(user_category_stats.selectExpr(*log_likelihoods).first(), _BLEND_WEIGHTS)
    )
    weight_expr = f"(coalesce(picked / demand, 0) + {prior_weight}D / {num_interactions}) / (history + {prior_weight}D) AS weight"
    return user_category_stats.selectExpr("user_id", "shelf", weight_expr)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
