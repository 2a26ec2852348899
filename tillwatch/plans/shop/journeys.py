"""User journey analysis across items and categories."""

import math
from datetime import timedelta
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, count_distinct, desc

from tillwatch.functions.columns import count_where
from tillwatch.functions.time import MINUTE, within
from tillwatch.operators.communities import find_communities
from tillwatch.operators.ranking import top_n
from tillwatch.operators.similarity import find_similar_sets
from tillwatch.operators.timeline import Timeline, nearest
from tillwatch.plans.shop.behavior import IS_BUY, IS_SAVE, IS_VIEW
from tillwatch.session import get_parallelism
from tillwatch.sources.scratch import materialize_with_metrics
from tillwatch.sources.sinks import create_empty_df

MAX_TRANSITION_GAP = 30 * MINUTE

_FUNNEL_STAGES = {"viewed": IS_VIEW, "saved": IS_SAVE, "bought": IS_BUY}


def compute_funnel(behaviors: DataFrame) -> DataFrame:
    """Count the user-item pairs that reach each funnel stage (view, then save, then buy) per category.

    A pair reaches a stage at the first matching event after it reached the previous stage, so all
    stages are computed with one sort and each pair is counted once per stage.
    """
    timeline = Timeline.of(
        behaviors.where(" OR ".join(_FUNNEL_STAGES.values())),
        ["category_id", "user_id", "item_id"],
    )
    is_eligible = "true"
    for stage, condition in _FUNNEL_STAGES.items():
        reaches_stage = f"{is_eligible} AND {condition}"
        timeline = timeline.before(**{f"had_{stage}": nearest("true", reaches_stage)})
        timeline = timeline.with_columns(
            **{stage: f"{reaches_stage} AND had_{stage} IS NULL"}
        )
        is_eligible = f"had_{stage}"
    stage_counts = timeline.rows.groupBy("category_id").agg(
        *[count_where(stage).alias(stage) for stage in _FUNNEL_STAGES]
    )
    return stage_counts.where("viewed > 0")


def rank_next_viewed_items(
    behaviors: DataFrame, n: int = 5, max_gap: timedelta = MAX_TRANSITION_GAP
) -> DataFrame:
    """Return the top ``n`` items viewed immediately after each item, ranked by distinct users."""
    transitions = _get_item_transitions(behaviors, max_gap)
    pair_counts = transitions.groupBy("item_id", "next_item_id").agg(
        count_distinct("user_id").alias("user_count")
    )
    return top_n(pair_counts, ["item_id"], [desc("user_count"), "next_item_id"], n)


def find_item_communities(
    behaviors: DataFrame, min_users: int = 2, max_gap: timedelta = MAX_TRANSITION_GAP
) -> DataFrame:
    """Detect communities in the item transition graph and label each with its smallest item id.

    An edge requires transitions from at least ``min_users`` distinct users.
    """
    transitions = _get_item_transitions(behaviors, max_gap).selectExpr(
        "least(item_id, next_item_id) AS a",
        "greatest(item_id, next_item_id) AS b",
        "user_id",
    )
    edges = (
        transitions.groupBy("a", "b")
        .agg(count_distinct("user_id").alias("weight"))
        .where(f"weight >= {min_users}")
    )
    return find_communities(edges).toDF("item_id", "community_id")


def find_similar_items(
    behaviors: DataFrame, threshold: float = 0.4, min_viewers: int = 5
) -> DataFrame:
    """Return item pairs whose viewer sets have a Jaccard similarity of at least ``threshold``."""
    item_viewers = behaviors.where(IS_VIEW).selectExpr(
        "item_id AS set_id", "user_id AS member"
    )
    return find_similar_sets(item_viewers, threshold, min_viewers).toDF(
        "item_a", "item_b", "shared_users", "similarity"
    )


def find_frequent_category_sets(
    behaviors: DataFrame, min_support: float = 0.01, min_baskets: int = 5
) -> DataFrame:
    """Mine frequent itemsets of two or more categories from each user's saves and purchases with FP-Growth.

    A user's basket contains distinct categories, so its size is bounded by the number of categories.
    """
    spark = behaviors.sparkSession
    basket_events = behaviors.where(
        f"({IS_SAVE} OR {IS_BUY}) AND user_id IS NOT NULL AND category_id IS NOT NULL"
    )
    baskets = (
        basket_events.groupBy("user_id")
        .agg(collect_set("category_id").alias("items"))
        .select("items")
    )
    baskets, metrics = materialize_with_metrics(baskets, baskets=count("*"))
    num_baskets = metrics["baskets"]
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * num_baskets), 1)
    if min_count > num_baskets:
        itemsets = create_empty_df(spark, "items array<int>, freq bigint")
    else:
        # Subtract 0.5 so that floating-point error cannot shift the support threshold.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / num_baskets,
            numPartitions=get_parallelism(spark),
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.where("size(items) >= 2").selectExpr(
        "array_join(CAST(sort_array(items) AS array<string>), ',') AS categories",
        "CAST(size(items) AS bigint) AS set_size",
        "freq AS basket_count",
        f"freq / {num_baskets}D AS support",
    )


def _get_item_transitions(behaviors: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return each user's pairs of consecutive views that are of different items and less than ``max_gap`` apart."""
    timeline = Timeline.of(
        behaviors.where(f"{IS_VIEW} AND item_id IS NOT NULL"), ["user_id"]
    )
    views = timeline.after(successor=nearest("struct(ts, item_id)")).rows
    transitions = views.where(within("ts", "successor.ts", max_gap)).where(
        "successor.item_id <> item_id"
    )
    return transitions.selectExpr(
        "user_id", "item_id", "successor.item_id AS next_item_id"
    )
