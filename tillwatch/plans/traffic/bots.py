"""Unsupervised bot detection, so that crawlers can be excluded from the rankings.

A crawler is an outlier on three features at once: many active hours, many distinct items or pages,
and few human signals, such as saving an item or signing in. Each feature is standardized against
the population itself. An actor's score is the *minimum* of its three z-scores, so a heavy shopper
or a gateway shared by many users, which is an outlier on only two features, scores low.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, least

from tillwatch.functions.columns import Expression, as_column, count_where
from tillwatch.functions.text import url_page
from tillwatch.functions.time import HOUR, period_number
from tillwatch.plans.shop.behavior import IS_BUY, IS_SAVE
from tillwatch.plans.traffic.visits import IS_ASSET, IS_POST, IS_SIGNED_IN
from tillwatch.sources.scratch import materialize_with_metrics

BOT_SCORE_THRESHOLD = 3.0

_FEATURES = {
    "persistence": "log1p(active_hours)",
    "breadth": "log1p(targets)",
    "detachment": "log((events + 1) / (human_signs + 1))",
}


def score_users(
    behaviors: DataFrame, threshold: float = BOT_SCORE_THRESHOLD
) -> DataFrame:
    """Compute each user's bot score from active hours, distinct items and how rarely they save or buy."""
    return _score_actors(
        behaviors, "user_id", "item_id", f"{IS_SAVE} OR {IS_BUY}", threshold
    )


def score_ips(requests: DataFrame, threshold: float = BOT_SCORE_THRESHOLD) -> DataFrame:
    """Compute each IP's bot score from active hours, distinct pages and its rate of asset, POST or signed-in requests."""
    return _score_actors(
        requests,
        "ip",
        url_page("url"),
        f"{IS_ASSET} OR {IS_POST} OR {IS_SIGNED_IN}",
        threshold,
    )


def score_users_and_ips(behaviors: DataFrame, requests: DataFrame) -> DataFrame:
    """Union the user and IP bot scores, labelled by ``actor_type``."""
    user_scores = score_users(behaviors).withColumn(
        "actor", col("actor").cast("string")
    )
    return user_scores.selectExpr("'user' AS actor_type", "*").union(
        score_ips(requests).selectExpr("'ip'", "*")
    )


def _score_actors(
    events: DataFrame,
    actor_col: str,
    target: Expression,
    human_signal_condition: str,
    threshold: float,
) -> DataFrame:
    valid_events = events.where(f"{actor_col} IS NOT NULL AND ts IS NOT NULL")
    actors, feature_stats = materialize_with_metrics(
        valid_events.groupBy(col(actor_col).alias("actor")).agg(
            count("*").alias("events"),
            count_distinct(period_number("ts", HOUR)).alias("active_hours"),
            count_distinct(as_column(target)).alias("targets"),
            count_where(human_signal_condition).alias("human_signs"),
        ),
        **{
            f"mean_{name}": expr(f"coalesce(avg({feature_expr}), 0)")
            for name, feature_expr in _FEATURES.items()
        },
        **{
            f"spread_{name}": expr(f"greatest(stddev_pop({feature_expr}), 1e-6)")
            for name, feature_expr in _FEATURES.items()
        },
    )
    z_scores = [
        (expr(feature_expr) - feature_stats[f"mean_{name}"])
        / feature_stats[f"spread_{name}"]
        for name, feature_expr in _FEATURES.items()
    ]
    return actors.withColumn("score", least(*z_scores)).withColumn(
        "is_bot", col("score") >= threshold
    )
