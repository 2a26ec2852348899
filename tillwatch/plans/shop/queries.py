"""Run the shop jobs on a directory of input tables. Outputs last only for the lifetime of the application."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.skew import build_hot_key_condition
from tillwatch.plans.shop import (
    audience,
    forecast,
    journeys,
    live,
    rankings,
    recommendations,
    visitors,
)
from tillwatch.plans.shop.behavior import IS_BUY, IS_CART, IS_VIEW
from tillwatch.plans.shop.restatement import restate_rankings
from tillwatch.plans.traffic import bots
from tillwatch.sources.lines import BEHAVIOR_LINE_FORMAT
from tillwatch.sources.scratch import materialize, new_scratch_path
from tillwatch.sources.tables import load
from tillwatch.streaming.replay import ReplaySource, replay


def _load_behavior_topic(spark: SparkSession, tables: str) -> ReplaySource:
    return ReplaySource.of_lines(
        load(spark, tables, "behavior_topic"), BEHAVIOR_LINE_FORMAT
    )


def hot_items_job(spark: SparkSession, tables: str, batches: int = 1) -> DataFrame:
    """Replay the behavior topic and return the streaming ranking of the three most viewed items."""
    job = replay(
        live.hot_items_job,
        _load_behavior_topic(spark, tables),
        batches=batches,
        windows=rankings.LAST_HOUR,
    )
    return job.table("rankings")


def provisional_hot_items_stream(
    spark: SparkSession, tables: str, batches: int = 1
) -> DataFrame:
    """Return the provisional rankings of open windows that a dashboard would have shown every five minutes."""
    job = replay(
        live.provisional_hot_items_job,
        _load_behavior_topic(spark, tables),
        batches=batches,
        windows=rankings.LAST_HOUR,
    )
    return job.table("hot_lists")


def item_totals_upsert_stream(
    spark: SparkSession, tables: str, batches: int = 1
) -> DataFrame:
    """Return the running totals per item after replaying the whole topic."""
    topic = ReplaySource.of(load(spark, tables, "behavior_topic"), "received_at")
    return replay(live.item_totals_job, topic, batches=batches).table("item_totals")


def cart_abandonment_stream(
    spark: SparkSession, tables: str, batches: int = 1
) -> DataFrame:
    """Return the items added to a cart and not bought within an hour."""
    topic = _load_behavior_topic(spark, tables)
    hot_key_condition = build_hot_key_condition(
        BEHAVIOR_LINE_FORMAT.events(topic.rows).where(f"{IS_CART} OR {IS_BUY}"),
        ["user_id", "item_id"],
    )
    return replay(
        live.abandoned_carts_job, topic, batches=batches, heavy=hot_key_condition
    ).table("abandoned_carts")


def visitors_today_stream(
    spark: SparkSession, tables: str, batches: int = 1
) -> DataFrame:
    """Return day-to-date page views and distinct visitors for each hour."""
    return replay(
        visitors.visitors_today_job,
        _load_behavior_topic(spark, tables),
        batches=batches,
    ).table("visitors")


def item_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count views per item over a one-hour sliding window."""
    return rankings.LAST_HOUR.counts(
        load(spark, tables, "behaviors").where(IS_VIEW), ["item_id"]
    )


def hot_items(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill and return the three most viewed items of every window in the archive."""
    return rankings.backfill(
        load(spark, tables, "behaviors"), new_scratch_path(spark, "backfill")
    )


def hot_items_report(spark: SparkSession, tables: str) -> DataFrame:
    """Render each window's hot items as a text leaderboard."""
    return rankings.LEADERBOARD.render(
        rankings.rank_items(load(spark, tables, "behaviors")), "item_id"
    )


def hot_items_without_bots(spark: SparkSession, tables: str) -> DataFrame:
    """Rank hot items, excluding views from users flagged as bots."""
    behaviors = load(spark, tables, "behaviors")
    bot_users = (
        bots.score_users(behaviors).where("is_bot").selectExpr("actor AS user_id")
    )
    return rankings.rank_excluding_users(behaviors, materialize(bot_users))


def hot_items_per_category(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three most viewed items per window and category."""
    return rankings.rank_per_category(load(spark, tables, "behaviors"))


def hot_items_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the hot items using a fixed amount of memory per window."""
    return rankings.estimate_ranking(load(spark, tables, "behaviors"))


def hot_items_lost_to_lateness(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ranks that are incorrect when a zero watermark delay drops late events."""
    return rankings.find_ranks_lost_to_lateness(load(spark, tables, "behaviors"))


def trending_items(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three items with the largest hour-over-hour increase in views."""
    return rankings.rank_trending_items(load(spark, tables, "behaviors"))


def hot_item_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return the times at which each item entered and left the ranking."""
    return rankings.streaks(load(spark, tables, "behaviors"))


def hot_item_conversion(spark: SparkSession, tables: str) -> DataFrame:
    """Compute conversion metrics for the most viewed items in each one-hour window."""
    return rankings.compute_item_conversion(load(spark, tables, "behaviors"))


def restate_hot_items(spark: SparkSession, tables: str) -> DataFrame:
    """Return the published ranks changed by late-arriving files."""
    behaviors = load(spark, tables, "behaviors")
    lines = load(spark, tables, "behavior_files")
    return restate_rankings(behaviors, lines, new_scratch_path(spark, "rankings"))


def shop_traffic_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Count page views, visitors and buyers per hour, per day and overall."""
    return audience.compute_traffic_totals(load(spark, tables, "behaviors"))


def category_window_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute activity metrics per category over a one-hour sliding window."""
    return audience.aggregate_category_activity(load(spark, tables, "behaviors"))


def category_reach_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each category's distinct viewers per day and trailing week."""
    daily_reach = audience.write_daily_reach(
        load(spark, tables, "behaviors"), new_scratch_path(spark, "reach")
    )
    return audience.estimate_reach(daily_reach)


def retention_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the users who return on each day after they were first seen."""
    return audience.retention(load(spark, tables, "behaviors"))


def user_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize each user's events."""
    return audience.sessions(load(spark, tables, "behaviors"))


def user_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Build one row of shopping and login features per user."""
    return audience.build_user_profiles(
        load(spark, tables, "behaviors"), load(spark, tables, "login_events")
    )


def purchase_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the view, save and buy funnel for each category."""
    return journeys.compute_funnel(load(spark, tables, "behaviors"))


def items_viewed_next(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five items that users view immediately after each item."""
    return journeys.rank_next_viewed_items(load(spark, tables, "behaviors"))


def frequent_category_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Find frequent sets of categories that the same users save or buy from."""
    return journeys.find_frequent_category_sets(load(spark, tables, "behaviors"))


def similar_items_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Find item pairs with similar viewer sets, with no false negatives."""
    return journeys.find_similar_items(load(spark, tables, "behaviors"))


def item_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Detect communities of items that users browse together."""
    return journeys.find_item_communities(load(spark, tables, "behaviors"))
