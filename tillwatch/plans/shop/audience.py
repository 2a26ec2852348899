"""Audience metrics: traffic, reach, retention, sessions and user profiles."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lit,
)

from tillwatch.functions import sketches
from tillwatch.functions.columns import count_where
from tillwatch.functions.time import DAY, HOUR, MINUTE, floor_to, utc_date
from tillwatch.operators.timeline import Timeline
from tillwatch.operators.windows import Sliding
from tillwatch.plans.logins.alerts import IS_FAILURE, IS_SUCCESS
from tillwatch.plans.shop.behavior import IS_BUY, IS_VIEW, COUNT_CONDITIONS, tallies
from tillwatch.plans.shop.rankings import LAST_HOUR
from tillwatch.sources.sinks import cluster_for_write, overwrite_partitions


def compute_traffic_totals(behaviors: DataFrame) -> DataFrame:
    """Count page views, buys and exact distinct visitors and buyers at each ``grain``: hourly, daily and overall."""
    user_hours = behaviors.where("ts IS NOT NULL").groupBy(
        floor_to("ts", HOUR).alias("hour"), "user_id"
    )
    periods = user_hours.agg(*tallies("page_views", "buys")).withColumn(
        "day", floor_to("hour", DAY)
    )
    periods = periods.selectExpr(
        "*", "stack(3, 'hour', hour, 'day', day, 'all', NULL) AS (grain, period_start)"
    )
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("page_views", "buys")
    ]
    user_totals = periods.groupBy("grain", "period_start", "user_id").agg(*sums)
    # Ensure the overall row exists even when there are no events.
    user_totals = user_totals.unionByName(
        behaviors.sparkSession.sql("SELECT 'all' AS grain"), allowMissingColumns=True
    )
    return user_totals.groupBy("grain", "period_start").agg(
        *sums,
        count("user_id").alias("visitors"),
        count_where("user_id IS NOT NULL AND buys > 0").alias("buyers"),
    )


def aggregate_category_activity(
    behaviors: DataFrame, windows: Sliding = LAST_HOUR
) -> DataFrame:
    """Aggregate events, views, buys, exact distinct users and items, and last event time by window and category."""
    events = behaviors.where("category_id IS NOT NULL AND ts IS NOT NULL")
    group_keys = ["category_id"]
    panes = events.groupBy(windows.pane(), *group_keys).agg(
        count("*").alias("event_count"),
        *tallies("page_views", "buys"),
        F.max("ts").alias("last_ts"),
    )
    count_columns = ["event_count", "page_views", "buys"]
    distinct_columns = {"active_users": "user_id", "active_items": "item_id"}
    sums = [F.sum(name).alias(name) for name in count_columns]
    stats = windows.combine(panes, group_keys, *sums, F.max("last_ts").alias("last_ts"))
    for name, column in distinct_columns.items():
        stats = stats.join(
            windows.distinct_counts(events, group_keys, column, name),
            ["window_end", *group_keys],
            "left",
        )
    return stats.fillna(0).select(
        "window_end", *group_keys, *count_columns, *distinct_columns, "last_ts"
    )


def write_daily_reach(behaviors: DataFrame, output: str) -> DataFrame:
    """Write a view count and a distinct-viewer sketch per category and day to ``output/daily_reach``.

    Overwrites only the date partitions in this run, so days can be loaded incrementally. Returns the full table.
    """
    views = behaviors.where(
        f"{IS_VIEW} AND user_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL"
    )
    daily_reach = views.groupBy("category_id", utc_date("ts").alias("event_date")).agg(
        count("*").alias("page_views"),
        sketches.distinct_sketch("user_id").alias("viewers"),
    )
    return overwrite_partitions(
        cluster_for_write(daily_reach, "event_date"),
        f"{output}/daily_reach",
        "event_date",
    )


def estimate_reach(daily_reach: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct viewers per category, using only the daily summaries."""
    exploded = daily_reach.withColumn("age", expr("explode(sequence(0, 6))"))
    estimates = exploded.groupBy(
        "category_id", expr("date_add(event_date, age) AS event_date")
    ).agg(
        expr("sum(if(age = 0, page_views, NULL)) AS page_views"),
        sketches.estimate_distinct("if(age = 0, viewers, NULL)").alias("est_day_users"),
        sketches.estimate_distinct("viewers").alias("est_week_users"),
    )
    return estimates.where("page_views IS NOT NULL")


def retention(behaviors: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of users grouped by first active date."""
    user_days = (
        behaviors.select("user_id", utc_date("ts").alias("day")).dropna().distinct()
    )
    # Both windows have at most one row per day in each partition, regardless of user activity or cohort size.
    with_cohort = user_days.withColumn(
        "cohort_date", F.min("day").over(Window.partitionBy("user_id"))
    )
    day_offset = datediff("day", "cohort_date").cast("bigint").alias("day_offset")
    active_counts = with_cohort.groupBy("cohort_date", day_offset).agg(
        count("*").alias("active_users")
    )
    with_cohort_size = active_counts.withColumn(
        "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_date"))
    )
    return with_cohort_size.withColumn("retention", expr("active_users / cohort_size"))


def sessions(behaviors: DataFrame, gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Return one row per user session. Inactivity of ``gap`` or longer starts a new session."""
    events = Timeline.of(behaviors, ["user_id"]).sessions(gap).rows
    return events.groupBy("user_id", col("run").alias("start_ts")).agg(
        F.max("ts").alias("end_ts"),
        count("*").alias("event_count"),
        count_distinct("item_id").alias("item_count"),
        *tallies("buys"),
    )


def build_user_profiles(behaviors: DataFrame, logins: DataFrame) -> DataFrame:
    """Build one row of shopping and login features for each user in either table."""
    is_valid = "user_id IS NOT NULL AND ts IS NOT NULL"
    events = behaviors.where(is_valid)
    shopping_stats = events.groupBy("user_id").agg(
        *tallies(),
        count_distinct(utc_date("ts")).alias("active_days"),
        expr(f"max(if({IS_BUY}, ts, NULL)) AS last_buy_ts"),
    )
    category_counts = (
        events.where("category_id IS NOT NULL")
        .groupBy("user_id", "category_id")
        .count()
    )
    top_categories = category_counts.groupBy("user_id").agg(
        expr("min_by(category_id, struct(-count, category_id)) AS top_category_id")
    )
    login_stats = (
        logins.where(is_valid)
        .groupBy("user_id")
        .agg(
            count_where(IS_FAILURE).alias("failed_logins"),
            expr(f"count(DISTINCT if({IS_SUCCESS}, ip, NULL)) AS login_ips"),
        )
    )
    profiles = shopping_stats.join(top_categories, "user_id", "left").join(
        login_stats, "user_id", "full"
    )
    return profiles.fillna(
        0, [*COUNT_CONDITIONS, "active_days", "failed_logins", "login_ips"]
    )
