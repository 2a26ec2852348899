"""Cumulative daily page views and exact unique visitor counts, published hourly.

Views are counted per user and hour. When an hourly window closes, its users go through a stateful deduplication
that retains each user until midnight. This makes new visitors additive like views, so the running totals need
only the last row published for the day.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    window,
)
from pyspark.sql.types import StructType

from tillwatch.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    floor_to,
    format_interval,
    shift_timestamp,
)
from tillwatch.plans.shop.behavior import IS_VIEW
from tillwatch.sources.endpoints import Endpoint
from tillwatch.sources.lines import BEHAVIOR_LINE_FORMAT
from tillwatch.sources.sinks import read_table, write_partitions
from tillwatch.streaming.job import Job, RunConfig

_VISITORS_SCHEMA = "hour_start timestamp, views_today bigint, visitors_today bigint, new_visitors bigint"


def visitors_today_job(
    spark: SparkSession,
    source: Endpoint,
    output: str,
    *,
    delay: timedelta = MINUTE,
    run: RunConfig = RunConfig(),
) -> Job:
    """Write the UTC day's cumulative views and exact unique visitors to ``visitors`` as each hour with views closes.

    State holds one row per user and day, plus a counter per user in each open hourly window.
    It is distributed across all tasks and evicted at midnight. Views for a closed hour are treated as late data.
    """
    job = Job(spark, output, run, step=HOUR)
    path = job.declare("visitors", StructType.fromDDL(_VISITORS_SCHEMA))
    views = job.with_watermark(job.parse(source, BEHAVIOR_LINE_FORMAT), delay, IS_VIEW)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        hourly_counts = _aggregate_closed_hours(batch).persist()
        try:
            if hourly_counts.count():
                published = read_table(
                    spark, path, f"{_VISITORS_SCHEMA}, batch_id bigint"
                ).where(f"batch_id < {batch_id}")
                totals = _running_totals(hourly_counts, published)
                write_partitions(
                    totals.withColumn("batch_id", lit(batch_id)), path, "batch_id"
                )
        finally:
            hourly_counts.unpersist()

    return job.each_batch(_hourly_views_and_first_visits(views), write_batch)


def _hourly_views_and_first_visits(views: DataFrame) -> DataFrame:
    """Count ``views`` per user and closed hour, emitting a zero-view daily marker with each user's first hour of the day."""
    hourly_views = views.groupBy(window("ts", format_interval(HOUR)), "user_id").agg(
        count("*").alias("views")
    )
    day_start = floor_to("window.start", DAY)
    day_window = struct(
        day_start.alias("start"), shift_timestamp(day_start, DAY).alias("end")
    )
    hour_and_day_rows = array(
        struct("window", "views"),
        struct(day_window.alias("window"), lit(0).cast("long").alias("views")),
    )
    # The metadata marks the column as event time, so each row is evicted from state when its window ends.
    visits = hourly_views.select("user_id", inline(hour_and_day_rows)).withMetadata(
        "window", hourly_views.schema["window"].metadata
    )
    return visits.dropDuplicates(["window", "user_id"])


def _aggregate_closed_hours(visits: DataFrame) -> DataFrame:
    """Aggregate ``views`` and ``new_visitors`` per hour in a micro-batch. Each user has at most 25 rows per day."""
    window_start = col("window.start")
    is_hourly_row = col("views") > 0
    user_day_window = Window.partitionBy("user_id", floor_to(window_start, DAY))
    is_first_visit = bool_or(~is_hourly_row).over(user_day_window) & (
        window_start == F.min(when(is_hourly_row, window_start)).over(user_day_window)
    )
    grouped_by_hour = (
        visits.withColumn("is_first", is_first_visit)
        .where(is_hourly_row)
        .groupBy(window_start.alias("hour_start"))
    )
    return grouped_by_hour.agg(
        F.sum("views").alias("views"), count_if("is_first").alias("new_visitors")
    )


def _running_totals(hourly_counts: DataFrame, published: DataFrame) -> DataFrame:
    """Compute daily running totals for the new ``hourly_counts``, starting from each day's ``published`` totals."""
    combined = hourly_counts.unionByName(
        published.drop("new_visitors"), allowMissingColumns=True
    )
    cumulative_window = Window.partitionBy(floor_to("hour_start", DAY)).orderBy(
        "hour_start"
    )
    totals = {
        total_col: coalesce(F.max(total_col).over(cumulative_window), lit(0))
        + F.sum(hourly_col).over(cumulative_window)
        for total_col, hourly_col in {
            "views_today": "views",
            "visitors_today": "new_visitors",
        }.items()
    }
    return (
        combined.withColumns(totals)
        .where("views IS NOT NULL")
        .select("hour_start", *totals, "new_visitors")
    )
