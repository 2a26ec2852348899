"""Next-day hourly page view forecasts per category, for capacity and promotion planning.

The forecast is top-down: the shop's expected daily views, times the category's share of views, times
the hour's share within the category. Recent days get the highest weight, and the hourly profile of a
low-traffic category is smoothed toward the shop-wide profile.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit, timestamp_micros

from tillwatch.functions.columns import floor_div
from tillwatch.functions.time import DAY, HOUR, epoch_micros, to_micros
from tillwatch.plans.shop.behavior import IS_VIEW
from tillwatch.sources.scratch import materialize_with_metrics

_PRIOR_VIEWS = 5_000


def train(
    behaviors: DataFrame,
    cutoff: datetime,
    model_path: str,
    half_life_days: float = 4.0,
    low_day_share: float = 0.1,
    trend_damping: float = 0.7,
    max_growth: float = 0.2,
) -> None:
    """Fit on all views before ``cutoff`` and save each category's forecast for the next 24 hours.

    Day weights decay exponentially with ``half_life_days``, measured back from the latest day with views. The
    trend in the daily total is scaled by ``trend_damping`` and capped at ``max_growth`` times the level. Days
    below ``low_day_share`` of a typical day's views are excluded from that total, since they indicate outages
    or bad timestamps; set it to 0 to use every day.
    """
    views = _views_by_hour(behaviors.where(col("ts") < cutoff), cutoff)
    grouped = views.groupBy(
        "category_id",
        (-floor_div("hour", 24)).alias("age"),
        expr("pmod(hour, 24) AS hour"),
    )
    counts, metrics = materialize_with_metrics(grouped.count(), newest=F.min("age"))
    counts = counts.withColumn(
        "weight",
        F.pow(0.5, (col("age") - (metrics["newest"] or 0) + 1) / half_life_days),
    )
    weighted_views = counts.selectExpr("category_id", "hour", "count * weight AS views")

    hourly_profile = np.zeros(24)
    for hour, total in weighted_views.groupBy("hour").sum("views").collect():
        hourly_profile[hour] = total
    prior = lit((_PRIOR_VIEWS * hourly_profile / (hourly_profile.sum() or 1)).tolist())
    daily_stats = np.array(
        counts.where("weight > 0").groupBy("age", "weight").sum("count").collect(),
        float,
    ).reshape(-1, 3)

    all_hours = (
        counts.select("category_id")
        .distinct()
        .selectExpr("*", "explode(sequence(0L, 23L)) AS hour", "0D")
    )
    hourly_views = (
        weighted_views.union(all_hours)
        .groupBy("category_id", "hour")
        .agg(F.sum("views").alias("views"))
    )
    category_total = F.sum("views").over(Window.partitionBy("category_id"))
    hour_share = (col("views") + get(prior, col("hour").cast("int"))) / (
        category_total + _PRIOR_VIEWS
    )
    scale = _forecast_daily_total(
        daily_stats, low_day_share, trend_damping, max_growth
    ) / float(hourly_profile.sum() or 1)
    hourly_views.select(
        "category_id", "hour", (scale * category_total * hour_share).alias("forecast")
    ).write.parquet(model_path)


def forecast_with_actuals(
    behaviors: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Join the saved ``forecast`` with ``actual_views`` for each category and ``hour_start`` from ``cutoff``."""
    day_events = behaviors.where((col("ts") >= cutoff) & (col("ts") < cutoff + DAY))
    actuals = (
        _views_by_hour(day_events, cutoff)
        .groupBy("category_id", "hour")
        .agg(count("*").alias("actual_views"))
    )
    joined = behaviors.sparkSession.read.parquet(model_path).join(
        actuals, ["category_id", "hour"], "left"
    )
    hour_start = timestamp_micros(
        epoch_micros(lit(cutoff)) + col("hour") * to_micros(HOUR)
    )
    return joined.fillna(0).select(
        "category_id", hour_start.alias("hour_start"), "forecast", "actual_views"
    )


def _views_by_hour(behaviors: DataFrame, cutoff: datetime) -> DataFrame:
    hour_offset = floor_div(
        epoch_micros("ts") - epoch_micros(lit(cutoff)), to_micros(HOUR)
    )
    return behaviors.where(f"{IS_VIEW} AND category_id IS NOT NULL").select(
        "category_id", hour_offset.alias("hour")
    )


def _forecast_daily_total(
    daily_stats: np.ndarray,
    low_day_share: float,
    trend_damping: float,
    max_growth: float,
) -> float:
    """Extrapolate the damped trend to age zero. Each row of ``daily_stats`` is (age, weight, views)."""
    if not len(daily_stats):
        return 0.0
    _, weights, totals = daily_stats.T
    ages, weights, totals = daily_stats[
        totals >= low_day_share * np.average(totals, weights=totals * weights)
    ].T
    level = np.average(totals, weights=weights)
    if len(ages) < 3:
        return float(level)
    _, intercept = np.polyfit(ages, totals, 1, w=np.sqrt(weights))
    return float(
        level
        * (
            1
            + np.clip(
                trend_damping * (intercept / level - 1), -min(max_growth, 1), max_growth
            )
        )
    )
