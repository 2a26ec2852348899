"""Correlate login alerts with purchases and web requests from the same users and IPs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_distinct, expr, struct

from tillwatch.functions.time import (
    HOUR,
    MINUTE,
    period_number,
    shift_timestamp,
    within,
)
from tillwatch.operators.skew import skew_aware_join
from tillwatch.operators.timeline import Timeline, nearest
from tillwatch.plans.logins.alerts import find_pairs, find_suspect_logins
from tillwatch.plans.shop.behavior import IS_BUY
from tillwatch.sources.scratch import materialize


def find_purchases_at_risk(
    logins: DataFrame, behaviors: DataFrame, limit: timedelta = HOUR
) -> DataFrame:
    """Return purchases made less than ``limit`` after a suspect login by the buyer, with the latest such login."""
    suspect_logins = materialize(find_suspect_logins(logins)).selectExpr(
        "user_id", "ts", "seq", "ip", "false AS is_buy"
    )
    purchases = behaviors.where(IS_BUY).selectExpr(
        "user_id", "ts", "seq", "item_id", "true AS is_buy"
    )
    timeline = Timeline.of(
        purchases.unionByName(suspect_logins, allowMissingColumns=True),
        ["user_id"],
        ["ts", "is_buy", "seq"],
    )
    events = timeline.before(login=nearest("struct(ts, ip)", "NOT is_buy")).rows
    return events.where(col("is_buy") & within("login.ts", "ts", limit)).selectExpr(
        "seq AS buy_seq",
        "user_id",
        "item_id",
        "ts AS buy_ts",
        "login.ts AS login_ts",
        "login.ip AS login_ip",
    )


def summarize_web_activity_near_alerts(
    logins: DataFrame, requests: DataFrame, margin: timedelta = 10 * MINUTE
) -> DataFrame:
    """For each IP with a pair alert, summarize its web requests at most ``margin`` before or after any of its alerts.

    The range join uses time buckets of width ``margin``. Only a bucket's first and last alerts determine
    whether a request is in range, so each request joins to at most one row regardless of the alert count.
    """
    alerts = (
        find_pairs(logins)
        .where("last_ip IS NOT NULL")
        .selectExpr("last_ip AS ip", "last_fail_ts AS ts")
    )
    time_range = struct(
        shift_timestamp(F.min("ts"), -margin).alias("since"),
        shift_timestamp(F.max("ts"), margin).alias("until"),
    )
    alert_buckets = materialize(
        alerts.groupBy("ip", period_number("ts", margin).alias("cell")).agg(
            count("*").alias("alerts"), time_range.alias("covered")
        )
    )
    expanded_buckets = alert_buckets.withColumn(
        "cell", expr("explode(array(cell - 1, cell, cell + 1))")
    )
    bucket_ranges = expanded_buckets.groupBy("ip", "cell").agg(
        collect_list("covered").alias("three_spans")
    )
    candidates = skew_aware_join(
        requests.withColumn("cell", period_number("ts", margin)),
        bucket_ranges,
        ["ip", "cell"],
    )
    matched_requests = candidates.where(
        "exists(three_spans, span -> ts BETWEEN span.since AND span.until)"
    )
    request_stats = matched_requests.groupBy("ip").agg(
        count("*").alias("requests"),
        count_distinct("url").alias("url_count"),
        F.min("ts").alias("first_request_ts"),
        F.max("ts").alias("last_request_ts"),
    )
    alerts_per_ip = alert_buckets.groupBy("ip").agg(F.sum("alerts").alias("alerts"))
    return alerts_per_ip.join(request_stats, "ip", "left").fillna(
        0, ["requests", "url_count"]
    )
