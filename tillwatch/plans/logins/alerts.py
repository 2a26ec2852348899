"""Detect suspicious logins in the archive.

Each user's events are ordered by event time, then by arrival, and are not deduplicated. Any event type
other than ``fail``, including null, breaks a sequence of failures.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from tillwatch.functions.columns import count_where
from tillwatch.functions.time import MINUTE, SECOND, utc_date, within
from tillwatch.operators.patterns import BurstPattern, Step, SequencePattern
from tillwatch.operators.skew import skew_aware_join
from tillwatch.operators.timeline import Timeline, nearest
from tillwatch.operators.windows import Sliding
from tillwatch.sources.scratch import materialize

HORIZON = 2 * SECOND
MIN_FAILURES = 2

IS_FAILURE = "event_type <=> 'fail'"
IS_SUCCESS = "event_type <=> 'success'"

BURST_COLUMNS = {
    "first_ts": "first_fail_ts",
    "last_ts": "last_fail_ts",
    "hits": "fail_count",
}


def failure_burst_pattern(
    horizon: timedelta = HORIZON, min_count: int = MIN_FAILURES
) -> BurstPattern:
    """Build a pattern matching ``min_count`` failures by one user within ``horizon`` (inclusive)."""
    return BurstPattern(("user_id",), Step("failure", IS_FAILURE), horizon, min_count)


def failure_pair_pattern(limit: timedelta = HORIZON) -> SequencePattern:
    """Build a pattern matching two consecutive failures by one user less than ``limit`` apart."""
    return SequencePattern(
        ("user_id",),
        Step("earlier", IS_FAILURE),
        Step("later", IS_FAILURE),
        limit,
        adjacent=True,
    )


def find_bursts(
    logins: DataFrame, horizon: timedelta = HORIZON, min_count: int = MIN_FAILURES
) -> DataFrame:
    """Return one row per burst of failures, with its distinct IP count."""
    bursts = failure_burst_pattern(horizon, min_count).find(
        logins, count_distinct("ip").alias("ip_count")
    )
    return bursts.withColumnsRenamed(BURST_COLUMNS)


def find_pairs(logins: DataFrame, limit: timedelta = HORIZON) -> DataFrame:
    """Return consecutive failure pairs less than ``limit`` apart. Pairs overlap, so three failures yield two rows."""
    return (
        failure_pair_pattern(limit)
        .find(logins)
        .where("matched")
        .selectExpr(
            "earlier.seq AS first_seq",
            "later.seq AS last_seq",
            "user_id",
            "earlier.ts AS first_fail_ts",
            "later.ts AS last_fail_ts",
            "earlier.ip AS first_ip",
            "later.ip AS last_ip",
        )
    )


def count_false_pair_alerts(logins: DataFrame, limit: timedelta = HORIZON) -> DataFrame:
    """Return daily counts of pair alerts caused by duplicate events, and of users who had only such alerts."""
    is_duplicate = "first_fail_ts = last_fail_ts AND first_ip <=> last_ip"
    per_user_day = find_pairs(logins, limit).groupBy(
        utc_date("first_fail_ts").alias("alert_date"), "user_id"
    )
    per_user_day = per_user_day.agg(
        count("*").alias("alerts"), count_where(is_duplicate).alias("false_alerts")
    )
    return per_user_day.groupBy("alert_date").agg(
        F.sum("alerts").alias("alerts"),
        F.sum("false_alerts").alias("false_alerts"),
        count("*").alias("alerted_users"),
        count_where("false_alerts = alerts").alias("falsely_alerted_users"),
    )


def find_runs(logins: DataFrame, limit: timedelta = HORIZON) -> DataFrame:
    """Merge overlapping failure pairs into runs, so that one row covers an entire sustained attack."""
    timeline = Timeline.of(logins, ["user_id"]).before(
        previous=nearest(f"struct(ts, {IS_FAILURE} AS failed)")
    )
    continues_run = within("previous.ts", "ts", limit) & col("previous.failed")
    failures = timeline.where(IS_FAILURE).runs(~continues_run, "seq").rows
    runs = failures.groupBy(col("run").alias("first_seq"), "user_id").agg(
        F.min("ts").alias("first_fail_ts"),
        F.max("ts").alias("last_fail_ts"),
        count("*").alias("fail_count"),
        count_distinct("ip").alias("ip_count"),
    )
    return runs.where("fail_count >= 2")


def find_suspect_logins(
    logins: DataFrame, min_failures: int = 3, lookback: timedelta = 10 * MINUTE
) -> DataFrame:
    """Return successes directly preceded by at least ``min_failures`` consecutive failures within ``lookback``."""
    next_non_failure = nearest("struct(seq, ip, ts, event_type)", f"NOT {IS_FAILURE}")
    events = Timeline.of(logins, ["user_id"]).after(ending=next_non_failure).rows
    failures = events.where(f"{IS_FAILURE} AND ending.{IS_SUCCESS}").where(
        within("ts", "ending.ts", lookback)
    )
    failures_by_success = failures.groupBy(
        "ending.seq", "user_id", "ending.ip", "ending.ts"
    )
    return failures_by_success.agg(count("*").alias("fail_count")).where(
        f"fail_count >= {min_failures}"
    )


def find_possible_takeovers(logins: DataFrame) -> DataFrame:
    """Return suspect logins, flagging whether the user had an earlier successful login from the same IP."""
    successes = logins.where(f"{IS_SUCCESS} AND ts IS NOT NULL")
    first_successes = successes.groupBy("user_id", "ip").agg(
        F.min(struct("ts", "seq")).alias("debut")
    )
    suspect_logins = skew_aware_join(
        materialize(find_suspect_logins(logins)),
        first_successes,
        ["user_id", "ip"],
        "left",
    )
    known_ip_expr = "coalesce(debut < struct(ts, seq), false) AS known_ip"
    return suspect_logins.selectExpr(
        "seq", "user_id", "ip", "ts", "fail_count", known_ip_expr
    )


def find_password_spraying_ips(
    logins: DataFrame,
    windows: Sliding = Sliding(10 * MINUTE, MINUTE),
    min_users: int = 5,
) -> DataFrame:
    """Return windows in which an IP failed to log in to at least ``min_users`` accounts, which per-user rules miss."""
    attempts = logins.where("user_id IS NOT NULL AND ip IS NOT NULL AND ts IS NOT NULL")
    failed_user_counts = windows.distinct_counts(
        attempts.where(IS_FAILURE), ["ip"], "user_id", "failed_users"
    )
    pane_counts = attempts.groupBy(windows.pane(), "ip").agg(
        count_where(IS_FAILURE).alias("failures"),
        count_where(IS_SUCCESS).alias("successes"),
    )
    totals = windows.combine(
        pane_counts,
        ["ip"],
        F.sum("failures").alias("failures"),
        F.sum("successes").alias("successes"),
    )
    spraying_windows = failed_user_counts.where(f"failed_users >= {min_users}")
    return spraying_windows.join(
        totals.where(f"failures >= {min_users}"), ["window_end", "ip"]
    )


def build_daily_digest(logins: DataFrame) -> DataFrame:
    """Return one row per alerted user and day, with counts of burst alerts, pair alerts and login attempts."""
    bursts = (
        failure_burst_pattern()
        .find(logins)
        .selectExpr("user_id", "first_ts AS ts", "'burst' AS kind")
    )
    pairs = find_pairs(logins).selectExpr("user_id", "first_fail_ts", "'pair'")
    attempts = logins.where("event_type IN ('fail', 'success')").select(
        "user_id", "ts", "event_type"
    )
    kind_by_metric = {
        "burst_alerts": "burst",
        "pair_alerts": "pair",
        "failures": "fail",
        "successes": "success",
    }
    per_user_day = (
        bursts.union(pairs)
        .union(attempts)
        .groupBy("user_id", utc_date("ts").alias("alert_date"))
    )
    digest = per_user_day.agg(
        *[
            count_where(f"kind = '{kind}'").alias(name)
            for name, kind in kind_by_metric.items()
        ]
    )
    return digest.where("burst_alerts + pair_alerts > 0")
