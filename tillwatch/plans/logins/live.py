"""Streaming jobs for the login feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillwatch.functions.text import fill_template
from tillwatch.functions.time import HOUR, MINUTE, SECOND
from tillwatch.operators.skew import skew_aware_join
from tillwatch.plans.logins.alerts import (
    BURST_COLUMNS,
    HORIZON,
    IS_FAILURE,
    IS_SUCCESS,
    MIN_FAILURES,
    failure_burst_pattern,
    failure_pair_pattern,
)
from tillwatch.plans.shop.behavior import IS_BUY
from tillwatch.sources.endpoints import Endpoint
from tillwatch.sources.lines import BEHAVIOR_LINE_FORMAT, LOGIN_LINE_FORMAT
from tillwatch.sources.sinks import create_table_if_not_exists
from tillwatch.streaming import patterns
from tillwatch.streaming.job import Job, Output, RunConfig
from tillwatch.streaming.lanes import Sharding, clamp_event_time

WATERMARK_DELAY = SECOND

# Warning templates in Chinese: "n consecutive failed logins within s seconds", and the same for exactly two.
BURST_MESSAGE = "{seconds}秒内连续登陆失败{fail_count}次"
PAIR_MESSAGE = "在{seconds}秒内连续2次登陆失败！"
PAIR_LABEL = "warning"

_WARNING_TEXT = (
    "format_string('Warning(%d,%d,%d,%s)', user_id, "
    "unix_seconds(first_fail_ts), unix_seconds(last_fail_ts), warning_msg)"
)


def burst_warnings_job(
    spark: SparkSession,
    source: Endpoint,
    output: str,
    *,
    horizon: timedelta = HORIZON,
    min_count: int = MIN_FAILURES,
    delay: timedelta = WATERMARK_DELAY,
    message: str = BURST_MESSAGE,
    run: RunConfig = RunConfig(),
) -> Job:
    """Write to ``warnings`` whenever a user has ``min_count`` failed logins within ``horizon``, regardless of IP.

    ``source`` must provide typed login events rather than raw lines.
    """
    job = Job(spark, output, run, horizon=horizon)
    logins = job.with_watermark(
        clamp_event_time(job.events(source)), delay, "user_id IS NOT NULL"
    )
    bursts = patterns.detect_bursts(
        logins, failure_burst_pattern(horizon, min_count), Sharding.of(job)
    )
    warnings = bursts.drop("alert_ts").withColumnsRenamed(BURST_COLUMNS)
    warning_msg = fill_template(
        message, seconds=_seconds_literal(horizon), fail_count="fail_count"
    )
    return job.append(
        warnings.withColumn("warning_msg", warning_msg),
        Output("warnings", text=_WARNING_TEXT),
    )


def pair_warnings_job(
    spark: SparkSession,
    source: Endpoint,
    output: str,
    *,
    limit: timedelta = HORIZON,
    delay: timedelta = WATERMARK_DELAY,
    message: str = PAIR_MESSAGE,
    run: RunConfig = RunConfig(),
) -> Job:
    """Write to ``warnings`` whenever a user has two consecutive failed logins less than ``limit`` apart."""
    job = Job(spark, output, run, limit=limit)
    logins = job.with_watermark(
        job.parse(source, LOGIN_LINE_FORMAT, numbered=True), delay
    )
    pairs = patterns.detect_successions(
        logins, failure_pair_pattern(limit), Sharding.of(job), matches_only=True
    )
    warnings = pairs.selectExpr(
        "earlier.seq AS first_seq",
        "user_id",
        "earlier.ts AS first_fail_ts",
        "later.ts AS last_fail_ts",
    )
    message_cols = {
        "warning_msg": fill_template(message, seconds=_seconds_literal(limit)),
        "label": lit(PAIR_LABEL),
    }
    return job.append(
        warnings.withColumns(message_cols),
        Output("warnings", text=f"concat(label, '> ', {_WARNING_TEXT})"),
    )


def lockout_job(
    spark: SparkSession,
    source: Endpoint,
    output: str,
    *,
    lock: timedelta = 15 * MINUTE,
    limit: timedelta = HORIZON,
    delay: timedelta = WATERMARK_DELAY,
    run: RunConfig = RunConfig(),
) -> Job:
    """Group pair alerts into account lockouts in the ``locks`` table, so that each attack triggers one action.

    An alert starts a lockout if none is active. Subsequent alerts are counted but do not extend it, so each
    row is finalized and written when its lockout expires.
    """
    job = Job(spark, output, run, limit=limit, lock=lock)
    sharding = Sharding.of(job)
    logins = job.with_watermark(
        job.parse(source, LOGIN_LINE_FORMAT, numbered=True), delay
    )
    alerts = patterns.count_matches(logins, failure_pair_pattern(limit), sharding)
    periods = patterns.aggregate_fixed_periods(alerts, ["user_id"], lock, sharding)
    lockouts = periods.selectExpr(
        "user_id",
        "start_ts AS locked_ts",
        "end_ts AS unlock_ts",
        "weight AS alert_count",
    )
    return job.append(lockouts, Output("locks"))


def deduplicate_job(
    spark: SparkSession,
    source: Endpoint,
    output: str,
    *,
    memory: timedelta = 3 * HOUR,
    run: RunConfig = RunConfig(),
) -> Job:
    """Write deduplicated events to the ``logins`` table, since a duplicate failure would raise a false alert.

    Deduplication state is retained for ``memory`` in event time; older events are dropped and reported as late.
    """
    job = Job(spark, output, run)
    logins = job.with_watermark(job.parse(source, LOGIN_LINE_FORMAT), memory).select(
        *LOGIN_LINE_FORMAT.columns
    )
    return job.append(logins.dropDuplicates(), Output("logins"))


def new_ip_logins_job(
    spark: SparkSession,
    source: Endpoint,
    output: str,
    *,
    login_events: DataFrame,
    run: RunConfig = RunConfig(),
) -> Job:
    """Write successful logins to ``new_addresses`` when the archive has no success for that user and IP.

    Lookup tables are built from the archive once, on the first run. Users missing from them are not reported.
    The lookups stay partitioned by join key, so joining to them shuffles only a batch's distinct (user, IP) pairs.
    """
    job = Job(spark, output, run.without_clock())
    history = login_events.where(
        f"{IS_SUCCESS} AND user_id IS NOT NULL AND ip IS NOT NULL"
    )
    known_ips = create_table_if_not_exists(
        history.select("user_id", "ip").distinct(), f"{output}/known_addresses"
    )
    known_users = create_table_if_not_exists(
        known_ips.groupBy("user_id").agg(count("*").alias("known_ips")),
        f"{output}/known_users",
    )
    known_ips, known_users = job.hold(known_ips, "user_id", "ip"), job.hold(
        known_users, "user_id"
    )

    def filter_new_ip_logins(successes: DataFrame) -> DataFrame:
        user_ips = successes.select("user_id", "ip").distinct()
        new_ips = user_ips.join(known_ips, ["user_id", "ip"], "left_anti").join(
            known_users, "user_id"
        )
        return skew_aware_join(successes, new_ips, ["user_id", "ip"]).select(
            "seq", "user_id", "ip", "ts", "known_ips"
        )

    logins = job.parse(source, LOGIN_LINE_FORMAT, numbered=True)
    return job.append(
        logins.where(IS_SUCCESS), Output("new_addresses", filter_new_ip_logins)
    )


def risky_purchases_job(
    spark: SparkSession,
    behavior_source: Endpoint,
    login_source: Endpoint,
    output: str,
    *,
    lookback: timedelta = 30 * MINUTE,
    delay: timedelta = MINUTE,
    heavy: str = "",
    run: RunConfig = RunConfig(),
) -> Job:
    """Write buy events to ``purchases`` when the user had a failed login less than ``lookback`` earlier.

    A purchase is evaluated once both streams' watermarks have passed it, so either stream can run ahead.
    Spark checkpoints only the minimum watermark, so after a restart both must receive data before output resumes.
    ``heavy`` is a SQL condition identifying hot-key users whose events should be distributed across many tasks.
    """
    job = Job(spark, output, run, lookback=lookback, heavy=heavy)
    behaviors = job.parse(
        behavior_source, BEHAVIOR_LINE_FORMAT, quarantine="behavior_quarantine"
    )
    logins = job.parse(login_source, LOGIN_LINE_FORMAT, quarantine="login_quarantine")
    purchase_cols = ["topic_partition", "msg_offset", "user_id", "item_id"]
    flagged = patterns.filter_preceded_by(
        job.with_watermark(behaviors, delay, IS_BUY).select(*purchase_cols, "ts"),
        job.with_watermark(logins, delay, IS_FAILURE),
        ["user_id"],
        lookback,
        Sharding.of(job, heavy),
    )
    purchases = flagged.selectExpr(
        *purchase_cols,
        "ts AS buy_ts",
        "marks AS fail_count",
        "last_mark_ts AS last_fail_ts",
    )
    return job.append(purchases, Output("purchases"))


def _seconds_literal(duration: timedelta) -> Column:
    return lit(f"{duration.total_seconds():g}")
