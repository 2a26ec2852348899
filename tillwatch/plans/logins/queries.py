"""Run the login jobs on a directory of input tables. Outputs are temporary and last until the application exits."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.skew import build_hot_key_condition
from tillwatch.plans.logins import (
    address_model,
    alerts,
    backtest,
    followup,
    live,
    networks,
)
from tillwatch.plans.shop.behavior import IS_BUY
from tillwatch.sources.lines import BEHAVIOR_LINE_FORMAT, LOGIN_LINE_FORMAT
from tillwatch.sources.scratch import materialize, new_scratch_path
from tillwatch.sources.tables import load
from tillwatch.streaming.replay import ReplaySource, replay


def _load_login_feed(spark: SparkSession, tables: str) -> ReplaySource:
    return ReplaySource.of_lines(load(spark, tables, "login_feed"), LOGIN_LINE_FORMAT)


def login_fail_bursts_job(
    spark: SparkSession, tables: str, batches: int = 1
) -> DataFrame:
    """Replay the login archive through the streaming burst detector and return its warnings."""
    logins = ReplaySource.of(load(spark, tables, "login_events"))
    return replay(live.burst_warnings_job, logins, batches=batches).table("warnings")


def login_fail_pairs_job(
    spark: SparkSession, tables: str, batches: int = 1
) -> DataFrame:
    """Replay the login feed through the streaming pair detector and return its warnings."""
    return (
        replay(live.pair_warnings_job, _load_login_feed(spark, tables), batches=batches)
        .table("warnings")
        .drop("label")
    )


def account_lockouts_stream(
    spark: SparkSession, tables: str, batches: int = 1
) -> DataFrame:
    """Return the 15-minute account lockouts triggered by alerts on the login feed."""
    return replay(
        live.lockout_job, _load_login_feed(spark, tables), batches=batches
    ).table("locks")


def dedup_logins_stream(
    spark: SparkSession, tables: str, batches: int = 1
) -> DataFrame:
    """Return the deduplicated login feed."""
    return replay(
        live.deduplicate_job, _load_login_feed(spark, tables), batches=batches
    ).table("logins")


def new_ip_logins_stream(
    spark: SparkSession, tables: str, batches: int = 1
) -> DataFrame:
    """Return the feed's successful logins from IPs that are new for the user."""
    archive = load(spark, tables, "login_events")
    job = replay(
        live.new_ip_logins_job,
        _load_login_feed(spark, tables),
        batches=batches,
        login_events=archive,
    )
    return job.table("new_addresses")


def buys_after_failed_logins_stream(
    spark: SparkSession, tables: str, batches: int = 1
) -> DataFrame:
    """Return the behavior topic's purchases by users with a failed login in the preceding 30 minutes."""
    topic = ReplaySource.of_lines(
        load(spark, tables, "behavior_topic"), BEHAVIOR_LINE_FORMAT
    )
    feed = _load_login_feed(spark, tables)
    buyers = BEHAVIOR_LINE_FORMAT.events(topic.rows).where(IS_BUY).select("user_id")
    failed_login_users = (
        LOGIN_LINE_FORMAT.events(feed.rows).where(alerts.IS_FAILURE).select("user_id")
    )
    hot_key_condition = build_hot_key_condition(
        buyers.union(failed_login_users), ["user_id"]
    )
    return replay(
        live.risky_purchases_job, topic, feed, batches=batches, heavy=hot_key_condition
    ).table("purchases")


def login_fail_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Return all bursts of failed logins in the archive."""
    return alerts.find_bursts(load(spark, tables, "login_events"))


def login_fail_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return all pairs of consecutive failed logins less than two seconds apart in the archive."""
    return alerts.find_pairs(load(spark, tables, "login_events"))


def false_login_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily counts of pair alerts caused by duplicate failure events."""
    return alerts.count_false_pair_alerts(load(spark, tables, "login_events"))


def login_fail_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per sustained attack (a run of closely spaced failed logins)."""
    return alerts.find_runs(load(spark, tables, "login_events"))


def logins_after_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Return possible account takeovers: successful logins that directly follow several failures."""
    return alerts.find_possible_takeovers(load(spark, tables, "login_events"))


def password_spraying(spark: SparkSession, tables: str) -> DataFrame:
    """Return IPs with failed logins on at least five accounts within ten minutes."""
    return alerts.find_password_spraying_ips(load(spark, tables, "login_events"))


def login_alert_digest(spark: SparkSession, tables: str) -> DataFrame:
    """Return one summary row per alerted user and day."""
    return alerts.build_daily_digest(load(spark, tables, "login_events"))


def purchases_after_suspect_login(spark: SparkSession, tables: str) -> DataFrame:
    """Return purchases made less than an hour after a suspect login."""
    return followup.find_purchases_at_risk(
        load(spark, tables, "login_events"), load(spark, tables, "behaviors")
    )


def alerted_ip_web_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each alerted IP's web requests around the time of its login alerts."""
    return followup.summarize_web_activity_near_alerts(
        load(spark, tables, "login_events"), load(spark, tables, "web_requests")
    )


def attack_rings(spark: SparkSession, tables: str) -> DataFrame:
    """Group attacking IPs and their target accounts into rings (connected components)."""
    return networks.find_attack_rings(load(spark, tables, "login_events"))


def account_risk_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Return each account's graph distance from an IP labeled malicious."""
    return networks.compute_risk_distances(
        load(spark, tables, "login_events"), load(spark, tables, "ip_reviews")
    )


def login_rule_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate twenty candidate failed-login rules against analyst verdicts."""
    return backtest.backtest_rules(
        load(spark, tables, "login_events"), load(spark, tables, "ip_reviews")
    )
