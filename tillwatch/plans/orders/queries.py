"""Run the order jobs on a directory of input tables. Outputs are kept only for the application's lifetime."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.skew import build_hot_key_condition
from tillwatch.plans.orders import deadlines, live, reports, risk
from tillwatch.sources.lines import ORDER_LINE_FORMAT
from tillwatch.sources.scratch import new_scratch_path
from tillwatch.sources.tables import load
from tillwatch.streaming.job import Job
from tillwatch.streaming.replay import ReplaySource, replay


def _load_order_feed(spark: SparkSession, tables: str) -> ReplaySource:
    return ReplaySource.of_lines(load(spark, tables, "order_feed"), ORDER_LINE_FORMAT)


def _replay_order_feed(
    start: Callable[..., Job], spark: SparkSession, tables: str, **settings: Any
) -> Job:
    """Replay the order feed through a deadline job configured with the feed's hot keys."""
    feed = _load_order_feed(spark, tables)
    return replay(
        start,
        feed,
        heavy=build_hot_key_condition(
            ORDER_LINE_FORMAT.events(feed.rows), ["order_id"]
        ),
        **settings
    )


def order_timeout_job(spark: SparkSession, tables: str, batches: int = 1) -> DataFrame:
    """Return the union of paid and timed-out orders from the streaming timeout job."""
    job = _replay_order_feed(live.order_timeout_job, spark, tables, batches=batches)
    return job.table("paid").union(job.table("timed_out"))


def order_timeout_rate_stream(
    spark: SparkSession, tables: str, batches: int = 1
) -> DataFrame:
    """Return the streaming order timeout rate over a one-hour sliding window."""
    return _replay_order_feed(
        live.timeout_rate_job, spark, tables, batches=batches
    ).table("timeout_rates")


def order_state_upsert_stream(
    spark: SparkSession, tables: str, batches: int = 1
) -> DataFrame:
    """Return the current state of each order after applying the archive and the feed."""
    archive = load(spark, tables, "order_events")
    job = replay(
        live.order_state_job,
        _load_order_feed(spark, tables),
        batches=batches,
        order_events=archive,
    )
    return job.table("orders").drop("last_from_feed", "last_seq")


def order_status(spark: SparkSession, tables: str) -> DataFrame:
    """Classify every archived create as paid or timed out."""
    return deadlines.write_order_statuses(
        load(spark, tables, "order_events"), new_scratch_path(spark, "statuses")
    )


def unpaid_orders_job(spark: SparkSession, tables: str) -> DataFrame:
    """Return the orders still unpaid after 15 minutes, with any late payment."""
    return deadlines.write_unpaid_orders(
        load(spark, tables, "order_events"), new_scratch_path(spark, "unpaid")
    )


def signup_to_purchase(spark: SparkSession, tables: str) -> DataFrame:
    """Label each signup in the generic event table by whether a purchase follows within a day."""
    return deadlines.find_signup_conversions(load(spark, tables, "events"))


def order_conversion_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Return hourly on-time payment counts, rates and wait times."""
    return reports.compute_hourly_conversion(load(spark, tables, "order_events"))


def payment_outages(spark: SparkSession, tables: str) -> DataFrame:
    """Return the historical periods in which most orders timed out."""
    return reports.find_outages(load(spark, tables, "order_events"))


def pay_wait_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Return the approximate daily median and tail percentiles of payment wait time."""
    return reports.estimate_wait_quantiles(load(spark, tables, "order_events"))


def order_deadline_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Count the orders paid on time under each candidate deadline from 1 to 60 minutes."""
    return reports.sweep_deadlines(load(spark, tables, "order_events"))


def open_orders_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Count the orders awaiting payment at each minute boundary."""
    return reports.compute_backlog(load(spark, tables, "order_events"))


def payment_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Return orphan, repeated and late payments."""
    return reports.find_unmatched_payments(load(spark, tables, "order_events"))


def order_outcomes_lost_to_lateness(spark: SparkSession, tables: str) -> DataFrame:
    """Return the orders that would be missed or misclassified with a one-second watermark delay."""
    return reports.find_outcomes_lost_to_lateness(load(spark, tables, "order_events"))
