"""Streaming jobs for the order feed.

``heavy`` is a SQL predicate that identifies hot keys: orders with too many events for a single task.
It defaults to the placeholder id 0. Hot keys are sharded across tasks, which does not affect the results.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from tillwatch.functions.time import SECOND
from tillwatch.operators.patterns import MAX_SEQ
from tillwatch.operators.windows import Sliding
from tillwatch.plans.orders.deadlines import (
    CREATE,
    DEADLINE,
    IS_OUTAGE,
    OUTAGE_WINDOWS,
    PAY,
    timely_payment_pattern,
    statuses,
)
from tillwatch.sources.endpoints import Endpoint, ParquetFolder
from tillwatch.sources.lines import ORDER_LINE_FORMAT
from tillwatch.sources.tables import SCHEMAS
from tillwatch.streaming.job import Job, Output, RunConfig
from tillwatch.streaming.lanes import Sharding
from tillwatch.streaming.outputs import maintain_summaries
from tillwatch.streaming.patterns import count_outcomes, detect_successions

WATERMARK_DELAY = SECOND
IS_PLACEHOLDER = "order_id = 0"

# Result message and label for each order status.
PAID_MESSAGE = "pay successfully!"
PAID_LABEL = "pay order"
TIMEOUT_MESSAGE = "timeout!"
TIMEOUT_LABEL = "timeout order"


def order_timeout_job(
    spark: SparkSession,
    source: Endpoint,
    output: str,
    *,
    deadline: timedelta = DEADLINE,
    delay: timedelta = WATERMARK_DELAY,
    heavy: str = IS_PLACEHOLDER,
    paid_table: str = "paid",
    timeout_table: str = "timed_out",
    run: RunConfig = RunConfig(),
) -> Job:
    """Write each created order to ``paid_table`` once paid, or to ``timeout_table`` when its deadline expires."""
    job = Job(spark, output, run, deadline=deadline, heavy=heavy)
    pattern = timely_payment_pattern(deadline)
    events = job.with_watermark(
        job.parse(source, ORDER_LINE_FORMAT, numbered=True), delay, pattern.concerns
    )

    def build_output(table: str, status: str, message: str, label: str) -> Output:
        message_columns = {"result_msg": lit(message), "label": lit(label)}
        return Output(
            table,
            lambda batch: batch.where(col("status") == status)
            .withColumns(message_columns)
            .drop("status"),
            text="format_string('%s> OrderResult(%d,%s)', label, order_id, result_msg)",
        )

    return job.append(
        statuses(detect_successions(events, pattern, Sharding.of(job, heavy))),
        build_output(paid_table, "paid", PAID_MESSAGE, PAID_LABEL),
        build_output(timeout_table, "timeout", TIMEOUT_MESSAGE, TIMEOUT_LABEL),
    )


def resume_open_orders_job(
    spark: SparkSession,
    source: Endpoint,
    output: str,
    *,
    open_orders: str,
    deadline: timedelta = DEADLINE,
    delay: timedelta = WATERMARK_DELAY,
    heavy: str = IS_PLACEHOLDER,
    run: RunConfig = RunConfig(),
) -> Job:
    """Resolve the orders that ``write_open_orders`` saved at ``open_orders`` and write them to ``settled``.

    They are loaded into state in the first micro-batch and do not advance the watermark. A payment in
    the feed sorts after a saved create with the same timestamp.
    """
    job = Job(spark, output, run, deadline=deadline, heavy=heavy)
    payments = job.with_watermark(
        job.parse(source, ORDER_LINE_FORMAT), delay, PAY.where
    )
    creates = job.read(ParquetFolder(open_orders, SCHEMAS["order_events"]))
    events = (
        payments.withColumn("seq", lit(MAX_SEQ)).select(*creates.columns).union(creates)
    )
    settled = statuses(
        detect_successions(
            events, timely_payment_pattern(deadline), Sharding.of(job, heavy)
        )
    )
    return job.append(settled.drop("deadline_ts"), Output("settled"))


def timeout_rate_job(
    spark: SparkSession,
    source: Endpoint,
    output: str,
    *,
    window: timedelta = OUTAGE_WINDOWS.size,
    slide: timedelta = OUTAGE_WINDOWS.slide,
    deadline: timedelta = DEADLINE,
    alarm: str = IS_OUTAGE,
    delay: timedelta = WATERMARK_DELAY,
    heavy: str = IS_PLACEHOLDER,
    run: RunConfig = RunConfig(),
) -> Job:
    """Write the order timeout rate per sliding window to ``timeout_rates``, to detect payment outages.

    Outcomes are windowed by their deadline, so each window is emitted once, after its last order is resolved.
    ``alarm`` is a SQL predicate on ``created``, ``timed_out`` and ``timeout_rate``.
    """
    job = Job(
        spark, output, run, window=window, slide=slide, deadline=deadline, heavy=heavy
    )
    pattern = timely_payment_pattern(deadline)
    events = job.with_watermark(
        job.parse(source, ORDER_LINE_FORMAT, numbered=True), delay, pattern.concerns
    )
    counts = Sliding(window, slide).aggregate(
        count_outcomes(events, pattern, Sharding.of(job, heavy)),
        [],
        expr("sum(weight) AS created"),
        expr("sum(if(matched, 0, weight)) AS timed_out"),
        lag=deadline,
    )
    rates = counts.selectExpr("*", "timed_out / created AS timeout_rate").withColumn(
        "alarm", expr(alarm)
    )
    return job.append(rates, Output("timeout_rates"))


def order_state_job(
    spark: SparkSession,
    source: Endpoint,
    output: str,
    *,
    order_events: DataFrame,
    run: RunConfig = RunConfig(),
) -> Job:
    """Upsert each order's current state from the feed into ``orders``, bootstrapping the table from the archive.

    The latest event is chosen by event time; ties prefer the feed, then the later arrival.
    No watermark is needed because the result does not depend on processing order.
    """
    job = Job(spark, output, run.without_clock())
    updates = _events_to_states(
        job.parse(source, ORDER_LINE_FORMAT, numbered=True), from_feed=True
    )
    return maintain_summaries(
        job,
        "orders",
        updates,
        _merge_states,
        _events_to_states(order_events, from_feed=False),
    )


def _events_to_states(events: DataFrame, from_feed: bool) -> DataFrame:
    return events.where("order_id IS NOT NULL AND ts IS NOT NULL").selectExpr(
        "order_id",
        "1L AS event_count",
        f"if({CREATE.where}, ts, NULL) AS first_create_ts",
        f"if({PAY.where}, ts, NULL) AS first_pay_ts",
        "ts AS last_ts",
        f"{from_feed} AS last_from_feed",
        "seq AS last_seq",
        "event_type AS last_event_type",
    )


def _merge_states(states: DataFrame) -> DataFrame:
    merged = states.groupBy("order_id").agg(
        F.sum("event_count").alias("event_count"),
        F.min("first_create_ts").alias("first_create_ts"),
        F.min("first_pay_ts").alias("first_pay_ts"),
        F.max(struct("last_ts", "last_from_feed", "last_seq", "last_event_type")).alias(
            "latest"
        ),
    )
    return merged.select("*", "latest.*").drop("latest")
