"""Batch reports on order payments."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    least,
    lit,
    median,
    percentile_approx,
    sequence,
    timestamp_micros,
    when,
)

from tillwatch.functions.time import (
    HOUR,
    MICROSECOND,
    MINUTE,
    floor_to,
    to_micros,
    period_number,
    shift_timestamp,
    utc_date,
    within,
)
from tillwatch.operators.lateness import with_prior_max_event_time
from tillwatch.operators.timeline import Timeline, nearest
from tillwatch.operators.windows import Sliding
from tillwatch.plans.orders.deadlines import (
    CREATE,
    DEADLINE,
    IS_OUTAGE,
    OUTAGE_WINDOWS,
    PAY,
    timely_payment_pattern,
    compute_payment_waits,
)
from tillwatch.plans.orders.live import WATERMARK_DELAY
from tillwatch.sources.scratch import materialize

# The quantile sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def compute_hourly_conversion(
    order_events: DataFrame, deadline: timedelta = DEADLINE
) -> DataFrame:
    """Aggregate on-time payment counts, rates and wait times by order creation hour."""
    on_time_wait = when(within("create_ts", "pay_ts", deadline), col("wait_s"))
    created = count("*")
    paid = count(on_time_wait)
    return (
        compute_payment_waits(order_events)
        .groupBy(floor_to("create_ts", HOUR).alias("hour_start"))
        .agg(
            created.alias("created"),
            paid.alias("paid"),
            (created - paid).alias("timed_out"),
            (paid / created).alias("pay_rate"),
            avg(on_time_wait).alias("mean_wait_s"),
            # The exact median keeps one counter per distinct wait: only a few hundred, as times are whole seconds.
            median(on_time_wait).alias("median_wait_s"),
        )
    )


def find_outages(
    order_events: DataFrame,
    windows: Sliding = OUTAGE_WINDOWS,
    deadline: timedelta = DEADLINE,
) -> DataFrame:
    """Find runs of consecutive windows that would trigger the streaming timeout alarm, with their peak rate."""
    creates_by_pane = compute_payment_waits(order_events).groupBy(
        windows.pane("create_ts")
    )
    is_timed_out = ~within("create_ts", "pay_ts", deadline)
    panes = creates_by_pane.agg(
        count("*").alias("created"), count_if(is_timed_out).alias("timed_out")
    )
    counts = windows.combine(
        panes,
        [],
        F.sum("created").alias("created"),
        F.sum("timed_out").alias("timed_out"),
    )
    peak_rate = expr("max(timed_out / created) AS peak_timeout_rate")
    return windows.streaks(
        counts.where(IS_OUTAGE), [], count("*").alias("window_count"), peak_rate
    )


def estimate_wait_quantiles(
    order_events: DataFrame, percentiles: tuple[int, ...] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of payment wait time by creation date, including late payments."""
    waits = compute_payment_waits(order_events).where("wait_s IS NOT NULL")
    daily_stats = waits.groupBy(utc_date("create_ts").alias("create_date")).agg(
        percentile_approx(
            "wait_s", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
        ).alias("wait_s"),
        count("*").alias("wait_count"),
    )
    daily_stats = daily_stats.withColumn(
        "percentile", lit(list(percentiles)).cast("array<bigint>")
    )
    return daily_stats.select(
        "create_date", inline(arrays_zip("percentile", "wait_s")), "wait_count"
    )


def sweep_deadlines(order_events: DataFrame, max_minutes: int = 60) -> DataFrame:
    """Count the orders that would be paid on time under each deadline from one minute to ``max_minutes``."""
    deadline_bucket = (
        f"least(floor(wait_s / 60) + 1, {max_minutes + 1}) AS deadline_min"
    )
    creates = compute_payment_waits(order_events).selectExpr(
        deadline_bucket, "1L AS gained"
    )
    deadlines = order_events.sparkSession.range(1, max_minutes + 1).selectExpr(
        "id", "0L"
    )
    histogram = (
        creates.union(deadlines)
        .groupBy("deadline_min")
        .agg(F.sum("gained").alias("gained"))
    )
    # A single partition is safe here: one row per deadline, plus one for the orders that miss every deadline.
    global_window = Window.partitionBy(lit(0))
    paid = F.sum("gained").over(global_window.orderBy("deadline_min"))
    timed_out = F.sum("gained").over(global_window) - paid
    sweep = histogram.select(
        "deadline_min", paid.alias("paid"), timed_out.alias("timed_out"), "gained"
    )
    return sweep.where(f"deadline_min <= {max_minutes}")


def compute_backlog(
    order_events: DataFrame, deadline: timedelta = DEADLINE
) -> DataFrame:
    """Count the creates that are neither paid nor timed out at each minute boundary."""
    closed_ts = least("pay_ts", shift_timestamp("create_ts", deadline))
    first_minute = period_number(shift_timestamp("create_ts", -MICROSECOND), MINUTE) + 1
    last_minute = period_number(shift_timestamp(closed_ts, -MICROSECOND), MINUTE)
    open_minutes = when(
        first_minute <= last_minute, sequence(first_minute, last_minute)
    )
    creates_by_minute = compute_payment_waits(order_events).withColumn(
        "minute", explode(open_minutes)
    )
    return creates_by_minute.groupBy(
        timestamp_micros(col("minute") * to_micros(MINUTE)).alias("minute_ts")
    ).agg(
        count("*").alias("open_creates"),
        count_distinct("order_id").alias("open_orders"),
        F.min("create_ts").alias("oldest_create_ts"),
    )


def find_unmatched_payments(
    order_events: DataFrame, deadline: timedelta = DEADLINE
) -> DataFrame:
    """Find payments that match no create and may need a refund, labeled ``orphan``, ``repeated`` or ``late``."""
    timeline = Timeline.of(
        order_events.where(timely_payment_pattern(deadline).concerns), ["order_id"]
    )
    events = timeline.before(
        create_ts=nearest("ts", CREATE.where), follows_payment=nearest(PAY.where)
    ).rows
    anomaly = (
        when(isnull("create_ts"), "orphan")
        .when(col("follows_payment"), "repeated")
        .when(~within("create_ts", "ts", deadline), "late")
    )
    payments = (
        events.where(PAY.where)
        .withColumn("anomaly", anomaly)
        .where("anomaly IS NOT NULL")
    )
    return payments.selectExpr(
        "seq AS pay_seq", "order_id", "ts AS pay_ts", "create_ts", "anomaly"
    )


def find_outcomes_lost_to_lateness(
    order_events: DataFrame,
    deadline: timedelta = DEADLINE,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Find creates that a streaming job with watermark delay ``delay`` would drop or incorrectly time out."""
    arrivals = with_prior_max_event_time(order_events.where("order_id IS NOT NULL"))
    is_on_time = isnull("newest") | within("ts", "newest", delay)
    flagged_events = arrivals.withColumn("on_time", is_on_time).drop("newest")
    timeline = Timeline.of(
        materialize(flagged_events.where(timely_payment_pattern(deadline).concerns)),
        ["order_id"],
    )
    events = timeline.after(
        pay_ts=nearest("ts", PAY.where),
        seen_pay_ts=nearest("ts", f"{PAY.where} AND on_time"),
    ).rows

    def derive_status(pay_ts_column: str) -> Column:
        return when(within("ts", pay_ts_column, deadline), "paid").otherwise("timeout")

    outcomes = events.where(CREATE.where).select(
        col("seq").alias("create_seq"),
        "order_id",
        col("ts").alias("create_ts"),
        derive_status("pay_ts").alias("true_status"),
        when(col("on_time"), derive_status("seen_pay_ts"))
        .otherwise("missed")
        .alias("live_status"),
    )
    return outcomes.where("true_status <> live_status")
