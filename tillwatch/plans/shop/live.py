"""Streaming jobs that consume the behavior topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillwatch.functions.time import HOUR, MINUTE
from tillwatch.operators.patterns import MAX_SEQ, Step, SequencePattern
from tillwatch.operators.ranking import LeaderboardTemplate
from tillwatch.operators.windows import Sliding
from tillwatch.plans.intake.ingest import read_behavior_messages
from tillwatch.plans.shop.behavior import IS_BUY, IS_CART, IS_VIEW, COUNT_CONDITIONS
from tillwatch.plans.shop.rankings import LEADERBOARD, WATERMARK_DELAY, LAST_HOUR, TOP_N
from tillwatch.sources.endpoints import Endpoint
from tillwatch.sources.lines import BEHAVIOR_LINE_FORMAT
from tillwatch.streaming.deliveries import MESSAGE_ID_COLUMNS
from tillwatch.streaming.job import Job, Output, RunConfig
from tillwatch.streaming.lanes import Sharding
from tillwatch.streaming.outputs import maintain_summaries, publish_rankings
from tillwatch.streaming.patterns import detect_successions


def hot_items_job(
    spark: SparkSession,
    source: Endpoint,
    output: str,
    *,
    window: timedelta = LAST_HOUR.size,
    slide: timedelta = LAST_HOUR.slide,
    n: int = TOP_N,
    delay: timedelta = WATERMARK_DELAY,
    board: LeaderboardTemplate = LEADERBOARD,
    run: RunConfig = RunConfig(),
) -> Job:
    """Write each closed window's most viewed items to ``rankings``, and as text to ``leaderboards``."""
    job = Job(spark, output, run, window=window, slide=slide)
    views = job.with_watermark(job.parse(source, BEHAVIOR_LINE_FORMAT), delay, IS_VIEW)
    return publish_rankings(job, views, "item_id", Sliding(window, slide), n, board)


def provisional_hot_items_job(
    spark: SparkSession,
    source: Endpoint,
    output: str,
    *,
    window: timedelta = LAST_HOUR.size,
    slide: timedelta = LAST_HOUR.slide,
    n: int = TOP_N,
    refresh: timedelta = 5 * MINUTE,
    delay: timedelta = WATERMARK_DELAY,
    run: RunConfig = RunConfig(),
) -> Job:
    """Write a ranking snapshot of all open windows to ``hot_lists`` at every ``refresh`` interval of event time.

    A snapshot counts the views before its ``as_of`` and is written by the micro-batch that advances the
    watermark to that time. The output is therefore independent of micro-batch boundaries.
    """
    job = Job(spark, output, run, window=window, slide=slide, refresh=refresh)
    windows = Sliding(window, slide)
    views = job.with_watermark(
        job.parse(source, BEHAVIOR_LINE_FORMAT), delay, IS_VIEW
    ).select("*", windows.pane())
    pane_counts = Sliding(window, refresh).aggregate(
        views, ["item_id", "pane"], count("*").alias("cnt")
    )
    snapshot_output = Output(
        "hot_lists", lambda panes: windows.top_so_far(panes, "item_id", n)
    )
    return job.append(
        pane_counts.withColumnRenamed("window_end", "as_of"), snapshot_output
    )


def item_totals_job(
    spark: SparkSession, source: Endpoint, output: str, *, run: RunConfig = RunConfig()
) -> Job:
    """Maintain per-item running totals and first and last event times in ``item_totals``, deduplicating messages."""
    job = Job(spark, output, run.without_clock())
    indicator_exprs = [
        f"if({condition}, 1L, 0L) AS {name}"
        for name, condition in COUNT_CONDITIONS.items()
    ]
    messages = read_behavior_messages(job, source)
    updates = messages.selectExpr(
        *MESSAGE_ID_COLUMNS,
        "item_id",
        *indicator_exprs,
        "ts AS first_ts",
        "ts AS last_ts",
    )

    def aggregate_totals(totals: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in COUNT_CONDITIONS]
        time_bounds = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias(
            "last_ts"
        )
        return totals.groupBy("item_id").agg(*sums, *time_bounds)

    return maintain_summaries(job, "item_totals", updates, aggregate_totals)


def abandoned_carts_job(
    spark: SparkSession,
    source: Endpoint,
    output: str,
    *,
    deadline: timedelta = HOUR,
    delay: timedelta = MINUTE,
    heavy: str = "",
    run: RunConfig = RunConfig(),
) -> Job:
    """Write to ``abandoned_carts`` each item that a user added to the cart and did not buy before the deadline.

    ``heavy`` is a SQL predicate matching hot (user, item) keys whose events should be sharded across tasks.
    """
    job = Job(spark, output, run, deadline=deadline, heavy=heavy)
    pattern = SequencePattern(
        ("user_id", "item_id"), Step("cart", IS_CART), Step("buy", IS_BUY), deadline
    )
    events = job.with_watermark(
        job.parse(source, BEHAVIOR_LINE_FORMAT), delay, pattern.concerns
    )
    # A purchase with the same timestamp clears the cart regardless of arrival order. Cart events can be
    # in any order, and numbering them by partition id lets duplicates of a hot key be sharded.
    sequenced_events = events.withColumn(
        "seq", expr(f"if({IS_BUY}, {MAX_SEQ}, spark_partition_id())")
    )
    carts = detect_successions(sequenced_events, pattern, Sharding.of(job, heavy))
    abandoned = carts.where("NOT matched").selectExpr(
        "user_id", "item_id", "cart.ts AS cart_ts", "deadline_ts"
    )
    # Duplicate cart events share a deadline and thus a micro-batch, so per-batch deduplication is enough.
    return job.append(abandoned, Output("abandoned_carts", DataFrame.distinct))
