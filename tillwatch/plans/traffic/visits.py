"""Sessionization and navigation analysis.

A visit is a session of requests from one IP, ordered by event time and then arrival, that ends at a gap of 30 minutes or more.
The navigation reports operate on pages: URLs with the query string removed, excluding static assets.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    lit,
    row_number,
    session_window,
    when,
)

from tillwatch.functions.columns import count_where
from tillwatch.functions.text import url_page
from tillwatch.functions.time import MICROSECOND, MINUTE, format_interval, within
from tillwatch.operators import walks
from tillwatch.operators.timeline import Timeline, nearest
from tillwatch.plans.traffic.rankings import WATERMARK_DELAY, read_request_stream
from tillwatch.sources.endpoints import Endpoint
from tillwatch.sources.scratch import materialize
from tillwatch.streaming.job import Job, Output, RunConfig

VISIT_GAP = 30 * MINUTE
CHECKOUT = "/checkout"

IS_ASSET = "startswith(url, '/static/')"
IS_POST = "http_method = 'POST'"
IS_SIGNED_IN = "user_id NOT IN ('', '-')"


def start_visits_job(
    spark: SparkSession,
    source: Endpoint,
    output: str,
    *,
    gap: timedelta = VISIT_GAP,
    delay: timedelta = WATERMARK_DELAY,
    time_zone: str = "UTC",
    run: RunConfig = RunConfig(),
) -> Job:
    """Sessionize requests, including static assets, and write each completed visit to the ``visits`` table."""
    job = Job(spark, output, run, gap=gap)
    requests = job.with_watermark(
        read_request_stream(job, source, time_zone), delay, "ip IS NOT NULL"
    )
    # Spark merges adjacent session windows, so subtract a microsecond to start a new visit at exactly the gap.
    visits = requests.groupBy(
        "ip", session_window("ts", format_interval(gap - MICROSECOND))
    ).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("requests"),
        count_where(IS_POST).alias("posts"),
    )
    return job.append(visits.drop("session_window"), Output("visits"))


def compute_landing_page_stats(requests: DataFrame) -> DataFrame:
    """Count visits, bounces, visits that reach checkout, and page requests per landing page."""
    pages = _build_page_timeline(requests).sessions(VISIT_GAP, "struct(seq, page)").rows
    visits = pages.groupBy("run.seq", col("run.page").alias("landing_page")).agg(
        count("*").alias("pages"), bool_or(col("page") == CHECKOUT).alias("checked_out")
    )
    return visits.groupBy("landing_page").agg(
        count("*").alias("visits"),
        count_where("pages = 1").alias("bounces"),
        count_where("checked_out").alias("checkouts"),
        F.sum("pages").alias("page_requests"),
    )


def find_top_navigation_paths(requests: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` most common three-page sequences within a visit, ignoring reloads."""
    page_changes = _with_next_page(requests).where("next_page IS DISTINCT FROM page")
    transitions = page_changes.after(onward=nearest("struct(next_page)")).rows
    paths = transitions.selectExpr(
        "page AS page_1", "next_page AS page_2", "onward.next_page AS page_3"
    ).dropna()
    sort_order = [desc("cnt"), *paths.columns]
    top_paths = (
        paths.groupBy(*paths.columns)
        .agg(count("*").alias("cnt"))
        .orderBy(*sort_order)
        .limit(n)
    )
    rank = row_number().over(Window.partitionBy(lit(0)).orderBy(*sort_order))
    return top_paths.select(rank.cast("bigint").alias("rank_no"), "*")


def compute_page_ranks(requests: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank over the page transition graph, excluding self-loops."""
    transitions = _count_page_transitions(requests)
    ranks = walks.page_rank(
        transitions.selectExpr("source AS node").distinct(),
        transitions.where("source <> target"),
        damping,
    )
    return ranks.selectExpr("node AS page", "score")


def compute_checkout_probabilities(
    requests: DataFrame, max_steps: int = 10
) -> DataFrame:
    """Compute each page's probability of reaching checkout within ``max_steps`` in a Markov chain of observed transitions."""
    transitions = _count_page_transitions(requests)
    pages = transitions.groupBy(col("source").alias("page")).agg(
        F.sum("weight").alias("requests")
    )
    probabilities = walks.compute_reach_probability(
        transitions, CHECKOUT, max_steps
    ).withColumnRenamed("node", "page")
    return pages.join(probabilities, "page", "left").fillna(0.0, ["chance"])


def _build_page_timeline(requests: DataFrame) -> Timeline:
    pages = requests.where(f"NOT {IS_ASSET}").select(
        "ip", "ts", "seq", url_page("url").alias("page")
    )
    return Timeline.of(pages, ["ip"])


def _with_next_page(requests: DataFrame) -> Timeline:
    """Add ``next_page`` to each page request; it is null for the last request of a visit."""
    timeline = _build_page_timeline(requests).after(
        successor=nearest("struct(ts, page)")
    )
    return timeline.with_columns(
        next_page=when(within("ts", "successor.ts", VISIT_GAP), col("successor.page"))
    )


def _count_page_transitions(requests: DataFrame) -> DataFrame:
    """Count transitions from each ``source`` page to each ``target`` page. A null target marks the end of a visit."""
    transitions = _with_next_page(requests).rows.selectExpr(
        "page AS source", "next_page AS target"
    )
    return materialize(
        transitions.groupBy("source", "target").agg(count("*").alias("weight"))
    )
