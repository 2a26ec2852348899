"""Site traffic volume metrics: per-section load, spikes, floods and approximate counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    when,
)

from tillwatch.functions import sketches
from tillwatch.functions.columns import count_where
from tillwatch.functions.text import url_section
from tillwatch.functions.time import (
    HOUR,
    MINUTE,
    floor_to,
    period_number,
    shift_timestamp,
    utc_date,
)
from tillwatch.operators.lateness import (
    count_accepted_and_dropped,
    with_prior_max_event_time,
)
from tillwatch.operators.skew import skew_aware_join
from tillwatch.operators.windows import Sliding
from tillwatch.plans.traffic.rankings import WATERMARK_DELAY, LAST_MINUTE
from tillwatch.plans.traffic.visits import IS_POST, IS_SIGNED_IN
from tillwatch.sources.scratch import materialize

_HAS_URL = "url IS NOT NULL AND ts IS NOT NULL"


def compute_section_traffic(requests: DataFrame) -> DataFrame:
    """Compute request, distinct IP, POST and signed-in counts and traffic share per hour and section."""
    group_keys = floor_to("ts", HOUR).alias("hour_start"), url_section("url").alias(
        "section"
    )
    section_counts = materialize(
        requests.where(_HAS_URL)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("requests"),
            count_distinct("ip").alias("ip_count"),
            count_where(IS_POST).alias("posts"),
            count_where(IS_SIGNED_IN).alias("signed_in"),
        )
    )
    # Use a join instead of a window because scanners can generate unbounded distinct sections in one hour.
    hourly_totals = section_counts.groupBy("hour_start").agg(
        F.sum("requests").alias("hour_requests")
    )
    joined_df = skew_aware_join(
        section_counts, hourly_totals, ["hour_start"], spread_by="section"
    )
    return joined_df.selectExpr(
        *section_counts.columns, "requests / hour_requests AS hour_share"
    )


def detect_url_spikes(
    requests: DataFrame,
    prior_minutes: int = 30,
    factor: int = 5,
    min_requests: int = 10,
) -> DataFrame:
    """Return minutes where a URL's count is at least ``factor`` times its mean over the preceding ``prior_minutes``."""
    minute_counts = Sliding(MINUTE, MINUTE).pane_counts(requests, ["url"])
    # Pre-aggregation limits the window to one row per minute, even for hot URLs.
    lookback_window = (
        Window.partitionBy("url")
        .orderBy(period_number("pane", MINUTE))
        .rangeBetween(-prior_minutes, -1)
    )
    prior_count = coalesce(F.sum("cnt").over(lookback_window), lit(0))
    counts = minute_counts.select(
        "url", col("pane").alias("minute_start"), "cnt", prior_count.alias("prior_cnt")
    )
    return counts.where(
        f"cnt >= {min_requests} AND cnt * {prior_minutes} >= prior_cnt * {factor}"
    )


def detect_flood_episodes(
    requests: DataFrame, limit: int = 30, windows: Sliding = LAST_MINUTE
) -> DataFrame:
    """Return runs of consecutive windows in which an IP made more than ``limit`` requests."""
    last_slide_count = when(
        col("pane") >= shift_timestamp("window_end", -windows.slide), col("cnt")
    ).otherwise(0)
    counts = windows.combine(
        windows.pane_counts(requests, ["ip"]),
        ["ip"],
        F.sum("cnt").alias("cnt"),
        F.sum(last_slide_count).alias("added"),
    )
    return windows.streaks(
        counts.where(f"cnt > {limit}"),
        ["ip"],
        F.max("cnt").alias("peak_cnt"),
        expr("min_by(cnt - added, window_end) + sum(added)").alias("requests"),
    )


def count_late_drops(
    requests: DataFrame,
    delay: timedelta = WATERMARK_DELAY,
    windows: Sliding = LAST_MINUTE,
) -> DataFrame:
    """Return ``counted`` and ``dropped`` for each URL and window that loses late events at watermark ``delay``."""
    return count_accepted_and_dropped(
        with_prior_max_event_time(requests.where(_HAS_URL)), "url", windows, delay
    ).where("dropped > 0")


def estimate_distinct_visitors(
    requests: DataFrame, windows: Sliding = LAST_MINUTE
) -> DataFrame:
    """Count requests and estimate distinct IPs per window by merging per-pane sketches."""
    panes = requests.where("ip IS NOT NULL AND ts IS NOT NULL").groupBy(windows.pane())
    return windows.combine(
        panes.agg(
            count("*").alias("requests"),
            sketches.distinct_sketch("ip").alias("addresses"),
        ),
        [],
        F.sum("requests").alias("requests"),
        sketches.estimate_distinct("addresses").alias("est_ips"),
    )


def estimate_heavy_hitter_urls(
    requests: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find URLs with at least ``min_share`` of each day's requests using a fixed-size sketch.

    The count error is at most ``min_share / 20`` of the daily total. There are no false negatives,
    but URLs below the threshold by less than that error may be included.
    """
    sketch_size = sketches.frequency_sketch_size(min_share / 20)
    by_hour = requests.where(_HAS_URL).groupBy(floor_to("ts", HOUR).alias("hour"))
    hourly_df = by_hour.agg(
        count("*").alias("requests"),
        sketches.frequency_sketch("url", sketch_size).alias("urls"),
    )
    daily_df = hourly_df.groupBy(utc_date("hour").alias("event_date")).agg(
        F.sum("requests").alias("day_requests"),
        sketches.estimate_top_k("urls", int(2 / min_share), sketch_size).alias("top"),
    )
    heavy_hitters = daily_df.select("*", inline("top")).where(
        f"count >= {min_share} * day_requests"
    )
    return heavy_hitters.selectExpr(
        "event_date", "item AS url", "count AS est_cnt", "day_requests"
    )
