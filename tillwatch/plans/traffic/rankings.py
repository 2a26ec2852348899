"""Top URLs or IP addresses by request count over a one-minute sliding window.

All requests are counted regardless of HTTP method. URLs are matched exactly, including the query string.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.time import DAY, MINUTE, SECOND, shift_timestamp
from tillwatch.operators.ranking import LeaderboardTemplate
from tillwatch.operators.windows import Sliding
from tillwatch.sources.endpoints import Endpoint
from tillwatch.sources.lines import ACCESS_LOG_LINE_FORMAT
from tillwatch.streaming.job import Job, RunConfig
from tillwatch.streaming.outputs import publish_rankings

LAST_MINUTE = Sliding(MINUTE, 5 * SECOND)
TOP_N = 5
WATERMARK_DELAY = MINUTE

# Leaderboard templates; the Chinese labels mean "time" and "traffic".
_SEPARATOR_LINE = "=" * 29 + "\n"
LEADERBOARDS = {
    "url": LeaderboardTemplate(
        _SEPARATOR_LINE + "时间：{window_end}\n",
        "No{rank}:URL={key}流量={count}\n",
        _SEPARATOR_LINE,
    ),
    "ip": LeaderboardTemplate(
        _SEPARATOR_LINE + "时间：{window_end}\n",
        "No{rank}:IP={key}流量={count}\n",
        _SEPARATOR_LINE,
    ),
}


def top_traffic(
    requests: DataFrame, by: str = "url", windows: Sliding = LAST_MINUTE, n: int = TOP_N
) -> DataFrame:
    """Return the ``n`` values of column ``by`` with the most requests in each window."""
    return windows.top(requests, by, n)


def read_request_stream(job: Job, source: Endpoint, time_zone: str) -> DataFrame:
    """Read requests from a source of either typed records or raw log lines with timestamps in ``time_zone``."""
    if source.holds_lines:
        return job.parse(source, replace(ACCESS_LOG_LINE_FORMAT, time_zone=time_zone))
    return job.events(source)


def top_traffic_job(
    spark: SparkSession,
    source: Endpoint,
    output: str,
    *,
    by: str = "url",
    window: timedelta = LAST_MINUTE.size,
    slide: timedelta = LAST_MINUTE.slide,
    n: int = TOP_N,
    delay: timedelta = WATERMARK_DELAY,
    time_zone: str = "UTC",
    board: LeaderboardTemplate | None = None,
    run: RunConfig = RunConfig(),
) -> Job:
    """Write each closed window's top ``n`` values of ``by`` (url or ip) to ``rankings`` and ``leaderboards``."""
    if by not in LEADERBOARDS:
        raise ValueError(
            f"Traffic can be ranked by {' or '.join(LEADERBOARDS)}, not by {by}"
        )
    # Spark's watermark starts at 1970. Shift event time forward ~2000 years, in whole slides, so earlier requests are not late.
    time_offset = 2000 * 365 * DAY // slide * slide
    job = Job(spark, output, run, by=by, window=window, slide=slide, ahead=time_offset)
    shifted_requests = read_request_stream(job, source, time_zone).withColumn(
        "ts", shift_timestamp("ts", time_offset)
    )
    requests = job.with_watermark(shifted_requests, delay, f"{by} IS NOT NULL")
    return publish_rankings(
        job,
        requests,
        by,
        Sliding(window, slide),
        n,
        board or LEADERBOARDS[by],
        time_offset,
    )
