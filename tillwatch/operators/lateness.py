"""Estimate how many archived events a streaming job would have dropped as late, based on arrival order.

These figures are the worst case, in which the watermark advances after every event. A micro-batch
job advances it less often and drops fewer events.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tillwatch.functions.columns import not_null_sql
from tillwatch.functions.time import shift_timestamp
from tillwatch.operators.timeline import Timeline, greatest
from tillwatch.operators.windows import Sliding


def with_prior_max_event_time(
    events: DataFrame, feed_keys: Sequence[str] = ()
) -> DataFrame:
    """Drop events with a null ``ts`` and add ``newest``, the maximum event time of earlier arrivals in the feed."""
    return (
        Timeline.of(events.where(not_null_sql("ts")), feed_keys, ["seq"])
        .before(newest=greatest("ts"))
        .rows
    )


def count_accepted_and_dropped(
    events: DataFrame, key: str, windows: Sliding, watermark_delay: timedelta
) -> DataFrame:
    """Count the events that a job with ``watermark_delay`` would have accepted and dropped, per window and key.

    Expects the output of ``with_prior_max_event_time``. A late event is dropped only from windows that have closed.
    """
    watermark = shift_timestamp("newest", -watermark_delay)
    closed_until = when(watermark > col("ts"), windows.pane(watermark)).alias(
        "closed_until"
    )
    return windows.combine(
        events.where(not_null_sql(key))
        .groupBy(windows.pane(), key, closed_until)
        .count(),
        [key],
        expr("sum(if(window_end <= closed_until, 0, count)) AS counted"),
        expr("sum(if(window_end <= closed_until, count, 0)) AS dropped"),
    )
