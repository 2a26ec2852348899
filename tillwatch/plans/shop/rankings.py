"""Rankings of the most viewed items over a one-hour sliding window, and reports built on them.

A view is an event whose behavior is exactly ``pv``. Resent events are not deduplicated, and ties are broken
by ascending item id.
"""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    desc,
    exists,
    explode,
    lit,
    sequence,
    unix_date,
)

from tillwatch.functions import sketches
from tillwatch.functions.time import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    period_number,
    shift_timestamp,
    utc_date,
)
from tillwatch.operators.lateness import (
    count_accepted_and_dropped,
    with_prior_max_event_time,
)
from tillwatch.operators.ranking import LeaderboardTemplate, rank_counts, top_n
from tillwatch.operators.skew import skew_aware_join
from tillwatch.operators.windows import Sliding
from tillwatch.plans.shop.behavior import IS_BUY, IS_CART, IS_VIEW, tallies
from tillwatch.sources.files import SharedPath
from tillwatch.sources.scratch import materialize
from tillwatch.sources.sinks import (
    cluster_for_write,
    read_table,
    overwrite_partitions,
    overwrite_where,
    with_event_date,
)

LAST_HOUR = Sliding(HOUR, 5 * MINUTE)
TOP_N = 3
WATERMARK_DELAY = timedelta(0)

# Leaderboard text template; the Chinese labels mean "time", "item id" and "views".
_SEPARATOR_LINE = "=" * 30 + "\n"
LEADERBOARD = LeaderboardTemplate(
    _SEPARATOR_LINE + "时间： {window_end}\n",
    "No{rank}: 商品ID={key}浏览量={count}\n",
    _SEPARATOR_LINE,
)

_HAS_ITEM = "item_id IS NOT NULL AND ts IS NOT NULL"


def rank_items(
    behaviors: DataFrame, windows: Sliding = LAST_HOUR, n: int = TOP_N
) -> DataFrame:
    """Return the ``n`` most viewed items in each window."""
    return windows.top(behaviors.where(IS_VIEW), "item_id", n)


def backfill(
    behaviors: DataFrame,
    output: str,
    windows: Sliding = LAST_HOUR,
    n: int = TOP_N,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Write rankings to ``output/rankings``, partitioned by window end date, overwriting the dates covered.

    To reprocess a period, pass the archive with ``start`` and ``end``. Windows ending in ``[start, end)`` are
    overwritten, and only their events are read. Otherwise, the covered dates are those with input events, and
    a stored window that overlaps another stored date is preserved, since the input contains only part of it.
    """
    spark = behaviors.sparkSession
    path = f"{output}/rankings"
    if (start is None) != (end is None):
        raise ValueError("A period needs both a start and an end")
    if start:
        behaviors = behaviors.where(
            (col("ts") >= start - windows.size) & (col("ts") < end)
        )
    ranking = with_event_date(rank_items(behaviors, windows, n), "window_end")
    existing = read_table(spark, path, ranking.schema)
    if start:
        partition_filter = col("event_date").between(
            utc_date(lit(start)), utc_date(lit(end - MICROSECOND))
        )
        is_covered = (col("window_end") >= start) & (col("window_end") < end)
        ranking = ranking.where(is_covered)
    elif SharedPath(spark, path).exists():
        partition_filter, is_covered = _coverage_conditions(
            behaviors, existing, windows.size
        )
    else:
        return overwrite_partitions(
            cluster_for_write(ranking, "event_date"), path, "event_date"
        ).drop("event_date")
    preserved = materialize(existing.where(partition_filter & ~is_covered))
    merged = ranking.join(preserved, "window_end", "left_anti").unionByName(preserved)
    overwrite_where(
        cluster_for_write(merged, "event_date"), path, partition_filter, "event_date"
    )
    return read_table(spark, path, ranking.schema).drop("event_date")


def _coverage_conditions(
    behaviors: DataFrame, existing: DataFrame, window_size: timedelta
) -> tuple[Column, Column]:
    """Return predicates for the date partitions the input's windows can end in, and for the windows it fully covers."""
    input_days = behaviors.agg(collect_set(period_number("ts", DAY))).first()[0]
    partition_filter = unix_date("event_date").isin(
        {
            day + offset
            for day in input_days
            for offset in range(math.ceil(window_size / DAY) + 1)
        }
    )
    window_days = sequence(
        *(
            period_number(shift_timestamp("window_end", -lookback), DAY)
            for lookback in (window_size, MICROSECOND)
        )
    )

    def overlaps(days: list[int]) -> Column:
        return exists(window_days, lambda day: day.isin(days))

    other_days = existing.where(partition_filter & ~overlaps(input_days)).select(
        explode(window_days).alias("day")
    )
    return partition_filter, overlaps(input_days) & ~overlaps(
        other_days.agg(collect_set("day")).first()[0]
    )


def rank_excluding_users(
    behaviors: DataFrame,
    excluded_users: DataFrame,
    windows: Sliding = LAST_HOUR,
    n: int = TOP_N,
) -> DataFrame:
    """Rank items, ignoring views from any ``user_id`` in ``excluded_users``, such as bots."""
    return rank_items(
        skew_aware_join(
            behaviors.where(IS_VIEW), excluded_users, ["user_id"], "left_anti"
        ),
        windows,
        n,
    )


def rank_per_category(
    behaviors: DataFrame, windows: Sliding = LAST_HOUR, n: int = TOP_N
) -> DataFrame:
    """Rank items within each category, using the ``category_id`` recorded on each view."""
    return windows.top(behaviors.where(IS_VIEW), "item_id", n, ["category_id"])


def rank_trending_items(
    behaviors: DataFrame, windows: Sliding = LAST_HOUR, n: int = TOP_N
) -> DataFrame:
    """Return the ``n`` items with the largest increase in views over the preceding window of the same size."""
    counts = windows.counts_with_previous(behaviors.where(IS_VIEW), ["item_id"])
    return top_n(
        counts.where("cnt > prev_cnt"),
        ["window_end"],
        [F.expr("prev_cnt - cnt"), "item_id"],
        n,
    )


def streaks(
    behaviors: DataFrame, windows: Sliding = LAST_HOUR, n: int = TOP_N
) -> DataFrame:
    """Return each run of consecutive windows in which an item is ranked, with its best rank and peak view count."""
    return windows.streaks(
        rank_items(behaviors, windows, n),
        ["item_id"],
        count("*").alias("window_count"),
        F.min("rank_no").alias("best_rank"),
        F.max("cnt").alias("peak_cnt"),
    )


def compute_item_conversion(
    behaviors: DataFrame, windows: Sliding = LAST_HOUR, n: int = TOP_N
) -> DataFrame:
    """Return each ranked item with its viewer, cart and buy counts for the same window.

    The expensive distinct count runs only on the events of ranked items.
    """
    ranking = materialize(rank_items(behaviors, windows, n))
    top_item_events = skew_aware_join(
        behaviors.where(_HAS_ITEM),
        ranking.select("item_id").distinct(),
        ["item_id"],
        "left_semi",
    )
    viewers = windows.distinct_counts(
        top_item_events.where(IS_VIEW), ["item_id"], "user_id", "viewers"
    )
    panes = top_item_events.where(f"{IS_CART} OR {IS_BUY}").groupBy(
        windows.pane(), "item_id"
    )
    sales = windows.combine(
        panes.agg(*tallies("carts", "buys")),
        ["item_id"],
        F.sum("carts").alias("carts"),
        F.sum("buys").alias("buys"),
    )
    join_keys = ["window_end", "item_id"]
    item_metrics = (
        ranking.join(viewers, join_keys, "left")
        .join(sales, join_keys, "left")
        .fillna(0)
    )
    return item_metrics.selectExpr(
        "window_end",
        "rank_no",
        "item_id",
        "cnt AS page_views",
        "viewers",
        "carts",
        "buys",
        "buys / cnt AS buy_rate",
    )


def find_ranks_lost_to_lateness(
    behaviors: DataFrame,
    delay: timedelta = WATERMARK_DELAY,
    windows: Sliding = LAST_HOUR,
    n: int = TOP_N,
) -> DataFrame:
    """Return the ranks whose item or count is incorrect when a watermark of ``delay`` drops late events.

    Events of every behavior type advance the watermark.
    """
    counts = count_accepted_and_dropped(
        with_prior_max_event_time(behaviors).where(IS_VIEW), "item_id", windows, delay
    )
    stacked = counts.selectExpr(
        "*", "stack(2, 'true', counted + dropped, 'live', counted) AS (version, cnt)"
    )
    ranks = rank_counts(
        stacked.where("cnt > 0"), "item_id", n, ["window_end", "version"]
    )
    pivoted = ranks.groupBy("window_end", "rank_no").pivot("version", ["true", "live"])
    comparison = pivoted.agg(
        F.max("item_id").alias("item_id"), F.max("cnt").alias("cnt")
    )
    return comparison.where(
        "NOT (true_item_id <=> live_item_id AND true_cnt <=> live_cnt)"
    )


def estimate_ranking(
    behaviors: DataFrame,
    windows: Sliding = LAST_HOUR,
    n: int = TOP_N,
    max_error: float = 0.01,
) -> DataFrame:
    """Estimate the ranking from one fixed-size frequency sketch per pane.

    Counts are off by at most ``max_error`` times the window's total views. If no item's count exceeds the
    sketch's error bound, the sketch returns no items. Any viewed item is then an equally valid result,
    so each pane also keeps up to ``n`` fallback items to fill the ranks.
    """
    sketch_size = max(sketches.frequency_sketch_size(max_error / 2), 100 * n)
    fallback_exprs = {
        f"filler_{bucket}": f"min(if(pmod(xxhash64(item_id), {n}) = {bucket}, item_id, NULL))"
        for bucket in range(n)
    }
    panes = behaviors.where(f"{IS_VIEW} AND {_HAS_ITEM}").groupBy(windows.pane())
    summaries = windows.combine(
        panes.agg(
            count("*").alias("views"),
            sketches.frequency_sketch("item_id", sketch_size).alias("items"),
            *[F.expr(expr).alias(name) for name, expr in fallback_exprs.items()],
        ),
        [],
        F.sum("views").alias("window_views"),
        sketches.estimate_top_k("items", 16 * n, sketch_size).alias("frequent"),
        array_compact(array(*map(F.min, fallback_exprs))).alias("fillers"),
    )
    fallback_items = "transform(array_except(fillers, frequent.item), item -> struct(item, 1L AS count))"
    candidates = summaries.selectExpr(
        "window_end",
        f"inline(concat(frequent, {fallback_items})) AS (item_id, est_cnt)",
        "window_views",
    )
    return top_n(candidates, ["window_end"], [desc("est_cnt"), "item_id"], n)
