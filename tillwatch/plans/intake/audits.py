"""Data quality reports on missing messages, invalid rows and out-of-order events."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tillwatch.functions.columns import count_where
from tillwatch.functions.time import HOUR, period_number, seconds_between, utc_date
from tillwatch.operators.lateness import with_prior_max_event_time
from tillwatch.operators.skew import build_hot_key_condition
from tillwatch.session import get_parallelism

# Target number of rows per task when counting duplicates.
_ROWS_PER_TASK = 150_000
# By default, Spark shuffles to at most this many partitions without buffering rows in memory to sort them.
_UNBUFFERED_TASKS = 200


@dataclass(frozen=True)
class Expectation:
    """An archive's required key, the accepted values of its type column, and the column identifying the actor."""

    key: str
    type_column: str
    types: tuple[str, ...]
    actor: str


ARCHIVES = {
    "behaviors": Expectation(
        "item_id", "behavior", ("pv", "cart", "fav", "buy"), "user_id"
    ),
    "web_requests": Expectation(
        "url", "http_method", ("GET", "POST", "HEAD", "OPTIONS"), "ip"
    ),
    "login_events": Expectation(
        "user_id", "event_type", ("fail", "success", "logout", "captcha"), "user_id"
    ),
    "order_events": Expectation(
        "order_id", "event_type", ("create", "pay", "other"), "order_id"
    ),
}


def audit_partition_offsets(messages: DataFrame) -> DataFrame:
    """Count deliveries, distinct messages, null messages and offset gaps per topic partition.

    Offsets are packed into a bitmap of 64-bit words, so a partition is never sorted and the shuffle is
    1/64 of the topic. A run of consecutive offsets starts at each set bit whose predecessor is unset.
    """
    bit_mask = "shiftleft(1L, CAST(msg_offset & 63 AS int))"
    bitmaps = messages.groupBy(
        "topic_partition", expr("msg_offset >> 6").alias("word")
    ).agg(
        count("*").alias("deliveries"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        expr(f"bit_or({bit_mask})").alias("present"),
        expr(f"bit_or(if(line IS NULL, {bit_mask}, 0L))").alias("empty"),
    )
    # A run spanning two adjacent words is counted in both, so find these boundary crossings to subtract them.
    boundaries = bitmaps.selectExpr(
        "topic_partition",
        "explode(array(if(present & 1 = 1, word, NULL), if(present < 0, word + 1, NULL))) AS border",
    )
    crossings = (
        boundaries.dropna()
        .groupBy("topic_partition", "border")
        .count()
        .where("count = 2")
    )
    grouped = bitmaps.unionByName(crossings, allowMissingColumns=True).groupBy(
        "topic_partition"
    )
    return grouped.agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum(bit_count("present")).alias("messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        expr(
            "max(last_offset) - min(first_offset) + 1 - sum(bit_count(present))"
        ).alias("missing_offsets"),
        expr("sum(bit_count(present & ~(present << 1))) - count(border) - 1").alias(
            "gap_count"
        ),
        F.sum(bit_count("empty")).alias("null_messages"),
    )


def audit_archive_quality(archives: Mapping[str, DataFrame]) -> DataFrame:
    """Count null keys, unknown types and duplicate rows per archive and day."""
    return reduce(
        DataFrame.union,
        [
            _compute_quality_metrics(name, df, ARCHIVES[name])
            for name, df in archives.items()
        ],
    )


def _compute_quality_metrics(
    name: str, df: DataFrame, expected: Expectation
) -> DataFrame:
    events = _count_copies(df, expected.actor)
    copies = col("copies")
    return events.groupBy(
        lit(name).alias("source_table"), utc_date("ts").alias("event_date")
    ).agg(
        F.sum(copies).alias("row_count"),
        F.sum(when(isnull(expected.key), copies).otherwise(0)).alias("null_keys"),
        F.sum(
            when(col(expected.type_column).isin(*expected.types), 0).otherwise(copies)
        ).alias("odd_types"),
        F.sum(copies - 1).alias("resent_rows"),
    )


def _count_copies(df: DataFrame, actor_col: str) -> DataFrame:
    """Return the distinct rows, ignoring ``seq``, with their occurrence count as ``copies``.

    Map-side aggregation saves little when most rows are unique. Rows with the same actor and hour are similar and
    compress well, so they go to the same partition. Hot actor-hours are pre-aggregated and shuffled by the full row.
    """
    partition_cols = [actor_col, "_hour"]
    # Put ``ts`` first so that the rarely changing columns are adjacent and compress as one run.
    events = df.select(
        "ts", *df.drop("seq", "ts").columns, period_number("ts", HOUR).alias("_hour")
    )

    def count_occurrences(subset_df: DataFrame) -> DataFrame:
        return (
            subset_df.groupBy(*subset_df.columns)
            .agg(count("*").alias("copies"))
            .drop("_hour")
        )

    num_tasks = ceil(df.count() / _ROWS_PER_TASK)
    min_tasks = get_parallelism(df.sparkSession)
    # A task holds its groups twice (partial and final aggregation), so the cap must allow for twice the tasks.
    if 2 * min_tasks <= _UNBUFFERED_TASKS:
        num_tasks = min(num_tasks, _UNBUFFERED_TASKS)
    is_hot = expr(
        (
            num_tasks > 1
            and build_hot_key_condition(events, partition_cols, min_part=1 / num_tasks)
        )
        or "false"
    )
    non_hot_df = events.where(~is_hot).repartition(
        max(num_tasks, min_tasks), *partition_cols
    )
    return count_occurrences(non_hot_df).union(count_occurrences(events.where(is_hot)))


def count_late_arrivals(
    archives: Mapping[str, DataFrame],
    delays_s: Sequence[int] = (0, 1, 10, 60, 600, 3600),
) -> DataFrame:
    """For each archive and delay, count rows that lag the maximum event time seen so far by more than that delay."""
    event_times = [
        df.select(lit(name).alias("source_table"), "seq", "ts")
        for name, df in archives.items()
    ]
    arrivals = with_prior_max_event_time(
        reduce(DataFrame.union, event_times), ["source_table"]
    )
    lag = greatest(floor(seconds_between("ts", "newest")), lit(0))
    lags = arrivals.select("source_table", lag.alias("lag_s"))
    late_counts = [
        struct(
            lit(delay).cast("bigint").alias("delay_s"),
            count_where(f"lag_s > {delay}").alias("late_rows"),
        )
        for delay in delays_s
    ]
    profile = lags.groupBy("source_table").agg(
        count("*").alias("row_count"),
        F.max("lag_s").alias("max_lag_s"),
        array(*late_counts).alias("delays"),
    )
    df = profile.select("*", inline("delays"))
    return df.select("source_table", "delay_s", "row_count", "late_rows", "max_lag_s")
