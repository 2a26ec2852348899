"""Per-key event patterns and batch pattern matching.

Each key's events are ordered by ``ts``, with the arrival sequence number ``seq`` as the tiebreaker.
``tillwatch.streaming.patterns`` matches the same patterns in a stream.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, struct, when

from tillwatch.functions.columns import Expression, as_column
from tillwatch.functions.time import shift_timestamp, within
from tillwatch.operators.timeline import Timeline, nearest

# Sequence number that sorts an event after all others with the same timestamp.
MAX_SEQ = 2**63 - 1


@dataclass(frozen=True)
class Step:
    """A named predicate on a single event."""

    name: str
    where: Expression

    @property
    def holds(self) -> Column:
        """The predicate, with null treated as false."""
        return as_column(self.where).eqNullSafe(True)


@dataclass(frozen=True)
class SequencePattern:
    """An event matching ``first`` followed, strictly less than ``limit`` later, by one matching ``then``.

    If ``adjacent``, the second must be the key's very next event; otherwise it is the first subsequent
    event that matches. Matches may overlap, and one event may complete several.
    """

    keys: tuple[str, ...]
    first: Step
    then: Step
    limit: timedelta
    adjacent: bool = False

    def __post_init__(self) -> None:
        if self.limit <= timedelta(0):
            raise ValueError(f"The time limit must be positive, not {self.limit}")

    @property
    def concerns(self) -> Column:
        """Whether an event is relevant to the pattern."""
        return (
            lit(True)
            if self.adjacent
            else as_column(self.first.where) | as_column(self.then.where)
        )

    def find(
        self, events: DataFrame, order: tuple[str, ...] = ("ts", "seq")
    ) -> DataFrame:
        """Return one row per event matching ``first``: the keys, a struct per step, ``deadline_ts`` and ``matched``.

        The second struct holds the successor even if it missed the deadline, and is null if there is none.
        """
        event = struct(*[name for name in events.columns if name not in self.keys])
        candidate = struct(when(self.then.holds, event).alias("event"))
        successor = nearest(candidate, None if self.adjacent else self.then.holds)
        timeline = Timeline.of(events.where(self.concerns), self.keys, order).after(
            _next=successor
        )
        return timeline.rows.where(self.first.holds).select(
            *self.keys,
            event.alias(self.first.name),
            col("_next.event").alias(self.then.name),
            shift_timestamp("ts", self.limit).alias("deadline_ts"),
            within("ts", "_next.event.ts", self.limit).alias("matched"),
        )


@dataclass(frozen=True)
class BurstPattern:
    """At least ``min_count`` hits for one key in quick succession, with no other event between them.

    A hit is added to the key's buffer and sets a timer ``horizon`` later; any other event clears the
    buffer. A timer fires after all events up to and including its timestamp, emits an alert if the
    buffer holds enough hits, and clears it. Timers are never cancelled, so a stale timer from an
    earlier hit can close a burst early: six hits a second apart produce a single alert for three hits.
    """

    keys: tuple[str, ...]
    hit: Step
    horizon: timedelta
    min_count: int

    def __post_init__(self) -> None:
        if self.horizon <= timedelta(0) or self.min_count < 1:
            raise ValueError(
                "A burst needs a positive horizon and a positive minimum count"
            )

    def find(self, events: DataFrame, *aggregations: Column) -> DataFrame:
        """Return one row per alert: the keys, ``alert_ts``, ``first_ts``, ``last_ts``, ``hits`` and ``aggregations``.

        Timers are modelled as extra rows that sort after events with the same timestamp. A hit then
        counts towards an alert if and only if the next non-hit row is a timer.
        """
        timer_flags = when(self.hit.holds, expr("array(false, true)")).otherwise(
            expr("array(false)")
        )
        events_with_timers = events.withColumn(
            "_timer", explode(timer_flags)
        ).withColumn(
            "ts",
            when(col("_timer"), shift_timestamp("ts", self.horizon)).otherwise(
                col("ts")
            ),
        )
        is_hit = self.hit.holds & ~col("_timer")
        timeline = Timeline.of(events_with_timers, self.keys, ("ts", "_timer", "seq"))
        with_next_flush = timeline.after(
            _flush=nearest("struct(_timer, ts)", ~is_hit)
        ).rows
        burst_aggs = (
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("hits"),
        )
        return (
            with_next_flush.where(is_hit & col("_flush._timer"))
            .groupBy(*self.keys, col("_flush.ts").alias("alert_ts"))
            .agg(*burst_aggs, *aggregations)
            .where(f"hits >= {self.min_count}")
        )
