"""Sliding event-time windows.

Spark's built-in ``window`` copies each event into every window containing it before aggregating: twelve
copies for a one-hour window with a five-minute slide. A stream needs that to emit each window as soon as
it closes. Elsewhere it is avoided in two ways:

* Counts are stored in wide format, one row per key and *strip* (a run of consecutive windows).
* Other measures are pre-aggregated per *pane*, a time interval that no window boundary crosses.

In both cases rows are exploded only after the last shuffle, and hot keys are pre-aggregated before the first.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from math import ceil, gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, greatest

from tillwatch.functions.columns import Expression, not_null_sql
from tillwatch.functions.time import (
    MICROSECOND,
    floor_to,
    format_interval,
    to_micros,
    shift_timestamp,
)
from tillwatch.operators.ranking import rank_counts, top_n
from tillwatch.operators.skew import build_hot_key_condition
from tillwatch.session import get_parallelism

# A strip has 2 ** 4 windows. A key's strips and panes are aggregated in blocks of 2 ** 8 windows, each in one task.
_STRIP_BITS = 4
_BLOCK_BITS = 8
_BLOCK_START = f"_block << {_BLOCK_BITS}"
_BLOCK_STOP = f"((_block + 1) << {_BLOCK_BITS}) - 1"

# Target number of (event, window) pairs to count and sort per task.
_PAIRS_PER_TASK = 3_000_000


@dataclass(frozen=True)
class Sliding:
    """End-exclusive windows of length ``size`` that start at every multiple of ``slide``.

    Event time is read from ``ts``. Results identify a window by its ``window_end``.
    """

    size: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.size:
            raise ValueError(
                f"The slide must be positive and at most the window size: {self}"
            )

    @property
    def pane_size(self) -> timedelta:
        """The pane duration. Equals the slide if the size is a multiple of it."""
        return gcd(to_micros(self.size), to_micros(self.slide)) * MICROSECOND

    @property
    def events_per_task(self) -> int:
        """The target number of events per task, given the number of windows that each event falls in."""
        return ceil(_PAIRS_PER_TASK / ceil(self.size / self.slide))

    def pane(self, ts: Expression = "ts") -> Column:
        """Return the start of the pane containing ``ts``, as column ``pane``."""
        return floor_to(ts, self.pane_size).alias("pane")

    def ends(self, ts: str) -> Column:
        """Return an array with the end time of each window containing ``ts``."""
        return expr(
            f"transform(sequence({self._first(ts)}, {self._last(ts)}), n -> {self._end('n')})"
        )

    def panes(self, window_end: str) -> Column:
        """Return an array with the start time of each pane in a window."""
        start = f"timestamp_micros(unix_micros({window_end}) - n * {to_micros(self.pane_size)}L)"
        return expr(
            f"transform(sequence(1, {self.size // self.pane_size}), n -> {start})"
        )

    def aggregate(
        self,
        events: DataFrame,
        keys: Sequence[str],
        *measures: Column,
        lag: timedelta = timedelta(0),
    ) -> DataFrame:
        """Compute arbitrary aggregates per window and key on a batch or streaming DataFrame.

        An event belongs to the windows containing ``ts - lag``.
        Measures may use ``_elapsed``, the microseconds from the start of the window to that time.
        Keyed events are repartitioned first, because a scan sizes its tasks by bytes, before rows are exploded.
        """
        if keys:
            events = events.repartition(
                get_parallelism(events.sparkSession), *keys, floor_to("ts", self.size)
            )
        window = F.window(
            "ts",
            format_interval(self.size),
            format_interval(self.slide),
            format_interval(lag % self.slide),
        )
        elapsed = "unix_micros(ts) - unix_micros(window.start) AS _elapsed"
        grouped = (
            events.withColumn("window", window)
            .selectExpr("*", elapsed)
            .groupBy("window", *keys)
            .agg(*measures)
        )
        return grouped.select(
            shift_timestamp("window.end", -lag).alias("window_end"),
            *grouped.columns[1:],
        )

    def strip_counts(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row of counts per strip and key for a batch or streaming DataFrame.

        ``window_end`` is the end of the strip's last window. A strip is aggregated as one longer window,
        so a stream emits its counts only after all of its windows have closed.
        """
        width = 1 << _STRIP_BITS
        size = to_micros(self.size)
        slide = to_micros(self.slide)
        counts = [
            expr(
                f"count_if(_elapsed >= {offset * slide} AND _elapsed < {offset * slide + size}) AS _count_{offset}"
            )
            for offset in range(width)
        ]
        return Sliding(
            self.size + (width - 1) * self.slide, width * self.slide
        ).aggregate(events, keys, *counts)

    def counts_from_strips(self, strips: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Unpivot the output of ``strip_counts`` into ``cnt`` per window and key."""
        last_window = self._number(f"unix_micros(window_end) - {to_micros(self.size)}")
        return self._unstrip(
            strips.selectExpr("*", f"{last_window} >> {_STRIP_BITS} AS _strip"), keys
        )

    def counts(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``cnt`` per window and key for a batch DataFrame, skipping events with a null key or timestamp."""
        return self._unstrip(self._strips(events, keys), keys)

    def counts_with_previous(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``counts`` plus ``prev_cnt``, the count of the window that ends where the current one starts."""
        if self.size % self.slide:
            raise ValueError(f"No window ends where another begins: {self}")
        lookback = self.size // self.slide
        return self._unstrip(
            self._strips(events, keys, earlier=lookback), keys, prev_cnt=lookback
        )

    def top(
        self,
        events: DataFrame,
        key: str,
        n: int,
        groups: Sequence[str] = (),
        weight: str = "1",
    ) -> DataFrame:
        """Return the top ``n`` keys by event count per window and group for a batch DataFrame.

        Each row counts ``weight`` times. If ``n`` keys reach some count in every window of a strip, a key that
        never reaches it cannot rank there. This prunes the long tail before it is expanded into windows and sorted.
        """
        strips = self._strips(events, [*groups, key], weight)
        strip_keys = [*groups, "_strip"]
        counts = ", ".join(f"_count_{offset}" for offset in range(1 << _STRIP_BITS))
        min_counts = strips.selectExpr(
            *strip_keys, f"least({counts}) AS entry_count"
        ).where("entry_count > 0")
        cutoffs = (
            top_n(min_counts, strip_keys, [desc("entry_count")], n)
            .where(f"rank_no = {n}")
            .drop("rank_no")
        )
        # Adaptive query execution broadcasts the cutoffs once runtime statistics show that they are small.
        candidates = strips.join(cutoffs, strip_keys, "left").where(
            f"greatest({counts}) >= coalesce(entry_count, 0)"
        )
        return rank_counts(
            self._unstrip(candidates, [*groups, key]), key, n, ["window_end", *groups]
        )

    def top_so_far(self, panes: DataFrame, key: str, n: int) -> DataFrame:
        """Return the top ``n`` keys of each window still open at ``as_of``, given ``cnt`` per earlier pane and key.

        An open window contains all panes since its start, so a key's count is its total since its first pane there.
        Keys outranked by ``n`` others from that pane on cannot rank, and are pruned before panes explode into windows.
        """
        cumulative = (
            Window.partitionBy("as_of", key)
            .orderBy(desc("pane"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        in_open_window = f"{self._end(self._last('pane'))} > as_of"
        open_panes = panes.where(in_open_window).repartition(
            get_parallelism(panes.sparkSession), "as_of", key
        )
        candidates = rank_counts(
            open_panes.withColumn("cnt", F.sum("cnt").over(cumulative)),
            key,
            n,
            ["as_of", "pane"],
        )
        windows = candidates.withColumn("window_end", explode(self.ends("pane"))).where(
            "window_end > as_of"
        )
        counts = windows.groupBy("as_of", "window_end", key).agg(
            F.max("cnt").alias("cnt")
        )
        return rank_counts(counts, key, n, ["as_of", "window_end"])

    def pane_counts(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``cnt`` per ``pane`` and key, skipping events with a null key or timestamp."""
        return (
            events.where(not_null_sql(*keys, "ts"))
            .groupBy(self.pane(), *keys)
            .agg(expr("count(*) AS cnt"))
        )

    def combine(
        self, panes: DataFrame, keys: Sequence[str], *measures: Column
    ) -> DataFrame:
        """Aggregate pane-level rows per window and key. Measures may use ``pane`` and ``window_end``."""
        spans = panes.selectExpr(
            "*", f"{self._first('pane')} AS _first", f"{self._last('pane')} AS _last"
        )
        return self._over_spans(spans, keys, measures)

    def distinct_counts(
        self, events: DataFrame, keys: Sequence[str], value_col: str, output_col: str
    ) -> DataFrame:
        """Return the exact count of distinct non-null values per window and key, as ``output_col``.

        Each pane of a value counts only in the windows not covered by that value's previous pane. This turns
        the distinct count into a sum, so the values are aggregated away before panes explode into windows.
        """
        value_panes = self.pane_counts(events, [*keys, value_col]).selectExpr(
            "*", f"{self._last('pane')} AS _last"
        )
        prev_last_window = F.lag("_last").over(
            Window.partitionBy(*keys, value_col).orderBy("pane")
        )
        spans = value_panes.withColumn(
            "_first", greatest(expr(self._first("pane")), prev_last_window + 1)
        )
        span_counts = (
            spans.where("_first <= _last").groupBy(*keys, "_first", "_last").count()
        )
        return self._over_spans(span_counts, keys, [F.sum("count").alias(output_col)])

    def streaks(
        self, windows: DataFrame, keys: Sequence[str], *measures: Column
    ) -> DataFrame:
        """Aggregate each key's maximal runs of consecutive windows, given one row per key and window."""
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy("window_end")
        )
        bounds = expr("min(window_end) AS first_window_end"), expr(
            "max(window_end) AS last_window_end"
        )
        with_streak_id = windows.withColumn(
            "_streak", expr(self._last("window_end")) - row_number
        )
        return (
            with_streak_id.groupBy(*keys, "_streak")
            .agg(*bounds, *measures)
            .drop("_streak")
        )

    def _number(self, epoch_micros: str) -> str:
        """Return SQL for the index of the last window starting at or before ``epoch_micros``."""
        return f"(({epoch_micros} - pmod({epoch_micros}, {to_micros(self.slide)})) DIV {to_micros(self.slide)})"

    def _first(self, ts: str) -> str:
        return f"({self._number(f'unix_micros({ts}) - {to_micros(self.size)}')} + 1)"

    def _last(self, ts: str) -> str:
        return self._number(f"unix_micros({ts})")

    def _end(self, window_index: str) -> str:
        return f"timestamp_micros(({window_index}) * {to_micros(self.slide)} + {to_micros(self.size)})"

    def _strips(
        self,
        events: DataFrame,
        keys: Sequence[str],
        weight: str = "1",
        earlier: int = 0,
    ) -> DataFrame:
        """Return one row per key and ``_strip``, with counts for the ``earlier`` preceding windows, then its own.

        This counts ``events`` and samples large inputs, so materialize them first if they are expensive to compute.
        """
        start = f"((_strip << {_STRIP_BITS}) - {earlier})"
        counts = [
            expr(
                f"sum(if({offset} BETWEEN _first AND _last, _weight, 0)) AS _count_{offset}"
            )
            for offset in range(earlier + (1 << _STRIP_BITS))
        ]
        spans = (
            events.where(not_null_sql(*keys, "ts"))
            .selectExpr(
                *keys,
                f"{weight} AS _weight",
                f"{self._first('ts')} AS _first",
                f"{self._last('ts')} AS _last",
            )
            .selectExpr(
                "*",
                f"explode(sequence(_first >> {_BLOCK_BITS}, (_last + {earlier}) >> {_BLOCK_BITS})) _block",
            )
        )
        block_keys = [*keys, "_block"]
        first = f"greatest(_first, {_BLOCK_START})"
        last = f"least(_last + {earlier}, {_BLOCK_STOP})"
        return (
            self._deal_out(spans, block_keys)
            .selectExpr(
                "*",
                f"explode(sequence({first} >> {_STRIP_BITS}, {last} >> {_STRIP_BITS})) AS _strip",
            )
            .selectExpr(
                *block_keys,
                "_strip",
                "_weight",
                f"_first - {start} AS _first",
                f"_last - {start} AS _last",
            )
            .groupBy(*block_keys, "_strip")
            .agg(*counts)
            .drop("_block")
        )

    def _deal_out(self, spans: DataFrame, block_keys: Sequence[str]) -> DataFrame:
        """Pre-aggregate hot blocks, then repartition by ``block_keys``, targeting ``events_per_task`` rows per task.

        Adaptive query execution cannot size these partitions: it only coalesces them, by their size before the explode.
        """
        num_partitions = ceil(spans.count() / self.events_per_task)
        if num_partitions > 1 and (
            is_hot := build_hot_key_condition(
                spans, block_keys, min_part=1 / num_partitions
            )
        ):
            sums = (
                spans.where(is_hot)
                .groupBy(*block_keys, "_first", "_last")
                .agg(expr("sum(_weight) AS _weight"))
            )
            spans = spans.where(f"NOT ({is_hot})").unionByName(sums)
        return spans.repartition(
            max(num_partitions, get_parallelism(spans.sparkSession)), *block_keys
        )

    def _unstrip(
        self, strips: DataFrame, keys: Sequence[str], **lags: int
    ) -> DataFrame:
        """Unpivot strips into one row per non-empty window, with its ``cnt``.

        Each entry in ``lags`` adds a column with the count from that many windows earlier.
        """
        max_lag = max(lags.values(), default=0)
        columns = {"cnt": 0, **lags}
        values = [
            f"{offset}, "
            + ", ".join(f"_count_{max_lag + offset - lag}" for lag in columns.values())
            for offset in range(1 << _STRIP_BITS)
        ]
        windows = strips.selectExpr(
            "*",
            f"stack({len(values)}, {', '.join(values)}) AS (_place, {', '.join(columns)})",
        )
        end = self._end(f"(_strip << {_STRIP_BITS}) + _place")
        return windows.where("cnt > 0").selectExpr(
            f"{end} AS window_end", *keys, *columns
        )

    def _over_spans(
        self, spans: DataFrame, keys: Sequence[str], measures: Sequence[Column]
    ) -> DataFrame:
        """Explode each row into the windows indexed ``_first`` to ``_last``, then aggregate per window and key."""
        first = f"greatest(_first, {_BLOCK_START})"
        last = f"least(_last, {_BLOCK_STOP})"
        return (
            spans.selectExpr(
                "*",
                f"explode(sequence(_first >> {_BLOCK_BITS}, _last >> {_BLOCK_BITS})) AS _block",
            )
            # Set the partition count explicitly: adaptive query execution would use the size before the explode.
            .repartition(get_parallelism(spans.sparkSession), *keys, "_block")
            .selectExpr("*", f"explode(sequence({first}, {last})) AS _number")
            .selectExpr("*", f"{self._end('_number')} AS window_end")
            .groupBy("window_end", *keys, "_block")
            .agg(*measures)
            .drop("_block")
        )
