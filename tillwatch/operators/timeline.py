"""Skew-resistant window aggregations over each key's preceding and following events.

A window partitioned by key sorts all of a key's rows in one task, so a crawler or a placeholder
id causes a straggler. A ``Timeline`` splits each hot key into consecutive segments of roughly equal
size and applies the window per segment. Each segment is also reduced to a partial aggregate, and those
of the preceding segments are merged into its rows, so the result exactly matches the unsplit window.
Other keys form a single segment and cost the usual one shuffle.

When measures are chained, the hot-key rows are materialized once and all partial aggregates are computed
from that copy. The number of source scans and shuffles is then independent of the chain's length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import TimestampType

from tillwatch.functions.columns import Expression, as_column, not_null_sql
from tillwatch.functions.time import within
from tillwatch.operators.skew import (
    HOT_KEY_MIN_SAMPLES,
    SAMPLES_PER_SPLIT,
    sample_for_splits,
    with_range_index,
)
from tillwatch.sources.scratch import materialize

_SEGMENT_COLUMN = "_piece"


@dataclass(frozen=True)
class Measure:
    """An aggregate over all rows preceding or following the current row. Null if the frame is empty."""

    value: Column
    fold: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def nearest(value: Expression, where: Expression | None = None) -> Measure:
    """Return a measure for the nearest non-null ``value`` among the rows matching ``where``."""
    value = as_column(value)
    return Measure(
        value if where is None else when(as_column(where), value),
        fold=lambda column: last(column, ignorenulls=True),
        summarise=lambda _, last_value: last_value,
        combine=coalesce,
    )


def greatest(value: Expression) -> Measure:
    """Return a measure for the maximum of ``value``."""
    return Measure(as_column(value), F.max, lambda column, _: F.max(column), F.greatest)


def total(value: Expression) -> Measure:
    """Return a measure for the sum of ``value``."""
    return Measure(
        as_column(value),
        F.sum,
        lambda column, _: F.sum(column),
        lambda a, b: coalesce(a + b, a, b),
    )


@dataclass(frozen=True)
class _Scan:
    """Measures computed in a single window pass over each segment, sorted in ``direction``."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    measures: dict[str, Measure]
    direction: Callable[[str], Column]
    value_at_far_end: Callable[[Column, Column], Column]

    def __call__(
        self, segmented_df: DataFrame, carries: DataFrame | None = None
    ) -> DataFrame:
        segment_keys = [*self.keys, _SEGMENT_COLUMN]
        measures = self.measures.items()
        segment_window = Window.partitionBy(*segment_keys).orderBy(
            *map(self.direction, self.order)
        )
        segment_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
        df = segmented_df.withColumns(
            {name: m.fold(m.value).over(segment_window) for name, m in measures}
        )
        if carries is None:
            return df
        combined = {
            name: m.combine(col(name), col(f"_carried.{name}")) for name, m in measures
        }
        return (
            df.join(broadcast(carries), segment_keys, "left")
            .withColumns(combined)
            .drop("_carried")
        )

    def carries(self, hot_df: DataFrame) -> DataFrame:
        """Aggregate the segments preceding each hot-key segment. Returns at most about MAX_SPLITS rows."""
        segment_keys = [*self.keys, _SEGMENT_COLUMN]
        measures = self.measures.items()
        position = struct(*self.order)
        partial_aggs = [
            m.summarise(
                m.value,
                self.value_at_far_end(m.value, when(m.value.isNotNull(), position)),
            ).alias(name)
            for name, m in measures
        ]
        key_window = Window.partitionBy(*self.keys or [lit(0)]).orderBy(
            self.direction(_SEGMENT_COLUMN)
        )
        key_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = struct(
            *[m.fold(col(name)).over(key_window).alias(name) for name, m in measures]
        )
        return (
            hot_df.groupBy(*segment_keys)
            .agg(*partial_aggs)
            .select(*segment_keys, prefix_aggs.alias("_carried"))
        )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and ordered within each key. Build one with ``Timeline.of``."""

    pieces: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: Column | None
    steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("ts", "seq")
    ) -> Timeline:
        """Build a timeline, dropping rows with a null key or order column. Empty ``keys`` gives one global timeline.

        This counts and samples ``df``, so materialize it first if it is expensive to compute.
        """
        df = df.where(not_null_sql(*keys, *order))
        key_hash = f"xxhash64({', '.join(keys)})" if keys else "0L"
        timestamp_cols = {
            field.name
            for field in df.schema
            if isinstance(field.dataType, TimestampType)
        }
        order_exprs = [
            f"unix_micros({name})" if name in timestamp_cols else name for name in order
        ]
        sort_key = expr(f"struct({key_hash} AS key_hash, {', '.join(order_exprs)})")

        boundaries_by_key = _compute_segment_boundaries(
            df.select(sort_key.alias("point"))
        )
        if not boundaries_by_key:
            return cls(
                df.withColumn(_SEGMENT_COLUMN, lit(0)), tuple(keys), tuple(order), None
            )
        boundaries = [
            boundary
            for key in sorted(boundaries_by_key)
            for boundary in boundaries_by_key[key]
        ]
        is_hot = expr(
            f"{key_hash} IN ({', '.join(f'{key}L' for key in boundaries_by_key)})"
        )
        segmented_df = with_range_index(
            df, _SEGMENT_COLUMN, when(is_hot, sort_key), boundaries
        ).fillna(0, [_SEGMENT_COLUMN])
        return cls(segmented_df, tuple(keys), tuple(order), is_hot)

    @cached_property
    def rows(self) -> DataFrame:
        """The DataFrame with all steps applied."""
        if self.is_cut is None:
            return reduce(DataFrame.transform, self.steps, self.pieces).drop(
                _SEGMENT_COLUMN
            )
        is_chained = sum(isinstance(step, _Scan) for step in self.steps) > 1
        maybe_materialize = materialize if is_chained else lambda table: table
        df = self.pieces
        hot_df = maybe_materialize(self.pieces.where(self.is_cut))
        for step in self.steps:
            apply = (
                partial(step, carries=maybe_materialize(step.carries(hot_df)))
                if isinstance(step, _Scan)
                else step
            )
            df, hot_df = apply(df), apply(hot_df)
        return df.drop(_SEGMENT_COLUMN)

    def where(self, condition: Expression) -> Timeline:
        """Filter rows by ``condition``; subsequent measures see only the matching rows."""
        return self._then(lambda df: df.where(condition))

    def with_columns(self, **columns: Expression) -> Timeline:
        """Add or replace columns other than the key and order columns."""
        exprs = {name: as_column(value) for name, value in columns.items()}
        return self._then(lambda df: df.withColumns(exprs))

    def before(self, **measures: Measure) -> Timeline:
        """Add a column for each measure, computed over the key's strictly earlier rows."""
        return self._then(_Scan(self.keys, self.order, measures, asc, max_by))

    def after(self, **measures: Measure) -> Timeline:
        """Add a column for each measure, computed over the key's strictly later rows."""
        return self._then(_Scan(self.keys, self.order, measures, desc, min_by))

    def numbered(self, name: str) -> Timeline:
        """Add a 1-based row number within each key as column ``name``."""
        return self.before(**{name: total("1")}).with_columns(
            **{name: f"coalesce({name}, 0) + 1"}
        )

    def runs(self, is_start: Expression, label: Expression) -> Timeline:
        """Add column ``run`` by forward-filling ``label`` from each row matching ``is_start``, inclusive."""
        start_label = when(as_column(is_start), as_column(label))
        return self.before(run=nearest(start_label)).with_columns(
            run=coalesce(start_label, "run")
        )

    def sessions(self, gap: timedelta, label: Expression = "ts") -> Timeline:
        """Sessionize with ``runs``, starting a new run when ``ts`` is at least ``gap`` after the previous row's."""
        return self.before(previous_ts=nearest("ts")).runs(
            ~within("previous_ts", "ts", gap), label
        )

    def _then(self, step: Callable[[DataFrame], DataFrame]) -> Timeline:
        return replace(self, steps=(*self.steps, step))


def _compute_segment_boundaries(sort_keys_df: DataFrame) -> dict[int, list[str]]:
    """Map each hot key's hash to its ascending segment boundaries, encoded as JSON.

    Boundaries are picked from a bounded sample, roughly one per split that the key's rows fill.
    """
    boundaries_sql = (
        f"filter(sampled, (point, i) -> i > 0 AND i % {SAMPLES_PER_SPLIT} = 0)"
    )
    hot_keys_df = (
        sample_for_splits(sort_keys_df)
        .groupBy("point.key_hash")
        .agg(sort_array(collect_list("point")).alias("sampled"))
        .where(f"size(sampled) >= {HOT_KEY_MIN_SAMPLES}")
        .selectExpr("key_hash", f"transform({boundaries_sql}, point -> to_json(point))")
    )
    return dict(hot_keys_df.collect())
