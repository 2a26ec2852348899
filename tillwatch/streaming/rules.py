"""Stateful rules that evaluate buffered events each time the watermark advances.

A rule uses vectorized operations to process many *lanes* at once, where a lane is the group of events
for one key and time slice. Every event at or before the watermark has arrived. A rule returns
the finalized results and the events to retain in state. Times are epoch microseconds.
This module is shipped to the executors as is, so it imports nothing from the package.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import ClassVar, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupState

STATE_SCHEMA = "waiting binary"

# Bit flags for an event's role. Their meaning is defined by each rule.
FIRST = 2
SECOND = 1


class Lanes:
    """Events sorted by key, slice, time and arrival order. An event with one row per role cannot follow itself."""

    def __init__(
        self, events: pd.DataFrame, keys: list[str], slice_length: int
    ) -> None:
        self.keys, self._slice_length = keys, slice_length
        self.events = events.sort_values(
            [*keys, "slice", "time", "seq", "role"], ignore_index=True
        )
        self.time, self.role = (
            self.events["time"].to_numpy(),
            self.events["role"].to_numpy(),
        )
        change_masks = [
            column[1:] != column[:-1]
            for column in (self[name] for name in (*keys, "slice"))
        ]
        self.starts = np.concatenate([[True], np.logical_or.reduce(change_masks)])
        self.lane = np.cumsum(self.starts)

    def __getitem__(self, column: str) -> np.ndarray:
        return self.events[column].to_numpy()

    def owns(
        self, times: np.ndarray, at: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return a mask of the ``times`` within the slices of the events ``at``. Only that lane may emit them."""
        return times // self._slice_length == self["slice"][at]

    def next_where(self, mask: np.ndarray) -> np.ndarray:
        """For each event, return the index of the next event in its lane where ``mask`` is true, or -1."""
        candidate_idx = np.append(np.flatnonzero(mask), -1)
        next_idx = candidate_idx[np.cumsum(mask)]
        return np.where(self.lane[next_idx] == self.lane, next_idx, -1)

    def axis(self, reach: int) -> np.ndarray:
        """Return sorted positions that preserve time gaps up to ``reach`` and separate lanes by more than that."""
        gaps = np.minimum(np.diff(self.time, prepend=self.time[0]), reach + 1)
        return np.cumsum(np.where(self.starts, reach + 1, gaps))

    def report(self, at: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
        """Build result rows from the keys of the events indexed by ``at`` and the given ``columns``."""
        return pd.DataFrame({**{key: self[key][at] for key in self.keys}, **columns})


class Rule(Protocol):
    """Interface for stateful rules. ``results`` is the output schema, excluding the key columns."""

    results: ClassVar[str]
    span: int

    def settle(
        self, lanes: Lanes, watermark_us: int
    ) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Return the finalized results and the events to retain, which must be later than ``watermark_us - span``."""


@dataclass(frozen=True)
class SuccessionRule:
    """Match each ``FIRST`` event to a following ``SECOND``, once the watermark reaches its successor or deadline."""

    results: ClassVar[str] = (
        "first_time bigint, first_seq bigint, then_time bigint, deadline bigint, matched boolean"
    )
    span: int
    adjacent: bool
    matches_only: bool

    def settle(
        self, lanes: Lanes, watermark_us: int
    ) -> tuple[pd.DataFrame, pd.DataFrame]:
        times = lanes.time
        has_arrived = lanes.time <= watermark_us
        is_first = (lanes.role & FIRST > 0) & lanes.owns(times)
        is_second = lanes.role & SECOND > 0
        successor_idx = lanes.next_where(
            has_arrived if self.adjacent else has_arrived & is_second
        )
        deadlines = times + self.span
        is_final = is_first & ((successor_idx >= 0) | (deadlines <= watermark_us))
        is_match = (
            (successor_idx >= 0)
            & is_second[successor_idx]
            & (times[successor_idx] < deadlines)
        )
        result_idx = np.flatnonzero(
            is_final & is_match if self.matches_only else is_final
        )
        results = lanes.report(
            result_idx,
            first_time=times[result_idx],
            first_seq=lanes["seq"][result_idx],
            then_time=times[successor_idx[result_idx]],
            deadline=deadlines[result_idx],
            matched=is_match[result_idx],
        )
        return results, lanes.events[~has_arrived | (is_first & ~is_final)]


@dataclass(frozen=True)
class BurstRule:
    """Emit an alert when a timer fires with at least ``min_count`` hits buffered.

    A buffered hit is ``FIRST`` and becomes ``SECOND`` once only its timer remains. Other events reset
    the buffer. An alert depends on the preceding two spans and is emitted by the lane in which they begin.
    """

    results: ClassVar[str] = (
        "alert_time bigint, first_time bigint, last_time bigint, hits bigint"
    )
    span: int
    min_count: int

    def settle(
        self, lanes: Lanes, watermark_us: int
    ) -> tuple[pd.DataFrame, pd.DataFrame]:
        is_reset = lanes.role == 0
        hit_idx = np.flatnonzero(~is_reset)
        hit_times = lanes.time[hit_idx]
        positions = lanes.axis(self.span)[hit_idx]
        next_timer = (
            hit_times[np.searchsorted(positions, positions - self.span)] + self.span
        )
        next_reset_idx = lanes.next_where(is_reset)[hit_idx]
        cleared = (next_reset_idx >= 0) & (
            lanes.time[next_reset_idx] <= np.minimum(next_timer, watermark_us)
        )
        fired = next_timer <= watermark_us

        counted = (
            (lanes.role[hit_idx] == FIRST)
            & fired
            & ~cleared
            & lanes.owns(next_timer - 2 * self.span, hit_idx)
        )
        buffer_stats = (
            lanes.report(
                hit_idx[counted],
                alert_time=next_timer[counted],
                time=hit_times[counted],
            )
            .groupby([*lanes.keys, "alert_time"], as_index=False, sort=False)
            .agg(
                first_time=("time", "min"),
                last_time=("time", "max"),
                hits=("time", "size"),
            )
        )
        roles = lanes.role.copy()
        roles[hit_idx[fired | cleared]] = SECOND
        retain_mask = (
            np.where(is_reset, lanes.time, lanes.time + self.span) > watermark_us
        )
        return (
            buffer_stats[buffer_stats["hits"] >= self.min_count],
            lanes.events.assign(role=roles)[retain_mask],
        )


@dataclass(frozen=True)
class LookbackRule:
    """For each ``SECOND`` event, sum the ``weight`` of the ``FIRST`` events less than one span before it.

    Results for identical ``SECOND`` events are deduplicated. Identical retained events are merged into
    one row with their total weight.
    """

    results: ClassVar[str] = (
        "time bigint, payload string, weight bigint, last_time bigint"
    )
    span: int

    def settle(
        self, lanes: Lanes, watermark_us: int
    ) -> tuple[pd.DataFrame, pd.DataFrame]:
        is_first = lanes.role == FIRST
        positions = lanes.axis(self.span)
        lookup_idx = np.flatnonzero(is_first)
        probe_idx = np.flatnonzero(~is_first & (lanes.time <= watermark_us))
        start = np.searchsorted(
            positions[lookup_idx], positions[probe_idx] - self.span, side="right"
        )
        stop = np.searchsorted(
            positions[lookup_idx], positions[probe_idx], side="right"
        )
        has_match = stop > start
        result_idx = probe_idx[has_match]
        start = start[has_match]
        stop = stop[has_match]
        prefix_sums = np.concatenate([[0], np.cumsum(lanes["weight"][lookup_idx])])
        results = lanes.report(
            result_idx,
            time=lanes.time[result_idx],
            payload=lanes["payload"][result_idx],
            weight=prefix_sums[stop] - prefix_sums[start],
            last_time=lanes.time[lookup_idx[stop - 1]],
        )
        retained_events = lanes.events[
            np.where(is_first, lanes.time + self.span, lanes.time) > watermark_us
        ]
        grouped = retained_events.groupby(
            list(retained_events.columns.drop("weight")), as_index=False, sort=False
        )
        return results.drop_duplicates(), grouped["weight"].sum()


@dataclass(frozen=True)
class PeriodRule:
    """Sum ``weight`` over periods of length ``span``. An event outside any existing period starts a new one."""

    results: ClassVar[str] = "start_time bigint, weight bigint"
    span: int

    def settle(
        self, lanes: Lanes, watermark_us: int
    ) -> tuple[pd.DataFrame, pd.DataFrame]:
        positions = lanes.axis(self.span)
        num_events = len(lanes.time)
        stop_idx = np.searchsorted(positions, positions + self.span)
        is_expired = lanes.time + self.span <= watermark_us
        is_period_start = np.zeros(num_events, dtype=bool)
        start_idx = np.flatnonzero(lanes.starts)
        while len(start_idx):
            is_period_start[start_idx] = True
            start_idx = stop_idx[start_idx[stop_idx[start_idx] < num_events]]
            start_idx = start_idx[~is_period_start[start_idx]]
        idx = np.flatnonzero(is_period_start & is_expired)
        prefix_sums = np.concatenate([[0], np.cumsum(lanes["weight"])])
        results = lanes.report(
            idx,
            start_time=lanes.time[idx],
            weight=prefix_sums[stop_idx[idx]] - prefix_sums[idx],
        )
        period_start_idx = np.flatnonzero(is_period_start)[
            np.cumsum(is_period_start) - 1
        ]
        return results, lanes.events[~is_expired[period_start_idx]]


def preaggregate_shared_events(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a task's ``shared`` events to one row per key and timestamp, with max ``seq`` and total ``weight``."""
    partial_aggregates = []
    for batch in batches:
        yield batch.filter(pc.invert(batch["shared"]))
        shared_events = pa.concat_tables(
            [*partial_aggregates, pa.table(batch.filter(batch["shared"]))]
        )
        grouped = shared_events.group_by(
            shared_events.drop_columns(["seq", "weight"]).column_names,
            use_threads=False,
        )
        aggregated = grouped.aggregate([("seq", "max"), ("weight", "sum")])
        aggregated = aggregated.rename_columns(
            {"seq_max": "seq", "weight_sum": "weight"}
        )
        partial_aggregates = [
            aggregated.select(shared_events.column_names).cast(shared_events.schema)
        ]
    for table in partial_aggregates:
        yield from table.to_batches()


@dataclass(frozen=True)
class ShardProcessor:
    """Apply a rule to the lanes that share one entry in Spark's state store."""

    rule: Rule
    keys: list[str]
    slice_length: int

    def advance(
        self,
        current_state: tuple | None,
        input_batches: Iterable[pd.DataFrame],
        watermark_ms: int,
    ) -> tuple[pd.DataFrame, tuple | None, int | None]:
        """Evaluate the rule and return the results, the new state and the next event-time timeout in milliseconds."""
        frames = [frame.drop(columns="ts") for frame in input_batches if len(frame)]
        if current_state:
            frames.append(
                pa.ipc.deserialize_pandas(current_state[0], use_threads=False)
            )
        watermark_us = watermark_ms * 1000
        results, retained = self.rule.settle(
            Lanes(pd.concat(frames), self.keys, self.slice_length), watermark_us
        )
        if retained.empty:
            return results, None, None
        times = retained["time"].to_numpy()
        timeout_us = int(
            np.where(times > watermark_us, times, times + self.rule.span).min()
        )
        serialized_state = pa.ipc.serialize_pandas(
            retained, nthreads=1, preserve_index=False
        ).to_pybytes()
        return results, (serialized_state,), -(-timeout_us // 1000)

    def with_group_state(
        self, key: tuple, input_batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Process one group for ``applyInPandasWithState``, updating its state and timeout."""
        results, new_state, timeout_ms = self.advance(
            state.getOption, input_batches, state.getCurrentWatermarkMs()
        )
        if new_state:
            state.update(new_state)
            # A GroupState timeout fires only when the watermark is strictly greater than its timestamp.
            state.setTimeoutTimestamp(max(timeout_ms - 1, 1))
        else:
            state.remove()
        yield results


class AggregatingShardProcessor(StatefulProcessor):
    """A shard processor for ``transformWithStateInPandas`` that feeds a downstream stateful operator.

    Results are grouped by the ``by`` columns and ``event_time`` (output as ``ts``), with the row count as ``weight``.
    """

    def __init__(self, shard: ShardProcessor, event_time: str, by: list[str]) -> None:
        self._shard = shard
        self._event_time = event_time
        self._by = by

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._waiting = handle.getValueState("waiting", STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        yield self._advance(
            self._waiting.get(), rows, timerValues.getCurrentWatermarkInMs()
        )

    def handleExpiredTimer(
        self, key, timerValues, expiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        if current_state := self._waiting.get():
            yield self._advance(
                current_state, [], timerValues.getCurrentWatermarkInMs()
            )

    def _advance(
        self,
        current_state: tuple | None,
        rows: Iterable[pd.DataFrame],
        watermark_ms: int,
    ) -> pd.DataFrame:
        results, new_state, timeout_ms = self._shard.advance(
            current_state, rows, watermark_ms
        )
        for timer in list(self._handle.listTimers()):
            self._handle.deleteTimer(timer)
        if new_state:
            self._waiting.update(new_state)
            self._handle.registerTimer(timeout_ms)
        else:
            self._waiting.clear()
        results_with_ts = results.assign(
            ts=pd.to_datetime(results[self._event_time], unit="us", utc=True)
        )
        return (
            results_with_ts.groupby([*self._by, "ts"], sort=False)
            .size()
            .reset_index(name="weight")
        )
