"""Check streaming rules against per-event reference models, for arbitrary event sequences and batch boundaries."""

import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwatch.streaming.rules import (
    FIRST,
    SECOND,
    BurstRule,
    LookbackRule,
    PeriodRule,
    ShardProcessor,
    SuccessionRule,
    preaggregate_shared_events,
)

MILLISECOND = 1_000
SPAN = 3 * MILLISECOND
SLICE = 2 * SPAN

hypothesis_settings = settings(
    max_examples=120, deadline=None, database=None, derandomize=True
)
watermarks = st.lists(st.integers(1, 25), max_size=4, unique=True).map(sorted)


def event_sequences(*roles: int):
    """Return a strategy that generates sorted lists of (time, seq, key, role) events."""
    times = st.integers(1, 40).map(lambda half_millis: half_millis * MILLISECOND // 2)
    event = st.tuples(times, st.sampled_from("aab"), st.sampled_from(roles))
    return st.lists(event, max_size=30).map(
        lambda rows: sorted((t, seq, *rest) for seq, (t, *rest) in enumerate(rows))
    )


def run(rule, events, batch_watermarks, reach) -> list[tuple]:
    """Simulate Spark micro-batches on a shard. Every other event arrives a batch early; timers fire only when due."""
    processor = ShardProcessor(rule, ["key"], SLICE)
    state = None
    timeout_ms = None
    results = []
    pending_rows = [
        (time, seq, key, role, slice_id, 1, "", None)
        for time, seq, key, role in events
        for slice_id in (
            {time // SLICE, (time + reach(role)) // SLICE} if reach else {0}
        )
    ]
    for watermark, next_watermark in zip(
        [0, *batch_watermarks, 99], [*batch_watermarks, 99, 99]
    ):
        batch = [
            row
            for row in pending_rows
            if row[0] <= (next_watermark if row[1] % 2 else watermark) * MILLISECOND
        ]
        pending_rows = [row for row in pending_rows if row not in batch]
        if batch or (state and timeout_ms <= watermark):
            columns = ["time", "seq", "key", "role", "slice", "weight", "payload", "ts"]
            output, state, timeout_ms = processor.advance(
                state, [pd.DataFrame(batch[::-1], columns=columns)], watermark
            )
            results += [(*row, watermark) for row in output.itertuples(index=False)]
    assert state is None
    return sorted(results)


def first_batch_after(time: int, batch_watermarks: list[int]) -> int:
    return next(
        watermark
        for watermark in [*batch_watermarks, 99]
        if watermark * MILLISECOND >= time
    )


@hypothesis_settings
@given(event_sequences(0, FIRST, SECOND, FIRST | SECOND), watermarks, st.booleans())
def test_succession_rule_emits_results_as_soon_as_they_are_final(
    events, batch_watermarks, adjacent
):
    expected = []
    for index, (time, seq, key, role) in enumerate(events):
        successors = [
            row
            for row in events[index + 1 :]
            if row[2] == key and (adjacent or row[3] & SECOND)
        ]
        if role & FIRST:
            matched = bool(
                successors
                and successors[0][3] & SECOND
                and successors[0][0] - time < SPAN
            )
            finalized_at = min([time + SPAN, *(row[0] for row in successors)])
            expected.append(
                (
                    key,
                    seq,
                    successors[0][0] if matched else None,
                    first_batch_after(finalized_at, batch_watermarks),
                )
            )
    rule = SuccessionRule(SPAN, adjacent, matches_only=False)
    results = run(
        rule,
        events,
        batch_watermarks,
        lambda role: -SPAN if adjacent or role & SECOND else 0,
    )
    actual = [
        (key, seq, next_time if matched else None, watermark)
        for key, _, seq, next_time, _, matched, watermark in results
    ]
    assert sorted(actual) == sorted(expected)


@hypothesis_settings
@given(event_sequences(0, FIRST, FIRST, FIRST), watermarks, st.integers(1, 3))
def test_burst_rule_matches_buffer_and_timer_model(events, batch_watermarks, min_count):
    timers = [
        (time + SPAN, float("inf"), key, None) for time, _, key, role in events if role
    ]
    buffers, expected = {"a": [], "b": []}, []
    for time, _, key, role in sorted(events + timers, key=lambda row: row[:2]):
        if role is None and len(buffer := buffers[key]) >= min_count:
            expected.append(
                (
                    key,
                    time,
                    buffer[0],
                    buffer[-1],
                    len(buffer),
                    first_batch_after(time, batch_watermarks),
                )
            )
        buffers[key] = [*buffers[key], time] if role else []
    assert run(
        BurstRule(SPAN, min_count), events, batch_watermarks, lambda _: -2 * SPAN
    ) == sorted(expected)


@hypothesis_settings
@given(event_sequences(FIRST, SECOND), watermarks)
def test_lookback_rule_counts_events_within_window(events, batch_watermarks):
    expected = set()
    for time, _, key, role in events:
        recent_times = [
            row[0]
            for row in events
            if row[2:] == (key, FIRST) and 0 <= time - row[0] < SPAN
        ]
        if role == SECOND and recent_times:
            expected.add(
                (
                    key,
                    time,
                    "",
                    len(recent_times),
                    max(recent_times),
                    first_batch_after(time, batch_watermarks),
                )
            )
    assert run(
        LookbackRule(SPAN),
        events,
        batch_watermarks,
        lambda role: SPAN if role == FIRST else 0,
    ) == sorted(expected)


@hypothesis_settings
@given(event_sequences(FIRST), watermarks)
def test_period_rule_emits_fixed_length_non_overlapping_periods(
    events, batch_watermarks
):
    period_starts, weights = {}, {}
    for time, _, key, _ in events:
        if key not in period_starts or time >= period_starts[key] + SPAN:
            period_starts[key] = time
        weights[key, period_starts[key]] = weights.get((key, period_starts[key]), 0) + 1
    expected = [
        (key, start, weight, first_batch_after(start + SPAN, batch_watermarks))
        for (key, start), weight in weights.items()
    ]
    assert run(PeriodRule(SPAN), events, batch_watermarks, None) == sorted(expected)


def test_preaggregates_only_shared_events_across_batches():
    def make_batch(*rows: tuple) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*rows)],
            names=["seq", "ts", "weight", "shared"],
        )

    unshared_batch = make_batch((1, 0, 1, False), (2, 0, 1, False))
    batches = [
        unshared_batch,
        make_batch((5, 0, 1, True)),
        make_batch((3, 0, 1, True), (4, 9, 1, True)),
    ]
    aggregated_rows = [
        tuple(row.values())
        for batch in preaggregate_shared_events(batches)
        for row in batch.to_pylist()
    ]
    assert sorted(aggregated_rows) == [
        (1, 0, 1, False),
        (2, 0, 1, False),
        (4, 9, 1, True),
        (5, 0, 2, True),
    ]
