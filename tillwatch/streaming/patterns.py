"""Event pattern detection on watermarked streams, with the same results as the batch operators."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, from_json

from tillwatch.functions.time import to_micros
from tillwatch.operators.patterns import BurstPattern, Step, SequencePattern
from tillwatch.streaming import rules
from tillwatch.streaming.lanes import ShardedLanes, Sharding


def detect_successions(
    events: DataFrame,
    pattern: SequencePattern,
    sharding: Sharding,
    matches_only: bool = False,
) -> DataFrame:
    """Detect two-step sequences in a stream. This is the streaming equivalent of ``SequencePattern.find``.

    The first step's struct contains ``seq`` and ``ts``; the second contains ``ts``, or is null if unmatched.
    A match is emitted when the watermark reaches its second event, and a timeout when it reaches the deadline.
    """
    outcomes_df = _build_succession_lanes(
        events, pattern, sharding, matches_only
    ).results()
    return outcomes_df.selectExpr(
        *pattern.keys,
        f"struct(first_seq AS seq, timestamp_micros(first_time) AS ts) AS `{pattern.first.name}`",
        f"if(matched, struct(timestamp_micros(then_time) AS ts), NULL) AS `{pattern.then.name}`",
        "timestamp_micros(deadline) AS deadline_ts",
        "matched",
    )


def count_matches(
    events: DataFrame, pattern: SequencePattern, sharding: Sharding
) -> DataFrame:
    """Return a watermarked stream of match counts (``weight``) by key and the second event's ``ts``."""
    return _build_succession_lanes(
        events, pattern, sharding, matches_only=True
    ).tallies("then_time", pattern.keys)


def count_outcomes(
    events: DataFrame, pattern: SequencePattern, sharding: Sharding
) -> DataFrame:
    """Return a watermarked stream of first-step event counts (``weight``) by ``matched`` and deadline ``ts``."""
    return _build_succession_lanes(
        events, pattern, sharding, matches_only=False
    ).tallies("deadline", ["matched"])


def detect_bursts(
    events: DataFrame, pattern: BurstPattern, sharding: Sharding
) -> DataFrame:
    """Detect bursts like ``BurstPattern.find``, emitting each alert when the watermark reaches its timer."""
    tagged_df = _with_roles(
        events, pattern.keys, _encode_role(pattern.hit, rules.FIRST)
    )
    rule = rules.BurstRule(to_micros(pattern.horizon), pattern.min_count)
    alerts_df = ShardedLanes(
        tagged_df, pattern.keys, rule, sharding, reach=-2 * pattern.horizon
    ).results()
    return alerts_df.selectExpr(
        *pattern.keys,
        "timestamp_micros(alert_time) AS alert_ts",
        "timestamp_micros(first_time) AS first_ts",
        "timestamp_micros(last_time) AS last_ts",
        "hits",
    )


def filter_preceded_by(
    events: DataFrame,
    markers: DataFrame,
    keys: Sequence[str],
    lookback: timedelta,
    sharding: Sharding,
) -> DataFrame:
    """Return the distinct ``events`` that have a marker with the same key in ``(ts - lookback, ts]``.

    Adds ``marks`` (the number of matching markers) and ``last_mark_ts``. Unlike a stream-stream join, this
    produces no row pairs, and markers with the same key and timestamp are stored as a single count.
    """
    payload_schema = events.drop(*keys, "ts").schema
    combined_df = events.selectExpr(
        *keys,
        "ts",
        f"{rules.SECOND}",
        f"to_json(struct({', '.join(payload_schema.names)}))",
    )
    combined_df = combined_df.union(
        markers.selectExpr(*keys, "ts", f"{rules.FIRST}", "''")
    ).toDF(*keys, "ts", "role", "payload")
    weighted_df = combined_df.selectExpr("*", "0 AS seq", "1L AS weight")
    rule = rules.LookbackRule(to_micros(lookback))
    matched_df = ShardedLanes(
        weighted_df, keys, rule, sharding, reach=lookback, context=rules.FIRST
    ).results()
    return matched_df.withColumn(
        "payload", from_json("payload", payload_schema)
    ).selectExpr(
        *keys,
        "timestamp_micros(time) AS ts",
        "payload.*",
        "weight AS marks",
        "timestamp_micros(last_time) AS last_mark_ts",
    )


def aggregate_fixed_periods(
    counts: DataFrame, keys: Sequence[str], duration: timedelta, sharding: Sharding
) -> DataFrame:
    """Sum weights per key over periods of ``duration``, each starting at the first event outside any earlier period.

    Returns the keys, ``start_ts``, ``end_ts`` and the total ``weight``. Each period depends on the previous
    one, so each key uses a single lane and its events should be pre-aggregated to one ``weight`` per timestamp.
    """
    events = counts.selectExpr(
        *keys, "ts", "weight", "0 AS seq", f"{rules.FIRST} AS role"
    )
    periods_df = ShardedLanes(
        events, keys, rules.PeriodRule(to_micros(duration)), sharding, reach=None
    ).results()
    return periods_df.selectExpr(
        *keys,
        "timestamp_micros(start_time) AS start_ts",
        f"timestamp_micros(start_time + {to_micros(duration)}) AS end_ts",
        "weight",
    )


def _encode_role(step: Step, role_bit: int) -> Column:
    return step.holds.cast("int") * role_bit


def _with_roles(events: DataFrame, keys: Sequence[str], role: Column) -> DataFrame:
    order_columns = [name for name in ("ts", "time", "seq") if name in events.columns]
    return events.select(*keys, *order_columns, role.alias("role"))


def _build_succession_lanes(
    events: DataFrame, pattern: SequencePattern, sharding: Sharding, matches_only: bool
) -> ShardedLanes:
    rule = rules.SuccessionRule(
        to_micros(pattern.limit), pattern.adjacent, matches_only
    )
    first_role = _encode_role(pattern.first, rules.FIRST)
    second_role = _encode_role(pattern.then, rules.SECOND)
    if pattern.adjacent:
        tagged_df = _with_roles(events, pattern.keys, first_role + second_role)
        return ShardedLanes(
            tagged_df, pattern.keys, rule, sharding, reach=-pattern.limit
        )
    tagged_df = _with_roles(
        events, pattern.keys, explode(array(first_role, second_role))
    )
    weighted_df = tagged_df.where("role > 0").selectExpr("*", "1L AS weight")
    return ShardedLanes(
        weighted_df,
        pattern.keys,
        rule,
        sharding,
        reach=-pattern.limit,
        context=rules.SECOND,
    )
