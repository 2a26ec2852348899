"""Partition streaming events for stateful rule evaluation.

A pattern spans a bounded time range, so each key's events are bucketed into *lanes*, one per time
slice, and events near a boundary are replicated to both lanes. Lanes are then hashed into *shards*,
the keys of Spark's state store. Python is therefore called once per shard with arrays, not once per
user or order. A shard stores only pending events, and its state is removed when none remain.

Some keys are too skewed even within one slice. If a rule evaluates each event of one role independently
against the events of another (e.g. a create event against payments), these hot keys are salted: the
former events are spread over many shards, and the latter are pre-aggregated to one row per timestamp
and replicated to all of those shards.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    explode,
    expr,
    from_json,
    get,
    lit,
)
from pyspark.sql.types import StructType

from tillwatch.functions.columns import floor_div
from tillwatch.functions.time import SECOND, to_micros
from tillwatch.session import get_parallelism
from tillwatch.streaming import rules
from tillwatch.streaming.job import Job

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(rules)

_PLACED_SHARDS_PER_TASK = 4
_MAX_SALTS = 512
_MIN_SLICE_DURATION = 10 * SECOND


def clamp_event_time(events: DataFrame) -> DataFrame:
    """Clamp ``ts`` values such as epoch zero or year 9999 to the supported range, keeping the original in ``time``.

    Spark's watermark starts at zero, and pandas timestamps overflow in 2262. Apply this before the watermark.
    """
    clamped_ts = "timestamp_micros(greatest(least(time, unix_micros(TIMESTAMP '2260-01-01')), 1))"
    timestamped_df = events.where("ts IS NOT NULL").selectExpr(
        "*", "unix_micros(ts) AS time"
    )
    return timestamped_df.withColumn("ts", expr(clamped_ts))


@dataclass(frozen=True)
class Sharding:
    """A job's shard layout: the total ``count``, IDs of the first ``shards`` and a SQL predicate for ``heavy`` keys."""

    count: int
    shards: tuple[int, ...]
    heavy: str = ""

    @classmethod
    def of(cls, job: Job, hot_key_predicate: str = "") -> Self:
        """Return the job's shard layout, sized for the cluster on the first run and reused afterwards.

        A small number of keys would hash unevenly, so the first IDs are chosen to map to tasks round-robin.
        """
        num_tasks = get_parallelism(job.spark)
        ids_df = job.spark.range(
            8 * _PLACED_SHARDS_PER_TASK * num_tasks, numPartitions=1
        )
        candidates = (
            ids_df.selectExpr("id", f"pmod(hash(id), {num_tasks}) AS task")
            .toArrow()
            .to_pandas()
        )
        candidates["turn"] = candidates.groupby("task").cumcount()
        assignments = candidates[
            candidates["turn"] < _PLACED_SHARDS_PER_TASK
        ].sort_values(["turn", "task"])
        num_shards = num_tasks * max(job.run.shards_per_task, _PLACED_SHARDS_PER_TASK)
        layout = json.loads(
            job.pinned(
                "shards",
                json.dumps({"count": num_shards, "placed": assignments["id"].tolist()}),
            )
        )
        return cls(layout["count"], tuple(layout["placed"]), hot_key_predicate)

    @property
    def salts(self) -> int:
        """The number of consecutive shards a hot key is salted across: one per task, capped at ``_MAX_SALTS``."""
        return min(len(self.shards) // _PLACED_SHARDS_PER_TASK, _MAX_SALTS)


class ShardedLanes:
    """Groups events by shard for rule evaluation. Requires the key columns, ``ts``, ``seq`` and ``role``.

    Each event is also replicated to the lane containing its time plus ``reach``. If ``reach`` is None, keys
    are not sliced by time. If only one role's events affect other events, pass that role as ``context``: only
    those events are replicated, and hot keys can be salted. This requires a ``weight`` column.
    """

    def __init__(
        self,
        events: DataFrame,
        keys: Sequence[str],
        rule: rules.Rule,
        sharding: Sharding,
        reach: timedelta | None,
        context: int | None = None,
    ) -> None:
        slice_micros = to_micros(max(abs(reach or timedelta(0)), _MIN_SLICE_DURATION))
        slices = [lit(0)]
        if reach is not None:
            offset = (
                f"if(role = {context}, {to_micros(reach)}, 0)"
                if context
                else to_micros(reach)
            )
            slices = [
                floor_div("time", slice_micros),
                floor_div(f"time + {offset}", slice_micros),
            ]
        salted_df = _salted(events, sharding, context)
        timestamped_df = (
            salted_df
            if "time" in events.columns
            else salted_df.selectExpr("*", "unix_micros(ts) AS time")
        )
        lanes_df = timestamped_df.withColumn(
            "slice", explode(array_distinct(array(*slices)))
        )
        is_salted = (
            f"({sharding.heavy}) IS TRUE" if sharding.heavy and context else "false"
        )
        num_shards = f"if({is_salted}, {len(sharding.shards)}, {sharding.count})"
        # Add the salt after hashing so that two replicas of an event never map to the same shard.
        shard_index = expr(
            f"(pmod(hash({', '.join(keys)}, slice), {num_shards}) + salt) % {num_shards}"
        )
        shard_id = coalesce(
            get(
                from_json(lit(json.dumps(sharding.shards)), "array<bigint>"),
                shard_index,
            ),
            -shard_index,
        )
        self._groups = (
            lanes_df.withColumn("shard", shard_id).drop("salt").groupBy("shard")
        )
        self._shard = rules.ShardProcessor(rule, list(keys), slice_micros)
        self._schema = StructType(
            [*events.select(*keys).schema, *StructType.fromDDL(rule.results)]
        )

    def results(self) -> DataFrame:
        """Return the rule's results. Starts seconds faster than ``tallies`` but does not propagate the watermark."""
        return self._groups.applyInPandasWithState(
            self._shard.with_group_state,
            self._schema,
            rules.STATE_SCHEMA,
            "append",
            "EventTimeTimeout",
        )

    def tallies(self, event_time_column: str, group_by: Sequence[str]) -> DataFrame:
        """Count the rule's results by ``group_by``, emitting ``event_time_column`` as the watermarked ``ts``."""
        schema = (
            StructType([self._schema[name] for name in group_by])
            .add("ts", "timestamp")
            .add("weight", "long")
        )
        processor = rules.AggregatingShardProcessor(
            self._shard, event_time_column, list(group_by)
        )
        return self._groups.transformWithStateInPandas(
            processor, schema, "append", "EventTime", eventTimeColumnName="ts"
        )


def _salted(events: DataFrame, sharding: Sharding, context: int | None) -> DataFrame:
    if not (sharding.heavy and context):
        return events.withColumn("salt", lit(0))
    num_salts = sharding.salts
    is_hot_key = f"({sharding.heavy}) IS TRUE"
    flagged_df = events.selectExpr("*", f"{is_hot_key} AND role = {context} AS shared")
    preaggregated_df = flagged_df.mapInArrow(
        rules.preaggregate_shared_events, flagged_df.schema
    )
    row_salt = (
        f"if({is_hot_key}, pmod(hash({', '.join(events.columns)}), {num_salts}), 0)"
    )
    return preaggregated_df.selectExpr(
        *events.columns,
        f"explode(if(shared, sequence(0, {num_salts - 1}), array({row_salt}))) salt",
    )
