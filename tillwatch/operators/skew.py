"""Hot key detection and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    get,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillwatch.session import get_parallelism

# A table is logically divided into equal splits, several per task. A key is hot if its rows fill at least
# four splits, which bounds the number of hot keys regardless of the table's row count.
SPLITS_PER_TASK = 8
MAX_SPLITS = 32_768
SAMPLES_PER_SPLIT = 32
HOT_KEY_MIN_SAMPLES = 4 * SAMPLES_PER_SPLIT


def sample_for_splits(rows: DataFrame) -> DataFrame:
    """Sample about ``SAMPLES_PER_SPLIT`` rows per split of ``rows``.

    The sample only affects how work is partitioned, never the results.
    """
    return rows.sample(
        min(1.0, _num_splits(rows) * SAMPLES_PER_SPLIT / max(rows.count(), 1)), seed=0
    )


def _num_splits(rows: DataFrame) -> int:
    return min(SPLITS_PER_TASK * get_parallelism(rows.sparkSession), MAX_SPLITS)


def build_hot_key_condition(
    rows: DataFrame, keys: Sequence[str], min_part: float = 0.01
) -> str:
    """Build a SQL predicate for hot keys whose estimated fraction of ``rows`` is >= ``min_part``; empty if none."""
    min_splits = min_part * _num_splits(rows)
    hashes = sorted(
        key["_hash"]
        for key in _find_hot_key_hashes(rows, keys).to_pylist()
        if key["_ways"] >= min_splits
    )
    return (
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{value}L' for value in hashes)})"
        if hashes
        else ""
    )


def _find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> pa.Table:
    """Return each hot key's ``_hash`` and split count (``_ways``). There are at most ``MAX_SPLITS / 4`` hot keys."""
    counts = (
        sample_for_splits(rows.select(*keys))
        .groupBy(xxhash64(*keys).alias("_hash"))
        .count()
    )
    hot_keys = counts.where(f"count >= {HOT_KEY_MIN_SAMPLES}")
    return hot_keys.selectExpr(
        "_hash", f"count DIV {SAMPLES_PER_SPLIT} AS _ways"
    ).toArrow()


def with_range_index(
    rows: DataFrame, output_col: str, value: Column, bounds: Sequence[str]
) -> DataFrame:
    """Add ``output_col``, the number of ``bounds`` (ascending, JSON-encoded) <= ``value``; null for a null value.

    The binary search is unrolled into one projection per step, so unlike a loop it stays in generated code.
    """
    rows = rows.withColumn("_point", value).withColumn(
        output_col, expr("if(_point IS NULL, NULL, 0)")
    )
    bounds_type = ArrayType(rows.schema["_point"].dataType)
    for bit in reversed(range(len(bounds).bit_length())):
        pivots = from_json(
            lit(f"[{','.join(bounds[(1 << bit) - 1 :: 2 << bit])}]"), bounds_type
        )
        is_at_or_above = when(get(pivots, output_col) <= expr("_point"), 1).otherwise(0)
        rows = rows.withColumn(output_col, expr(f"2 * {output_col}") + is_at_or_above)
    return rows.drop("_point")


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the planner's size for ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


class SkewedRows:
    """The potentially skewed side of a join against tables that have few rows per key.

    Small tables are broadcast. Otherwise each hot key is salted with the hash of ``spread_by`` to spread
    it over several tasks, and only the table's rows for that key are replicated to each salt bucket.
    Hot keys are detected by sampling ``rows``, or ``like`` if that has the same keys and is cheaper to
    compute. As a context manager, it shuffles the rows once and persists them for all joins in the block.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        spread_by: str,
        like: DataFrame | None = None,
    ) -> None:
        self._rows = rows
        self._keys = list(keys)
        self._spread_by = spread_by
        self._like = rows if like is None else like
        self._heavy: DataFrame | None = None
        self._salted: DataFrame | None = None
        self._keep = False

    def __enter__(self) -> SkewedRows:
        self._keep = True
        return self

    def __exit__(self, *_) -> None:
        if self._salted is not None:
            self._salted.unpersist()

    def join(
        self, table: DataFrame, how: str = "inner", bound: DataFrame | None = None
    ) -> DataFrame:
        """Join the rows with ``table``; ``how`` is inner, left, left_semi or left_anti.

        ``bound`` is a materialized table at least as large as ``table``, used in its place for the broadcast check.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"Copying the table's rows would repeat them in a {how} join"
            )
        if fits_broadcast(table if bound is None else bound):
            return self._rows.join(broadcast(table), self._keys, how)
        if self._salted is None:
            self._salt()
        replicated = self._with_ways(table).withColumn(
            "_salt", expr("explode(sequence(0L, _ways - 1))")
        )
        return self._salted.join(
            replicated.drop("_ways"), [*self._keys, "_salt"], how
        ).drop("_salt")

    def _salt(self) -> None:
        spark = self._rows.sparkSession
        # Collect the hot keys once so both sides of the join use the same set.
        self._heavy = spark.createDataFrame(
            _find_hot_key_hashes(self._like, self._keys)
        )
        salt = expr(f"pmod(xxhash64({self._spread_by}), _ways)")
        self._salted = (
            self._with_ways(self._rows).withColumn("_salt", salt).drop("_ways")
        )
        if self._keep:
            partition_cols = [*self._keys, "_salt"]
            repartitioned = self._salted.repartition(
                get_parallelism(spark), *partition_cols
            )
            self._salted = repartitioned.sortWithinPartitions(*partition_cols).persist()

    def _with_ways(self, rows: DataFrame) -> DataFrame:
        # Cast the join keys first, since equal values of different types would hash differently.
        keys = [
            col(key).try_cast(self._rows.schema[key].dataType) for key in self._keys
        ]
        hashed = rows.withColumn("_hash", xxhash64(*keys))
        return (
            hashed.join(broadcast(self._heavy), "_hash", "left")
            .drop("_hash")
            .fillna(1, ["_ways"])
        )


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "seq",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``keys``, with a ``table`` that has few rows per key."""
    return SkewedRows(rows, keys, spread_by, like).join(table, how)
