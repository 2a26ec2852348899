"""Crash-safe upserts into a plain partitioned Parquet table."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillwatch.sources.files import SharedPath
from tillwatch.sources.sinks import (
    cluster_for_write,
    create_table_if_not_exists,
    read_table,
    write_partitions,
)

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]

_STAGED = "_staged-"
_APPLIED = "_applied-"


class UpsertTable:
    """A single-writer table where each upsert rewrites only the affected partitions.

    New partitions are written to a staging folder and marked as staged before they replace
    the old ones, so the next upsert can complete an interrupted commit.
    ``partition`` must be a low-cardinality column, such as a date or a bucket ID from a fixed range.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, partition: str
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition = partition
        self._staging = SharedPath(spark, f"{path}.staging")

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        return read_table(self._spark, self._path, self._schema)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the table partitions whose values appear in ``df``, pruning all others."""
        return self._read_partitions(self._partitions_of(df))

    def create(self, df: DataFrame) -> None:
        """Initialize the table from ``df``. No-op after the first successful call."""
        create_table_if_not_exists(df, self._path, self._partition)

    def upsert(
        self, changes: DataFrame, merge_fn: MergeFn, change_id: int | None = None
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing, changes)``.

        The upsert is skipped if ``change_id`` matches the last applied change, so a restarted stream
        can safely replay its last batch. An idempotent merge needs no ID.
        """
        self._apply_staged()
        commit_id = uuid.uuid4().hex if change_id is None else str(change_id)
        changes.persist()
        try:
            # This fully consumes ``changes``, which stateful streaming requires even for a skipped batch.
            affected_partitions = self._partitions_of(changes)
            if (
                not affected_partitions
                or (self._staging / (_APPLIED + commit_id)).exists()
            ):
                return
            merged_df = cluster_for_write(
                merge_fn(self._read_partitions(affected_partitions), changes),
                self._partition,
            )
            merged_df.write.mode("overwrite").parquet(str(self._staging))
        finally:
            changes.unpersist()
        (self._staging / (_STAGED + commit_id)).write_once("")
        self._apply_staged()

    def replace_rows(self, changes: DataFrame, keys: list[str]) -> None:
        """Upsert ``changes``, replacing any existing rows with the same keys."""
        self.upsert(
            changes,
            lambda existing, updates: existing.join(
                updates, keys, "left_anti"
            ).unionByName(updates),
        )

    def _partitions_of(self, df: DataFrame) -> list:
        return [row[0] for row in df.select(self._partition).distinct().collect()]

    def _read_partitions(self, values: list) -> DataFrame:
        return self.read().where(col(self._partition).isin(values))

    def _apply_staged(self) -> None:
        for marker in self._staging.names(_STAGED + "*"):
            staged_df = read_table(self._spark, str(self._staging), self._schema)
            write_partitions(staged_df, self._path, self._partition)
            (self._staging / marker).rename(
                self._staging / marker.replace(_STAGED, _APPLIED)
            )
