"""A table of mergeable aggregates, updated incrementally by each batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.sources.files import SharedPath
from tillwatch.sources.sinks import (
    create_table_if_not_exists,
    read_table,
    overwrite_table,
)


class SummaryTable:
    """A merge-on-read table with one summary per key, stored in leveled runs.

    Compaction follows a binary counter: after ``n`` batches, each set bit ``k`` of ``n`` has a run covering
    ``2**k`` batches. Write and read amplification are therefore ``O(log n)``, and the initial rows are
    never rewritten. ``summarise`` must aggregate to one row per key and preserve the columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        summarise: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._folder = SharedPath(spark, path)
        self._schema = schema
        self._summarise = summarise

    def create(self, df: DataFrame) -> None:
        """Initialize the table from ``df``. No-op after the first successful call."""
        create_table_if_not_exists(self._summarise(df), str(self._folder / "start"))

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Add a batch idempotently. Batch IDs must be sequential, starting at 0."""
        batch_count = batch_id + 1
        marker = self._folder / f"applied/{batch_count}"
        if marker.exists():
            return
        level = (batch_count & -batch_count).bit_length() - 1
        merged_df = self._merged(df.select(*self._schema.names), range(level))
        overwrite_table(merged_df, str(self._folder / f"run_{level}"))
        marker.write_once("")

    def read(self) -> DataFrame:
        """Return the current summary for each key."""
        batch_count = max(
            map(int, (self._folder / "applied").names("[0-9]*")), default=0
        )
        return self._merged(
            self._run("start"),
            [
                level
                for level in range(batch_count.bit_length())
                if batch_count >> level & 1
            ],
        )

    def _merged(self, df: DataFrame, levels: range | list[int]) -> DataFrame:
        for level in levels:
            df = df.union(self._run(f"run_{level}"))
        return self._summarise(df)

    def _run(self, name: str) -> DataFrame:
        return read_table(self._spark, str(self._folder / name), self._schema)
