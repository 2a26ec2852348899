"""Helpers to limit executor memory use outside the JVM heap, which Spark neither tracks nor spills."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import temporary_settings
from tillwatch.sources.scratch import materialize

BatchTask = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches sent to Python at 2 MB, since the JVM and the worker each buffer several copies."""
    return temporary_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
    )


def with_memory_release(task: BatchTask) -> BatchTask:
    """Wrap ``task`` to release unused Arrow memory to the OS on completion. An idle worker would otherwise retain it."""

    def wrapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def map_and_materialize(df: DataFrame, task: BatchTask, schema: str) -> DataFrame:
    """Apply ``task`` to ``df`` with ``mapInArrow``, add a unique ``row`` id and materialize the result."""
    mapped = df.mapInArrow(with_memory_release(task), schema)
    with limit_arrow_batch_size(df.sparkSession):
        return materialize(
            mapped.selectExpr("*", "monotonically_increasing_id() AS row")
        )
