"""Replay stored tables through a streaming job to backfill its output or test new settings on historical data.

The tables are range-partitioned by event time into consecutive batches. Each batch is moved to the job's
input directory and fully processed before the next is delivered. As a result, no row is late, however
short the watermark delay, and the state never holds much more than one batch.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, unix_seconds

from tillwatch.functions.columns import Expression, as_column
from tillwatch.operators.skew import with_range_index
from tillwatch.operators.windows import Sliding
from tillwatch.session import get_parallelism
from tillwatch.sources.endpoints import Endpoint, NumberedTextFolder, ParquetFolder
from tillwatch.sources.files import SharedPath
from tillwatch.sources.lines import LineFormat
from tillwatch.sources.scratch import new_scratch_path
from tillwatch.sources.sinks import cluster_for_write
from tillwatch.streaming.job import Job, RunMode, RunConfig

_MAX_ROWS_PER_TASK = 1_000_000
_MIN_ROWS_PER_TASK = 10_000
_SHARDS_PER_TASK = 4
_REPLAY_TIME_COLUMN = "replay_time"


@dataclass(frozen=True, eq=False)
class ReplaySource:
    """A stored dataset to replay. ``rows`` is the original data, and ``timed`` adds a replay time column."""

    rows: DataFrame
    timed: DataFrame
    as_text: bool = False

    @classmethod
    def of(cls, df: DataFrame, event_time: Expression = "ts") -> Self:
        """Create a source that replays ``df`` unchanged, ordered by ``event_time``."""
        return cls(
            df, df.withColumn(_REPLAY_TIME_COLUMN, unix_seconds(as_column(event_time)))
        )

    @classmethod
    def of_lines(
        cls, lines: DataFrame, line_format: LineFormat, as_text: bool = False
    ) -> Self:
        """Create a source that replays raw lines ordered by their parsed timestamps, optionally as text files."""
        timestamped_df = line_format.parse(lines).select(
            *lines.columns, unix_seconds("ts").alias(_REPLAY_TIME_COLUMN)
        )
        return cls(lines, timestamped_df, as_text)

    def endpoint(self, path: str) -> Endpoint:
        """Return an endpoint that reads the replayed files under ``path``."""
        options = {"recursiveFileLookup": "true"}
        if self.as_text:
            return NumberedTextFolder(path, options=options)
        return ParquetFolder(path, self.rows.schema.toDDL(), options=options)

    def write_stretches(
        self, path: str, boundaries: Sequence[int], rows_per_file: int
    ) -> None:
        """Split rows at ``boundaries`` and write them to ``path/stretch=N``. Null-time rows are assigned by hash."""
        df = self.rows.withColumn("stretch", lit(0))
        if boundaries:
            indexed_df = with_range_index(
                self.timed,
                "stretch",
                col(_REPLAY_TIME_COLUMN),
                [str(boundary) for boundary in boundaries],
            ).drop(_REPLAY_TIME_COLUMN)
            fallback_index = pmod(F.hash(*self.rows.columns), lit(len(boundaries) + 1))
            df = cluster_for_write(
                indexed_df.withColumn("stretch", coalesce("stretch", fallback_index)),
                "stretch",
            )
        if self.as_text:
            df = df.select(NumberedTextFolder.encoded(), "stretch")
        writer = df.write.partitionBy("stretch").option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.save(path, "text" if self.as_text else "parquet")


def replay(
    start: Callable[..., Job],
    *sources: ReplaySource,
    output: str | None = None,
    batches: int = 1,
    windows: Sliding | None = None,
    echo_to: str | None = None,
    **settings: Any,
) -> Job:
    """Run ``start(spark, *endpoints, output, run=..., **settings)`` over ``sources`` to completion.

    The input is split into ``batches`` batches, or more if a task would otherwise get over a million rows per batch.
    If the job expands each row into sliding ``windows``, pass them so the batch size is reduced accordingly.
    ``output`` must be new or empty; if omitted, the job's tables last only as long as the application.
    If ``echo_to`` is set, the job also prints its results to files in that directory.
    """
    spark = sources[0].rows.sparkSession
    if output and SharedPath(spark, output).names():
        raise ValueError(
            f"A replay starts from the beginning, so it cannot add to {output}"
        )
    rows_per_task = math.ceil(
        sum(source.rows.count() for source in sources) / get_parallelism(spark)
    )
    max_rows_per_task = (
        min(_MAX_ROWS_PER_TASK, windows.events_per_task)
        if windows
        else _MAX_ROWS_PER_TASK
    )
    batches = max(batches, math.ceil(rows_per_task / max_rows_per_task))
    boundaries = _compute_batch_boundaries(sources, batches)

    scratch_dir = SharedPath(spark, new_scratch_path(spark, "replay"))
    source_dirs = [
        (scratch_dir / f"staged_{i}", (scratch_dir / f"inbox_{i}").make_folder())
        for i in range(len(sources))
    ]
    endpoints = []
    for source, (staging_dir, input_dir) in zip(sources, source_dirs):
        source.write_stretches(
            str(staging_dir),
            boundaries,
            max(math.ceil(rows_per_task / batches), _MIN_ROWS_PER_TASK),
        )
        endpoints.append(source.endpoint(str(input_dir)))

    for batch_index, mode in enumerate(
        [RunMode.CATCH_UP] * len(boundaries) + [RunMode.FINISH]
    ):
        for staging_dir, input_dir in source_dirs:
            batch_dir = staging_dir / f"stretch={batch_index}"
            if batch_dir.exists():
                batch_dir.rename(input_dir / str(batch_index))
        # Time-ordered input needs no max_lead check. Extra shards would not help, as each batch touches them all.
        run = RunConfig(
            mode,
            echo=bool(echo_to),
            echo_to=echo_to,
            max_lead=None,
            shards_per_task=_SHARDS_PER_TASK,
            count_state=False,
            log_state=not boundaries,
            backfill=True,
        )
        job = start(
            spark,
            *endpoints,
            output or str(scratch_dir / "output"),
            run=run,
            **settings,
        )
    return job


def _compute_batch_boundaries(
    sources: Sequence[ReplaySource], batches: int
) -> list[int]:
    """Return the start time, in epoch seconds, of each batch after the first."""
    if batches <= 1:
        return []
    times_df = reduce(
        DataFrame.union,
        [source.timed.select(_REPLAY_TIME_COLUMN) for source in sources],
    )
    quantiles = times_df.approxQuantile(
        _REPLAY_TIME_COLUMN, [i / batches for i in range(1, batches)], 0.1 / batches
    )
    # Spark's watermark starts at zero, so all pre-epoch timestamps must be in the first batch.
    return sorted({int(quantile) for quantile in quantiles if quantile > 0})
