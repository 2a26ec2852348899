"""Shared streaming job logic: input, quarantine, watermarks, exactly-once output and late-row reports.

Each job owns one output directory::

    OUTPUT/<table>/      a result table, with the batch ID as its last partition column
    OUTPUT/quarantine/   malformed lines and events dated too far in the future, with the rejection reason
    OUTPUT/late_rows/    one JSON record per batch that dropped late rows
    OUTPUT/state/        checkpoints; restarting with the same directory resumes the job
"""

import json
import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from enum import Enum
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    format_string,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.functions.columns import Expression, as_column
from tillwatch.functions.time import DAY, format_interval, shift_timestamp
from tillwatch.session import get_parallelism, temporary_settings
from tillwatch.sources.endpoints import Endpoint
from tillwatch.sources.files import SharedPath
from tillwatch.sources.lines import LineFormat
from tillwatch.sources.sinks import create_empty_df, read_table, write_partitions
from tillwatch.streaming.spool import spool

_log = logging.getLogger(__name__)

_END_OF_TIME = "TIMESTAMP '20000-01-01 00:00:00 UTC'"
_RESULTS = "results"
_COUNT_STATE = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
_LOG_STATE = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
_print_lock = threading.Lock()

# Applied unless overridden in the session config.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    _LOG_STATE: "true",
    # Pre-aggregate a hot key's events into a few sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class RunMode(Enum):
    """Controls how long a job runs and how open windows and timers are handled when it stops."""

    LIVE = "live"
    """Keep running in the background."""
    CATCH_UP = "catch-up"
    """Process the available input and stop. Open windows and timers carry over to the next run."""
    FINISH = "finish"
    """Treat the input as complete: process it, close all windows, fire all timers and stop permanently."""


@dataclass(frozen=True)
class RunConfig:
    """Runtime options for a streaming job.

    ``strict`` fails on a malformed line instead of quarantining it. ``every`` is the trigger interval.
    ``echo`` also prints every result, either to the console or to text files in the ``echo_to`` directory.

    An event dated more than ``max_lead`` after its arrival is treated as malformed, because it would advance
    the watermark past every window. ``shards_per_task`` sets how finely a new job shards its pattern state:
    a batch reads and rewrites only the shards that have new events or expired timers.
    ``count_state`` enables Spark's state row count metric, which costs one lookup per row written.
    ``log_state`` enables changelog checkpointing instead of uploading state files; a restart must replay the log.
    ``backfill`` tells a new job that no rows will be late and that results are not needed until it finishes.
    """

    mode: RunMode = RunMode.LIVE
    strict: bool = False
    every: timedelta = timedelta(0)
    echo: bool = False
    echo_to: str | None = None
    max_lead: timedelta | None = DAY
    shards_per_task: int = 512
    count_state: bool = True
    log_state: bool = True
    backfill: bool = False

    def without_clock(self) -> Self:
        """Return a copy with ``max_lead`` disabled. Future-dated events are harmless to jobs without a watermark."""
        return replace(self, max_lead=None)


@dataclass(frozen=True)
class Output:
    """A result table and the transform that derives its rows from each micro-batch.

    If ``is_printed``, the SQL expression ``text`` formats each echoed row (default: JSON prefixed by the table name).
    """

    name: str
    select: Transform = _identity
    partitions: tuple[str, ...] = ()
    text: str | None = None
    is_printed: bool = True


class Job:
    """Manages a job's streaming queries. Declare its inputs, then start it with ``append`` or ``each_batch``.

    ``fixed`` holds the settings that the checkpointed state depends on. Resuming with different values fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        run: RunConfig = RunConfig(),
        **fixed: object,
    ) -> None:
        self.spark, self.run = spark, run
        self.output = SharedPath(spark, output)
        self.queries: dict[str, StreamingQuery] = {}
        self._state = self.output / "state"
        self._end_signal = (self._state / "end_of_input").make_folder()
        self._spools: dict[str, DataStreamWriter] = {}
        self._writers: dict[str, DataStreamWriter] = {}
        self._readers: dict[str, Callable[[], DataFrame]] = {}
        self._screen: Callable[[DataFrame, int], DataFrame] | None = None
        self._held: list[DataFrame] = []
        self._throttled = False
        self._reporting = threading.Lock()
        self._fixed = ", ".join(
            f"{name}={value}" for name, value in sorted(fixed.items())
        )

    def read(self, source: Endpoint) -> DataFrame:
        """Read ``source`` as a streaming DataFrame."""
        self._throttled |= source.is_throttled
        return source.stream(self.spark)

    def parse(
        self,
        source: Endpoint,
        line_format: LineFormat,
        *,
        numbered: bool = False,
        quarantine: str = "quarantine",
    ) -> DataFrame:
        """Parse lines from ``source`` into typed events, routing invalid lines to the ``quarantine`` table.

        If ``numbered`` is set, add a ``seq`` column with the arrival order when the source has none.
        """
        lines = self.read(source)
        if "seq" not in lines.columns and (numbered or not source.can_rewind):
            name = f"arrivals_{len(self._spools)}"
            self._spools[name], lines = spool(lines, self._state / name)
        return self._admit(line_format.parse(lines), lines.columns, quarantine).drop(
            "line"
        )

    def events(self, source: Endpoint) -> DataFrame:
        """Read typed events from ``source``, routing those dated too far in the future to the ``quarantine`` table."""
        events = self.read(source)
        if self.run.max_lead is None:
            return events
        return self._admit(
            events.withColumn("reason", lit(None).cast("string")),
            events.columns,
            "quarantine",
        )

    def with_watermark(
        self, events: DataFrame, delay: timedelta, condition: Expression = "true"
    ) -> DataFrame:
        """Watermark ``ts`` with ``delay`` and keep the events that have a timestamp and satisfy ``condition``.

        Filtered-out events still advance the watermark. So does the end of the input, which is signalled
        by a sentinel row with a far-future timestamp that is dropped here.
        """
        sentinel_df = self.spark.readStream.text(str(self._end_signal)).selectExpr(
            f"{_END_OF_TIME} AS ts"
        )
        watermarked_df = events.unionByName(
            sentinel_df, allowMissingColumns=True
        ).withWatermark("ts", format_interval(delay))
        # Use a single comparison on ts, because Spark pushes any other predicate below the watermark.
        ts = col("ts")
        return watermarked_df.where(
            ts < when(as_column(condition), expr(_END_OF_TIME)).otherwise(ts)
        )

    def pinned(self, name: str, value: object) -> str:
        """Store ``value`` (or its result, if callable) as a string on the first run and return the stored string."""
        setting_path = self._state / name
        if not setting_path.exists():
            setting_path.write_once(str(value() if callable(value) else value))
        return setting_path.read_text()

    def is_backfill(self) -> bool:
        """Return whether results may be deferred to later batches. Call this after declaring the inputs.

        True if the first run sets ``backfill`` or finishes with all input in one batch, where no row can be late.
        """
        if (self._state / "settings").exists():
            return (self._state / "backfill").exists()
        return self.run.backfill or (
            self.run.mode is RunMode.FINISH and not self._throttled
        )

    def declare(self, name: str, schema: StructType) -> str:
        """Register an output table so that ``table`` can read it, and return its path."""
        path = str(self.output / name)
        self.declare_view(name, lambda: read_table(self.spark, path, schema))
        return path

    def declare_view(self, name: str, reader: Callable[[], DataFrame]) -> None:
        """Register a custom ``reader`` for ``table`` to use for ``name``."""
        self._readers[name] = reader

    def screen_batches(
        self, batch_filter: Callable[[DataFrame, int], DataFrame]
    ) -> None:
        """Apply ``batch_filter(batch_df, batch_id)`` to each result batch before it is written."""
        self._screen = batch_filter

    def hold(self, table: DataFrame, *keys: str) -> DataFrame:
        """Cache ``table`` for the run, partitioned and sorted by ``keys``, so joins shuffle only the micro-batch."""
        self._held.append(
            table.repartition(get_parallelism(self.spark), *keys)
            .sortWithinPartitions(*keys)
            .persist()
        )
        return self._held[-1]

    def append(
        self, results: DataFrame, *outputs: Output, prepare: Transform = _identity
    ) -> Self:
        """Start the job, applying ``prepare`` to each batch of ``results`` and writing it to all outputs.

        Each batch overwrites its own partitions, so retrying it after a restart creates no duplicates.
        """
        empty_df = prepare(create_empty_df(self.spark, results.schema))
        paths = {
            output: self.declare(output.name, output.select(empty_df).schema)
            for output in outputs
        }
        should_cache = len(outputs) > 1 or self.run.echo

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            prepared_df = prepare(batch_df)
            try:
                if should_cache and not prepared_df.persist().count():
                    return
                for output, path in paths.items():
                    rows = output.select(prepared_df)
                    write_partitions(
                        rows.withColumn("batch_id", lit(batch_id)),
                        path,
                        *output.partitions,
                        "batch_id",
                    )
                    if self.run.echo and output.is_printed:
                        self._print(output, rows, batch_id)
            finally:
                prepared_df.unpersist()

        return self.each_batch(results, write_batch)

    def each_batch(
        self,
        results: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> Self:
        """Start the job with a custom ``write_batch`` function, which must be idempotent per batch."""
        if self.is_backfill():
            (self._state / "backfill").write_once("")
        if (saved_settings := self.pinned("settings", self._fixed)) != self._fixed:
            raise ValueError(
                f"The job in {self.output} began with {saved_settings} and cannot resume with {self._fixed}"
            )

        def report_and_write(batch_df: DataFrame, batch_id: int) -> None:
            self._report_late_rows()
            if self._screen is None:
                return write_batch(batch_df, batch_id)
            try:
                return write_batch(self._screen(batch_df.persist(), batch_id), batch_id)
            finally:
                batch_df.unpersist()

        self._writers[_RESULTS] = results.writeStream.outputMode(
            output_mode
        ).foreachBatch(report_and_write)
        end_marker = self._end_signal / "ended"
        if self.run.mode is RunMode.FINISH:
            if self._throttled:
                # Drain rate-limited sources first so the end marker is not processed before their backlog.
                self._run_queries()
            end_marker.write_once("end of input\n")
        elif end_marker.exists():
            raise ValueError(
                f"The job in {self.output} has finished; further input needs a new output folder"
            )
        self._run_queries()
        if self.run.mode is not RunMode.LIVE:
            self._release_tables()
        return self

    def table(self, name: str) -> DataFrame:
        """Read the current contents of one of the job's tables."""
        return self._readers[name]()

    def late_rows(self) -> int:
        """Count the late rows dropped across all runs. An event counts once for each window or lane it missed."""
        self._report_late_rows()
        reports_dir = (self.output / "late_rows").make_folder()
        reports_df = self.spark.read.schema("dropped_rows bigint").json(
            str(reports_dir)
        )
        return reports_df.agg(F.sum("dropped_rows")).first()[0] or 0

    def wait(self) -> None:
        """Block while the job runs. If one of its queries fails, stop the others and raise its error."""
        try:
            while not any(query.awaitTermination(5) for query in self.queries.values()):
                self._report_late_rows()
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop the job. Restarting with the same output directory resumes from its checkpoints."""
        for query in self.queries.values():
            query.stop()
        self._release_tables()
        self._report_late_rows()

    def _release_tables(self) -> None:
        while self._held:
            self._held.pop().unpersist()

    def _admit(
        self, rows: DataFrame, source_columns: list[str], quarantine: str
    ) -> DataFrame:
        """Return rows with no rejection ``reason``, routing the ``source_columns`` of the rest to ``quarantine``."""
        if self.run.max_lead is not None:
            arrival_columns = [name for name in rows.columns if name == "received_at"]
            exceeds_max_lead = col("ts") > shift_timestamp(
                coalesce(*arrival_columns, current_timestamp()), self.run.max_lead
            )
            rows = rows.withColumn(
                "reason", coalesce("reason", when(exceeds_max_lead, "ahead_of_time"))
            )
        if self.run.strict:
            raw_record = (
                "line" if "line" in source_columns else to_json(struct(*source_columns))
            )
            on_invalid = raise_error(
                format_string("Malformed line (%s): %s", "reason", raw_record)
            )
        else:
            rejected_df = rows.where("reason IS NOT NULL").select(
                *source_columns, "reason"
            )
            on_invalid = False
            path = self.declare(quarantine, rejected_df.schema)
            self._writers[quarantine] = rejected_df.writeStream.format(
                "parquet"
            ).option("path", path)
        return rows.where(
            when(col("reason").isNull(), True).otherwise(on_invalid)
        ).drop("reason")

    def _print(self, output: Output, rows: DataFrame, batch_id: int) -> None:
        """Print each row as a newline-terminated record. Console output collects one partition at a time."""
        records_df = rows.selectExpr(
            output.text or f"concat('{output.name}> ', to_json(struct(*)))"
        )
        if self.run.echo_to:
            records_df.toDF("record").write.mode("overwrite").text(
                f"{self.run.echo_to}/{output.name}-{batch_id}"
            )
            return
        for (record,) in records_df.toLocalIterator():
            with _print_lock:
                print(record, flush=True)

    def _run_queries(self) -> None:
        """Start all queries. Unless the job is live, run the spool queries to completion first, then the rest."""
        try:
            for writers in (self._spools, self._writers):
                started_queries = [
                    self._start(name, writer) for name, writer in writers.items()
                ]
                if self.run.mode is not RunMode.LIVE:
                    for query in started_queries:
                        query.awaitTermination()
        except BaseException:
            self.stop()
            raise
        self._report_late_rows()

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        if self.run.mode is RunMode.LIVE:
            writer.trigger(processingTime=format_interval(self.run.every))
        else:
            writer.trigger(availableNow=True)
        writer.queryName(f"{self.output}:{name}").option(
            "checkpointLocation", str(self._state / f"checkpoints/{name}")
        )
        state_flags = {
            _COUNT_STATE: self.run.count_state,
            _LOG_STATE: self.run.log_state,
        }
        defaults = STATE_DEFAULTS | {
            key: "false" for key, enabled in state_flags.items() if not enabled
        }
        settings = {
            key: self.spark.conf.get(key, default) for key, default in defaults.items()
        }
        with temporary_settings(
            self.spark,
            {
                **settings,
                "spark.sql.shuffle.partitions": str(get_parallelism(self.spark)),
            },
        ):
            self.queries[name] = writer.start()
        return self.queries[name]

    def _report_late_rows(self) -> None:
        """Log a warning and write a report once for each recent batch that dropped late rows."""
        if _RESULTS not in self.queries:
            return
        with self._reporting:
            for progress in self.queries[_RESULTS].recentProgress:
                num_dropped = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                if (
                    num_dropped
                    and not (
                        report_path := self.output
                        / f"late_rows/batch-{progress.batchId}.json"
                    ).exists()
                ):
                    _log.warning(
                        "%s dropped %d late rows in batch %d",
                        self.output,
                        num_dropped,
                        progress.batchId,
                    )
                    record = {
                        "batch_id": progress.batchId,
                        "at": progress.timestamp,
                        "dropped_rows": num_dropped,
                    }
                    report_path.write_once(json.dumps(record) + "\n")
