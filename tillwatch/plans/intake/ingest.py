"""Parse raw lines into typed tables and quarantine the malformed ones."""

import json
from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    from_json,
    lit,
    try_element_at,
    when,
)

from tillwatch.functions.columns import count_where
from tillwatch.functions.time import utc_date
from tillwatch.operators.ranking import top_n
from tillwatch.operators.skew import skew_aware_join
from tillwatch.sources.endpoints import Endpoint, KafkaTopic
from tillwatch.sources.lines import (
    ACCESS_LOG_LINE_FORMAT,
    BEHAVIOR_LINE_FORMAT,
    LineFormat,
    accepted,
)
from tillwatch.sources.scratch import materialize
from tillwatch.sources.sinks import (
    cluster_for_write,
    read_table,
    overwrite_partitions,
    overwrite_table,
    overwrite_where,
    with_event_date,
)
from tillwatch.streaming.deliveries import MESSAGE_ID_COLUMNS, deduplicate_messages
from tillwatch.streaming.job import Job, Output, RunConfig

_FILE_RECORD_SCHEMA = (
    "file_name string, line_count bigint, bad_lines bigint, first_bad_seq bigint, accepted boolean, "
    "rows_loaded bigint, load_no int"
)


def ingest_lines(
    lines: DataFrame,
    line_format: LineFormat,
    output: str,
    load: str,
    strict: bool = False,
) -> DataFrame:
    """Add the valid lines to ``output/kind=events`` by event date, the others to ``output/kind=quarantine``.

    Both are partitions of one table, so the input is read, parsed and written once. Only the quarantine
    fills ``line`` and ``reason``. ``load`` names this input. Loading it again replaces all that it brought
    before, and leaves other loads alone even on the same dates. With ``strict``, a malformed line fails
    the load and nothing is written. Returns the events of all loads.
    """
    is_valid = col("reason").isNull()
    partition_cols = ("kind", "event_date", "load")
    parsed = line_format.parse(lines)
    df = (parsed.where(accepted(strict=True)) if strict else parsed).withColumns(
        {
            "line": when(~is_valid, col("line")),
            "kind": when(is_valid, "events").otherwise("quarantine"),
            "event_date": when(is_valid, utc_date("ts")),
            "load": lit(load),
        }
    )
    overwrite_where(
        cluster_for_write(df, "event_date"),
        output,
        col("load") == load,
        *partition_cols,
    )
    events = read_table(lines.sparkSession, output, df.schema).where("kind = 'events'")
    return events.drop("line", "reason", *partition_cols)


def ingest_job(
    spark: SparkSession,
    source: Endpoint,
    output: str,
    *,
    line_format: LineFormat,
    run: RunConfig = RunConfig(),
) -> Job:
    """Append a stream's valid lines to table ``events`` by event date, and malformed ones to ``quarantine``."""
    job = Job(spark, output, run.without_clock())
    events = job.parse(source, line_format, numbered=True)
    return job.append(events, Output("events", with_event_date, ("event_date",)))


def read_behavior_messages(job: Job, source: Endpoint) -> DataFrame:
    """Read the valid messages of the behavior topic, and have ``job`` deduplicate results that keep the message ids.

    Redeliveries are identified by partition and offset alone, so a partition may lag by any amount of time.
    """
    messages = job.parse(source, BEHAVIOR_LINE_FORMAT)
    if not set(MESSAGE_ID_COLUMNS) <= set(messages.columns):
        raise ValueError(
            "Redeliveries are told by their offsets, so the source must be a topic or its table"
        )
    job.screen_batches(
        partial(deduplicate_messages, ledger=job.output / "state/deliveries")
    )
    return messages.select(*MESSAGE_ID_COLUMNS, *BEHAVIOR_LINE_FORMAT.columns)


def land_topic_job(
    spark: SparkSession, source: Endpoint, output: str, *, run: RunConfig = RunConfig()
) -> Job:
    """Append each message of the behavior topic exactly once to table ``events``, partitioned by event date."""
    job = Job(spark, output, run.without_clock())
    return job.append(
        read_behavior_messages(job, source),
        Output("events", with_event_date, ("event_date",)),
    )


def get_start_offsets(messages: DataFrame, since: datetime | None = None) -> DataFrame:
    """Return each partition's ``start_offset`` and ``next_offset``.

    ``start_offset`` is the first offset received at or after ``since`` (if given), falling back to ``next_offset``.
    """
    is_in_range = col("received_at") >= since if since else lit(True)
    next_offset = F.max("msg_offset") + 1
    start_offset = coalesce(F.min(when(is_in_range, col("msg_offset"))), next_offset)
    return messages.groupBy("topic_partition").agg(
        start_offset.alias("start_offset"), next_offset.alias("next_offset")
    )


def consume_topic_job(
    spark: SparkSession,
    source: Endpoint,
    output: str,
    *,
    since: datetime | None = None,
    run: RunConfig = RunConfig(),
) -> Job:
    """Write every delivery of the behavior topic, from the starting offsets on, to ``events`` or ``quarantine``.

    The first run pins each partition's starting offset: its first message, or the first received at or after ``since``.
    Later runs resume where the last one stopped. A single query reads and parses for both tables.
    """
    job = Job(spark, output, run)

    def resolve_start_offsets() -> str:
        return json.dumps(
            dict(
                get_start_offsets(source.read(spark), since)
                .drop("next_offset")
                .collect()
            )
        )

    offsets_json = job.pinned("start_offsets", resolve_start_offsets)
    messages = job.read(
        source.starting_at(json.loads(offsets_json))
        if isinstance(source, KafkaTopic)
        else source
    )
    start = try_element_at(
        from_json(lit(offsets_json), "map<string, bigint>"),
        expr("string(topic_partition)"),
    )
    parsed = BEHAVIOR_LINE_FORMAT.parse(
        messages.where(start.isNull() | (col("msg_offset") >= start))
    )
    return job.append(
        parsed.select(
            *MESSAGE_ID_COLUMNS, *BEHAVIOR_LINE_FORMAT.columns, "line", "reason"
        ),
        Output("events", lambda df: df.where("reason IS NULL").drop("line", "reason")),
        Output(
            "quarantine",
            lambda df: df.where("reason IS NOT NULL").select(
                *MESSAGE_ID_COLUMNS, "line", "reason"
            ),
        ),
    )


def collect_rejects(
    inputs: Mapping[str, tuple[DataFrame, LineFormat]], output: str
) -> DataFrame:
    """Write the malformed lines of named inputs to ``output/rejected_lines``, partitioned by ``source_table``.

    Each input has ``line`` and a ``line_ref`` that locates it in the source. A rerun overwrites the table.
    """
    rejects = [
        line_format.rejects(lines).select(
            lit(name).alias("source_table"), "line_ref", "reason", "line"
        )
        for name, (lines, line_format) in inputs.items()
    ]
    return overwrite_table(
        reduce(DataFrame.union, rejects), f"{output}/rejected_lines", "source_table"
    )


def load_whole_files(
    lines: DataFrame, output: str, line_format: LineFormat = ACCESS_LOG_LINE_FORMAT
) -> DataFrame:
    """Load into ``output/events`` the files without a malformed line, and hold back the others whole.

    ``output/files`` records every attempt and is written last, so a run that stops before then is
    simply redone. Later runs skip loaded files and try held ones again. Returns each file's latest record.
    """
    spark = lines.sparkSession
    load_log = read_table(spark, f"{output}/files", _FILE_RECORD_SCHEMA)
    load_no = (load_log.agg(F.max("load_no")).first()[0] or 0) + 1
    loaded_files = load_log.where("accepted").select("file_name")
    parsed = line_format.parse(
        skew_aware_join(lines, loaded_files, ["file_name"], "left_anti")
    )
    file_stats = materialize(
        parsed.groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count_where("reason IS NOT NULL").alias("bad_lines"),
            expr("min(seq) FILTER (WHERE reason IS NOT NULL)").alias("first_bad_seq"),
        )
        .withColumn("accepted", expr("bad_lines = 0"))
    )

    valid_lines = skew_aware_join(
        lines,
        file_stats.where("accepted").select("file_name"),
        ["file_name"],
        "left_semi",
    )
    events = with_event_date(line_format.events(valid_lines, strict=True))
    loaded_events = overwrite_table(
        events, f"{output}/events/load_no={load_no}", "event_date"
    )
    loaded_counts = loaded_events.groupBy("file_name").agg(
        count("*").alias("rows_loaded")
    )
    attempts = file_stats.join(loaded_counts, "file_name", "left").fillna(
        0, ["rows_loaded"]
    )
    load_log = overwrite_partitions(
        attempts.withColumn("load_no", lit(load_no)), f"{output}/files", "load_no"
    )
    return top_n(load_log, ["file_name"], [desc("load_no")], 1).drop(
        "rank_no", "load_no"
    )
