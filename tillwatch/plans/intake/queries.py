"""Run the intake jobs on a directory of input tables. Outputs are temporary and last until the application exits."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from tillwatch.plans.intake import audits, ingest, merge, publish
from tillwatch.plans.logins.live import burst_warnings_job, pair_warnings_job
from tillwatch.plans.orders.live import order_timeout_job
from tillwatch.plans.shop.live import hot_items_job
from tillwatch.plans.shop.rankings import LAST_HOUR
from tillwatch.plans.traffic.rankings import LAST_MINUTE, top_traffic_job
from tillwatch.sources.endpoints import (
    DataFrameSource,
    NumberedTextFolder,
    ParquetFolder,
    TextFolder,
)
from tillwatch.sources.files import SharedPath
from tillwatch.sources.lines import (
    ACCESS_LOG_LINE_FORMAT,
    BEHAVIOR_LINE_FORMAT,
    LOGIN_LINE_FORMAT,
    ORDER_LINE_FORMAT,
    LineFormat,
)
from tillwatch.sources.scratch import new_scratch_path
from tillwatch.sources.tables import load, load_validated_table
from tillwatch.streaming.job import RunMode, RunConfig
from tillwatch.streaming.replay import ReplaySource, replay

_RAW_TABLES = {
    "behavior_topic": ("msg_offset", BEHAVIOR_LINE_FORMAT),
    "behavior_files": ("seq", BEHAVIOR_LINE_FORMAT),
    "access_log_files": ("seq", ACCESS_LOG_LINE_FORMAT),
    "login_feed": ("seq", LOGIN_LINE_FORMAT),
    "order_feed": ("seq", ORDER_LINE_FORMAT),
}


def _as_text_files(lines: DataFrame) -> TextFolder:
    folder = NumberedTextFolder(new_scratch_path(lines.sparkSession, "files"))
    folder.publish(lines)
    return folder


def _run_ingest(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    events = ingest.ingest_lines(
        lines, line_format, new_scratch_path(lines.sparkSession, "ingest"), "archive"
    )
    return events.select("seq", *line_format.columns)


def ingest_behaviors(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the uploaded behavior files into a typed table."""
    return _run_ingest(
        _as_text_files(load(spark, tables, "behavior_files")).read(spark),
        BEHAVIOR_LINE_FORMAT,
    )


def ingest_access_logs(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the web server access logs into a typed table of requests."""
    return _run_ingest(
        _as_text_files(load(spark, tables, "access_log_files")).read(spark),
        ACCESS_LOG_LINE_FORMAT,
    )


def ingest_logins(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the login feed into a typed table."""
    return _run_ingest(load(spark, tables, "login_feed"), LOGIN_LINE_FORMAT)


def ingest_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the order feed into a typed table."""
    return _run_ingest(load(spark, tables, "order_feed"), ORDER_LINE_FORMAT)


def land_behavior_topic(
    spark: SparkSession, tables: str, batches: int = 1
) -> DataFrame:
    """Ingest the behavior topic into a typed table, deduplicating redelivered messages."""
    topic = ReplaySource.of(load(spark, tables, "behavior_topic"), "received_at")
    return (
        replay(ingest.land_topic_job, topic, batches=batches)
        .table("events")
        .drop("event_date")
    )


def console_output_job(spark: SparkSession, tables: str) -> DataFrame:
    """Capture the console output of the five main streaming jobs in files and return every printed record."""

    def load_line_source(table: str) -> ReplaySource:
        return ReplaySource.of_lines(load(spark, tables, table), _RAW_TABLES[table][1])

    # Each leaderboard has its own trailing newline, so it is followed by a blank line.
    jobs = {
        "hot_items_job": (hot_items_job, load_line_source("behavior_topic"), "\n\n"),
        "top_urls_job": (top_traffic_job, load_line_source("access_log_files"), "\n\n"),
        "login_fail_bursts_job": (
            burst_warnings_job,
            ReplaySource.of(load(spark, tables, "login_events")),
            "\n",
        ),
        "login_fail_pairs_job": (
            pair_warnings_job,
            load_line_source("login_feed"),
            "\n",
        ),
        "order_timeout_job": (order_timeout_job, load_line_source("order_feed"), "\n"),
    }
    windows_by_job = {"hot_items_job": LAST_HOUR, "top_urls_job": LAST_MINUTE}
    job_outputs = []
    for name, (job_fn, source, separator) in jobs.items():
        console_dir = str(
            SharedPath(spark, new_scratch_path(spark, "console")).make_folder()
        )
        replay(job_fn, source, windows=windows_by_job.get(name), echo_to=console_dir)
        records = spark.read.text(
            console_dir, lineSep=separator, recursiveFileLookup=True
        )
        job_outputs.append(
            records.select(lit(name).alias("job"), col("value").alias("printed"))
        )
    return reduce(DataFrame.union, job_outputs)


def rejected_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return the malformed lines from all raw inputs with their rejection reasons."""
    inputs = {
        name: (
            load(spark, tables, name).selectExpr(f"{position_col} AS line_ref", "line"),
            line_format,
        )
        for name, (position_col, line_format) in _RAW_TABLES.items()
    }
    return ingest.collect_rejects(inputs, new_scratch_path(spark, "rejects"))


def strict_log_load(spark: SparkSession, tables: str) -> DataFrame:
    """Report which log files an all-or-nothing load accepts and which it rejects."""
    return ingest.load_whole_files(
        load(spark, tables, "access_log_files"), new_scratch_path(spark, "logs")
    )


def publish_behavior_files(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the uploaded behavior files to a Parquet directory and read the messages back."""
    topic = ParquetFolder(new_scratch_path(spark, "topic"))
    publish.publish_files(
        spark, _as_text_files(load(spark, tables, "behavior_files")), topic
    )
    return topic.read(spark)


def replay_behaviors(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the archived behavior events to a text directory and read the lines back."""
    topic = TextFolder(new_scratch_path(spark, "topic"))
    publish.publish_archive(
        load(spark, tables, "behaviors"), topic, new_scratch_path(spark, "publish")
    )
    return topic.read(spark).select("line")


def merge_behavior_files(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert late-arriving files into the behavior archive and return the merged result."""
    behaviors = load(spark, tables, "behaviors")
    lines = load(spark, tables, "behavior_files")
    return merge.merge_late_files(
        behaviors, lines, new_scratch_path(spark, "archive"), "late_files"
    )


def topic_offset_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report missing, redelivered and null messages for each partition of the behavior topic."""
    return audits.audit_partition_offsets(load(spark, tables, "behavior_topic"))


def archive_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows that the jobs would skip, ignore or double-count, per archive and day."""
    return audits.audit_archive_quality(
        {name: load_validated_table(spark, tables, name) for name in audits.ARCHIVES}
    )


def disorder_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows in each archive that a streaming job would drop as late at various watermark delays."""
    return audits.count_late_arrivals(
        {name: load(spark, tables, name) for name in audits.ARCHIVES}
    )
