"""Upsert late-arriving files into a deduplicated behavior table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, max_by, when

from tillwatch.sources.lines import BEHAVIOR_LINE_FORMAT
from tillwatch.sources.sinks import with_event_date, write_partitions
from tillwatch.sources.upsert import UpsertTable

_EVENT_KEY = ["user_id", "item_id", "behavior", "ts"]
_SCHEMA = "user_id bigint, item_id bigint, behavior string, ts timestamp, category_id int, outcome string, event_date date"


class BehaviorArchive:
    """Table ``output/events``, by event date. An event is a distinct user, item, behavior and time.

    ``outcome`` says what merges have done to a row: ``inserted`` it, ``updated`` its category, or
    ``kept`` it as it was archived.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._output = output
        self._table = UpsertTable(spark, f"{output}/events", _SCHEMA, "event_date")

    def create(self, behaviors: DataFrame) -> None:
        """Initialize the table from deduplicated archive rows. A rerun is a no-op."""
        self._table.create(
            _deduplicate_events(behaviors).withColumn("outcome", lit("kept"))
        )

    def merge(self, lines: DataFrame, load: str) -> None:
        """Upsert ``lines``, inserting new events and updating the categories of existing ones. Idempotent.

        Only the affected date partitions are rewritten. Malformed lines go to ``output/quarantine`` under ``load``.
        """
        rejects = BEHAVIOR_LINE_FORMAT.rejects(lines).withColumn("load", lit(load))
        write_partitions(rejects, f"{self._output}/quarantine", "load")
        self._table.upsert(
            _deduplicate_events(BEHAVIOR_LINE_FORMAT.events(lines)), _upsert_categories
        )

    def events(self) -> DataFrame:
        """Return the stored events."""
        return self._table.read().drop("event_date")


def merge_late_files(
    behaviors: DataFrame, lines: DataFrame, output: str, load: str
) -> DataFrame:
    """Merge late behavior lines into the table at ``output``, creating it from the archive on the first run."""
    archive = BehaviorArchive(behaviors.sparkSession, output)
    archive.create(behaviors)
    archive.merge(lines, load)
    return archive.events()


def _deduplicate_events(behaviors: DataFrame) -> DataFrame:
    grouped = behaviors.dropna(subset=_EVENT_KEY).groupBy(*_EVENT_KEY)
    return with_event_date(
        grouped.agg(max_by("category_id", "seq").alias("category_id"))
    )


def _upsert_categories(stored: DataFrame, uploaded: DataFrame) -> DataFrame:
    joined = stored.join(
        uploaded.withColumnRenamed("category_id", "uploaded"),
        [*_EVENT_KEY, "event_date"],
        "full",
    )
    outcome = (
        when(isnull("outcome"), "inserted")
        .when(
            expr("uploaded IS NOT NULL AND uploaded IS DISTINCT FROM category_id"),
            "updated",
        )
        .otherwise(col("outcome"))
    )
    return joined.withColumns(
        {"outcome": outcome, "category_id": coalesce("uploaded", "category_id")}
    ).drop("uploaded")
