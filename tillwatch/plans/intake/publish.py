"""Publish files and archived events to the behavior topic. Each task publishes its own partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, unix_seconds

from tillwatch.sources.endpoints import Endpoint
from tillwatch.sources.lines import is_plausible_time
from tillwatch.sources.sinks import overwrite_table

# Matches text that would not round-trip through a comma-separated, trimmed field.
_UNSAFE_TEXT = r"[,\x00-\x1f]|\A | \z"


def publish_files(spark: SparkSession, source: Endpoint, destination: Endpoint) -> None:
    """Publish each line of ``source`` unchanged as an unkeyed message, leaving validation to consumers."""
    destination.publish(source.read(spark))


def publish_archive(behaviors: DataFrame, destination: Endpoint, output: str) -> None:
    """Publish archived behavior events as CSV lines so that the streaming jobs can replay them.

    Rows that cannot be serialized at second precision are quarantined in ``output/unencodable``.
    """
    fields = ["user_id", "item_id", "category_id", "behavior", unix_seconds("ts")]
    is_encodable = (
        expr("user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL")
        & expr(is_plausible_time("unix_seconds(ts)"))
        & ~col("behavior").rlike(_UNSAFE_TEXT)
    ).eqNullSafe(True)
    overwrite_table(behaviors.where(~is_encodable), f"{output}/unencodable")
    destination.publish(
        behaviors.where(is_encodable).select(concat_ws(",", *fields).alias("line"))
    )
