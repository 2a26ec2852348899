"""The shop's input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "behaviors": "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts timestamp",
    "web_requests": "seq bigint, ip string, user_id string, ts timestamp, http_method string, url string",
    "login_events": "seq bigint, user_id bigint, ip string, event_type string, ts timestamp",
    "order_events": "seq bigint, order_id bigint, event_type string, ts timestamp",
    "behavior_topic": "msg_offset bigint, topic_partition int, received_at timestamp, line string",
    "behavior_files": "seq bigint, file_name string, line string",
    "access_log_files": "seq bigint, file_name string, line string",
    "login_feed": "seq bigint, line string",
    "order_feed": "seq bigint, line string",
    "ip_reviews": "review_id bigint, ip string, reviewed_at timestamp, malicious boolean",
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
    ),
}


class SchemaMismatchError(ValueError):
    """Raised when a table's schema differs from its declared schema."""


def get_table_path(folder: str, table_name: str) -> str:
    """Return the path of the table's Parquet file or folder."""
    return f"{folder.rstrip('/')}/{table_name}.parquet"


def load(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(folder, table_name)
    )


def load_validated_table(
    spark: SparkSession, folder: str, table_name: str
) -> DataFrame:
    """Read an input table and validate its stored column names and types against the declared schema."""
    df = spark.read.parquet(get_table_path(folder, table_name))
    expected = {
        field.simpleString() for field in StructType.fromDDL(SCHEMAS[table_name])
    }
    actual = {field.simpleString() for field in df.schema}
    if expected != actual:
        raise SchemaMismatchError(
            f"Table {table_name} lacks {sorted(expected - actual)} and has undeclared {sorted(actual - expected)}"
        )
    return df
