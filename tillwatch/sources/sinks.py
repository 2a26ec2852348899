"""Idempotent writes to Parquet result tables."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.functions.time import utc_date
from tillwatch.sources.files import SharedPath


def with_event_date(rows: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``event_date``, the UTC date by which tables are partitioned."""
    return rows.withColumn("event_date", utc_date(ts))


def cluster_for_write(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance ``rows`` by ``columns`` to avoid small files while splitting large partitions across tasks."""
    return rows.hint("rebalance", *columns)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer recognize it as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a result table, returning an empty DataFrame if it does not exist yet."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not SharedPath(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def overwrite_table(rows: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Overwrite the entire table with ``rows`` and return the table."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_columns).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def create_table_if_not_exists(
    rows: DataFrame, path: str, *partition_columns: str
) -> DataFrame:
    """Write a table unless an earlier run left a completion marker, and return the table."""
    marker = SharedPath(rows.sparkSession, path) / "_created"
    if not marker.exists():
        if partition_columns:
            write_partitions(
                cluster_for_write(rows, *partition_columns), path, *partition_columns
            )
        else:
            overwrite_table(rows, path)
        marker.write_once("")
    return read_table(rows.sparkSession, path, rows.schema)


def write_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Replace only the partitions present in ``rows`` using dynamic partition overwrite."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(path)


def overwrite_partitions(rows: DataFrame, path: str, *columns: str) -> DataFrame:
    """Overwrite the partitions present in ``rows`` and return the full table."""
    write_partitions(rows, path, *columns)
    return read_table(rows.sparkSession, path, rows.schema)


def overwrite_where(
    rows: DataFrame, path: str, predicate: Column, *columns: str
) -> None:
    """Overwrite the partitions present in ``rows`` and truncate any others that match ``predicate``."""
    spark, old_files = rows.sparkSession, []
    if SharedPath(spark, path).exists():
        existing_df = spark.read.schema(rows.schema).parquet(path).where(predicate)
        old_files = (
            existing_df.groupBy(*columns).agg(F.min("_metadata.file_path")).collect()
        )
    write_partitions(rows, path, *columns)
    for file in (unquote(row[-1]) for row in old_files):
        if SharedPath(spark, file).exists():
            overwrite_table(
                create_empty_df(spark, rows.drop(*columns).schema),
                file.rpartition("/")[0],
            )
