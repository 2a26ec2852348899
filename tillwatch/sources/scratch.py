"""Intermediate tables, stored in the cluster's checkpoint folder to survive executor loss."""

import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillwatch.session import is_local
from tillwatch.sources.files import SharedPath

_application_folders: dict[tuple[str, str], str] = {}


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to ``hadoop.tmp.dir`` on the default file system."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    fallback = SharedPath(
        spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
    ).uri
    if fallback.startswith("file:") and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return fallback


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir`` whose content lasts as long as the application."""
    checkpoint_folder = _get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_folder)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = str(
            SharedPath(spark, checkpoint_folder).make_temporary_folder("tillwatch")
        )
    return f"{_application_folders[cache_key]}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    This truncates the lineage and gives the planner the actual data size, whereas a checkpoint would
    only propagate an estimate.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute aggregate ``metrics`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    )
    return materialized_df, observation.get
