"""Deduplication of redelivered messages by topic partition and offset, independent of timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillwatch.sources.files import SharedPath
from tillwatch.sources.sinks import cluster_for_write, write_partitions

MESSAGE_ID_COLUMNS = ("topic_partition", "msg_offset")

_OFFSET_BLOCK_EXPR = "shiftright(msg_offset, 22) AS block"


def deduplicate_messages(
    batch: DataFrame, batch_id: int, ledger: SharedPath
) -> DataFrame:
    """Deduplicate messages within ``batch`` and against earlier batches, recording their IDs in ``ledger``.

    The ledger is partitioned by offset block. Each batch reads only its own blocks and offset ranges,
    so the cost does not grow with history. Replaying a batch returns the same rows.
    """
    message_ids = batch.selectExpr(*MESSAGE_ID_COLUMNS, _OFFSET_BLOCK_EXPR)
    offset_ranges = (
        message_ids.groupBy("topic_partition", "block")
        .agg(F.min("msg_offset"), F.max("msg_offset"))
        .collect()
    )
    deduplicated_df = batch.dropDuplicates(list(MESSAGE_ID_COLUMNS))
    block_paths = [
        ledger / f"block={block}" for block in {row.block for row in offset_ranges}
    ]
    existing_paths = [str(block) for block in block_paths if block.exists()]
    write_partitions(
        cluster_for_write(message_ids, "block").withColumn("batch_id", lit(batch_id)),
        str(ledger),
        "block",
        "batch_id",
    )
    if not existing_paths:
        return deduplicated_df
    offset_predicate = " OR ".join(
        f"(topic_partition = {partition} AND msg_offset BETWEEN {low} AND {high})"
        for partition, _, low, high in offset_ranges
    )
    reader = batch.sparkSession.read.schema(
        batch.select(*MESSAGE_ID_COLUMNS).schema
    ).option("basePath", str(ledger))
    seen_ids = (
        reader.parquet(*existing_paths)
        .where(f"batch_id < {batch_id}")
        .where(offset_predicate)
    )
    return deduplicated_df.join(seen_ids, list(MESSAGE_ID_COLUMNS), "left_anti")
