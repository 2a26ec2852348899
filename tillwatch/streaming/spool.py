"""Assign sequence numbers to streaming sources that lack them, such as plain text files or a socket."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.operators.timeline import Timeline
from tillwatch.sources.files import SharedPath
from tillwatch.sources.sinks import write_partitions

_SEQ_NUMBERS_PER_BATCH = 1 << 36


def spool(
    lines_df: DataFrame, folder: SharedPath
) -> tuple[DataStreamWriter, DataFrame]:
    """Return a writer that stages ``lines_df`` in ``folder`` with a ``seq`` column, and a stream that reads it back.

    Lines are numbered by batch, then by file name, then by position in the file. Staging them keeps
    sequence numbers stable across restarts and lets multiple queries share one connection.
    """
    order_cols = (
        ["file_name", "position"] if "file_name" in lines_df.columns else ["position"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Skip replayed batches: rewriting one would create new files, which readers would ingest as new lines.
        if (folder / f"batch_id={batch_id}").exists():
            return
        indexed_df = batch_df.withColumn("position", monotonically_increasing_id())
        sequenced_df = (
            Timeline.of(indexed_df, [], order_cols)
            .numbered("seq")
            .rows.selectExpr(
                f"{batch_id * _SEQ_NUMBERS_PER_BATCH}L + seq AS seq",
                *lines_df.columns,
                f"{batch_id} AS batch_id",
            )
        )
        write_partitions(sequenced_df, str(folder), "batch_id")

    reader = lines_df.sparkSession.readStream.schema(
        f"seq bigint, {lines_df.schema.toDDL()}"
    )
    return lines_df.writeStream.foreachBatch(write_batch), reader.parquet(
        str(folder.make_folder()), recursiveFileLookup=True
    )
