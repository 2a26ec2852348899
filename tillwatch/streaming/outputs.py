"""Output stages shared by streaming jobs: rankings and keyed summaries."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillwatch.functions.time import shift_timestamp
from tillwatch.operators.ranking import LeaderboardTemplate, rank_counts
from tillwatch.operators.windows import Sliding
from tillwatch.sources.summaries import SummaryTable
from tillwatch.streaming.job import Job, Output, Transform


def publish_rankings(
    job: Job,
    events: DataFrame,
    key: str,
    windows: Sliding,
    n: int,
    template: LeaderboardTemplate,
    time_offset: timedelta = timedelta(0),
) -> Job:
    """Start ``job``, writing each closed window's top ``n`` keys to ``rankings`` and ``leaderboards``.

    The state holds one count per window and key, so a late event still counts in its open windows.
    All counts for a window are emitted in the same batch and ranked as a static DataFrame, so no task
    ever holds a whole window. ``time_offset`` is how far the timestamps in ``events`` were shifted forward.

    A backfill need not close windows individually, so it shuffles and stores one row per key and strip of windows.
    """
    is_backfill = job.is_backfill()
    count_expr = count("*").alias("cnt")

    def rank_batch(batch_df: DataFrame) -> DataFrame:
        counts_df = (
            windows.counts_from_strips(batch_df, [key]) if is_backfill else batch_df
        )
        return rank_counts(
            counts_df.withColumn(
                "window_end", shift_timestamp("window_end", -time_offset)
            ),
            key,
            n,
        )

    return job.append(
        (
            windows.strip_counts(events, [key])
            if is_backfill
            else windows.aggregate(events, [key], count_expr)
        ),
        Output("rankings", is_printed=False),
        Output(
            "leaderboards",
            lambda ranking_df: template.render(ranking_df, key),
            text="report",
        ),
        prepare=rank_batch,
    )


def maintain_summaries(
    job: Job,
    name: str,
    updates: DataFrame,
    aggregate: Transform,
    initial_df: DataFrame | None = None,
) -> Job:
    """Start ``job``, maintaining a running summary of ``updates`` per key in table ``name``.

    ``aggregate`` reduces rows to one per key with the same columns, so it can also merge summaries.
    ``initial_df`` seeds the table on the first run.
    """
    table = SummaryTable(
        job.spark, str(job.output / name), aggregate(updates).schema, aggregate
    )
    job.declare_view(name, table.read)
    if initial_df is not None:
        table.create(initial_df)
    return job.each_batch(updates, table.add)
