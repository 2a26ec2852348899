"""Compute top-N rankings per group and render them as text."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    desc,
    row_number,
    sort_array,
    struct,
)

from tillwatch.functions.text import fill_template
from tillwatch.functions.time import format_utc_timestamp


def top_n(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_no``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows per group.
    """
    if n < 1:
        raise ValueError(f"A ranking needs at least one place, not {n}")
    ranked = df.withColumn(
        "rank_no", row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    other_cols = [name for name in df.columns if name not in (*group_cols, "rank_no")]
    return ranked.where(f"rank_no <= {n}").select(
        *group_cols, col("rank_no").cast("bigint"), *other_cols
    )


def rank_counts(
    counts: DataFrame, key: str, n: int, group_cols: Sequence[str] = ("window_end",)
) -> DataFrame:
    """Return the ``n`` keys with the highest ``cnt`` in each group, breaking ties by ascending key."""
    return top_n(counts, group_cols, [desc("cnt"), key], n)


@dataclass(frozen=True)
class LeaderboardTemplate:
    """Text template for a window's ranking.

    ``header`` and ``footer`` may use ``{window_end}``; ``entry`` may use ``{rank}``, ``{key}`` and
    ``{count}``. Each must include its own newlines.
    """

    header: str
    entry: str
    footer: str

    def render(self, ranking: DataFrame, key: str) -> DataFrame:
        """Render ``ranking`` as one ``report`` per ``window_end``."""
        entry = fill_template(self.entry, rank="rank_no", key=key, count="cnt").alias(
            "text"
        )
        entries = sort_array(collect_list(struct("rank_no", entry))).alias("entries")
        window_end_text = format_utc_timestamp("window_end")
        report = concat(
            fill_template(self.header, window_end=window_end_text),
            array_join("entries.text", ""),
            fill_template(self.footer, window_end=window_end_text),
        )
        return (
            ranking.groupBy("window_end")
            .agg(entries)
            .select("window_end", report.alias("report"))
        )
