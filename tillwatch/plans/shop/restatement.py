"""Restatement of published hot-item rankings for late-arriving files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, lit

from tillwatch.functions.time import DAY, in_periods, period_number
from tillwatch.operators.skew import skew_aware_join
from tillwatch.operators.windows import Sliding
from tillwatch.plans.shop.behavior import IS_VIEW
from tillwatch.plans.shop.rankings import LAST_HOUR, TOP_N
from tillwatch.sources.lines import BEHAVIOR_LINE_FORMAT
from tillwatch.sources.scratch import materialize, materialize_with_metrics
from tillwatch.sources.sinks import with_event_date
from tillwatch.sources.upsert import UpsertTable

_COUNTS_SCHEMA = (
    "pane timestamp, item_id bigint, cnt bigint, file_name string, event_date date"
)
_RANKINGS_SCHEMA = (
    "window_end timestamp, rank_no bigint, item_id bigint, cnt bigint, event_date date"
)
_VIEW_KEY = ["user_id", "item_id", "ts"]
_RANKING_KEY = ["window_end", "rank_no"]


class RankingStore:
    """Manages the ``output/counts`` and ``output/rankings`` tables, both partitioned by date.

    Views are counted per pane and item, separately for the archive and for each late file. A file's counts
    are upserted over its previous counts, so reprocessing it is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        windows: Sliding = LAST_HOUR,
        n: int = TOP_N,
    ) -> None:
        self._windows, self._n = windows, n
        self._counts = UpsertTable(
            spark, f"{output}/counts", _COUNTS_SCHEMA, "event_date"
        )
        self._rankings = UpsertTable(
            spark, f"{output}/rankings", _RANKINGS_SCHEMA, "event_date"
        )

    def create(self, behaviors: DataFrame) -> None:
        """Create the counts and rankings tables from the archive. Rerunning is a no-op."""
        pane_counts = self._windows.pane_counts(behaviors.where(IS_VIEW), ["item_id"])
        self._counts.create(
            with_event_date(
                pane_counts.withColumn("file_name", lit(None).cast("string")), "pane"
            )
        )
        self._rankings.create(self._rank(self._counts.read()))

    def rankings(self) -> DataFrame:
        """Return the current rankings."""
        return self._rankings.read().drop("event_date")

    def restate(self, behaviors: DataFrame, lines: DataFrame) -> DataFrame:
        """Add the views in ``lines`` that are missing from the ``behaviors`` archive and return the changed ranks.

        Only the windows containing those views are recomputed.
        """
        late_counts = materialize(self._late_counts(behaviors, lines))
        self._counts.replace_rows(late_counts, ["pane", "item_id", "file_name"])

        affected_windows = materialize(
            late_counts.select(
                explode(self._windows.ends("pane")).alias("window_end")
            ).distinct()
        )
        required_panes = affected_windows.select(
            explode(self._windows.panes("window_end")).alias("pane")
        ).distinct()
        stored_counts = self._counts.read_partitions_of(
            with_event_date(required_panes, "pane")
        )
        counts = skew_aware_join(
            stored_counts, required_panes, ["pane"], "left_semi", spread_by="item_id"
        )
        new_ranks = self._rank(counts).join(affected_windows, "window_end", "left_semi")
        published = self._rankings.read_partitions_of(
            with_event_date(affected_windows, "window_end")
        )
        old_ranks = published.selectExpr(
            *_RANKING_KEY, "item_id AS old_item_id", "cnt AS old_cnt"
        )
        changes = materialize(
            new_ranks.join(old_ranks, _RANKING_KEY, "left").where(
                "NOT (item_id <=> old_item_id AND cnt <=> old_cnt)"
            )
        )
        self._rankings.replace_rows(changes.select(*new_ranks.columns), _RANKING_KEY)
        return changes.selectExpr(
            *_RANKING_KEY,
            "old_item_id",
            "old_cnt",
            "item_id AS new_item_id",
            "cnt AS new_cnt",
        )

    def _late_counts(self, behaviors: DataFrame, lines: DataFrame) -> DataFrame:
        uploaded_views = (
            BEHAVIOR_LINE_FORMAT.events(lines)
            .where(IS_VIEW)
            .groupBy(*_VIEW_KEY, "file_name")
            .count()
        )
        # Filter on distinct dates, since one bad timestamp could widen a date range to the whole archive.
        uploaded_views, metrics = materialize_with_metrics(
            uploaded_views, dates=collect_set(period_number("ts", DAY))
        )
        archived_views = (
            behaviors.where(IS_VIEW)
            .where(in_periods("ts", metrics["dates"], DAY))
            .select(*_VIEW_KEY)
            .distinct()
        )
        panes = uploaded_views.join(archived_views, _VIEW_KEY, "left_anti").groupBy(
            self._windows.pane(), "item_id", "file_name"
        )
        return with_event_date(panes.agg(F.sum("count").alias("cnt")), "pane")

    def _rank(self, counts: DataFrame) -> DataFrame:
        ranking = self._windows.top(
            counts.withColumnRenamed("pane", "ts"), "item_id", self._n, weight="cnt"
        )
        return with_event_date(ranking, "window_end")


def restate_rankings(behaviors: DataFrame, lines: DataFrame, output: str) -> DataFrame:
    """Restate the rankings at ``output`` with late behavior lines; the first run creates them from the archive."""
    store = RankingStore(behaviors.sparkSession, output)
    store.create(behaviors)
    return store.restate(behaviors, lines)
