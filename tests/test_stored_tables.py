"""Jobs that write tables must be idempotent, including when rerun after a failure.

The malformed lines in these tests are synthetic.
"""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import at, to_epoch_seconds, create_dataframe, collect_sorted_rows
from tillwatch.plans.intake.ingest import (
    collect_rejects,
    ingest_lines,
    load_whole_files,
)
from tillwatch.plans.intake.merge import BehaviorArchive, merge_late_files
from tillwatch.plans.intake.publish import publish_archive
from tillwatch.plans.orders.deadlines import write_order_statuses
from tillwatch.plans.shop.rankings import backfill, rank_items
from tillwatch.plans.shop.restatement import RankingStore, restate_rankings
from tillwatch.sources import scratch, upsert
from tillwatch.sources.endpoints import TextFolder
from tillwatch.sources.lines import (
    ACCESS_LOG_LINE_FORMAT,
    BEHAVIOR_LINE_FORMAT,
    ORDER_LINE_FORMAT,
)
from tillwatch.sources.summaries import SummaryTable
from tillwatch.sources.tables import (
    SchemaMismatchError,
    load_validated_table,
    get_table_path,
)

NEXT_WEEK = 7 * 86_400


def files(folder: Path) -> set[Path]:
    paths = set(folder.rglob("*.parquet"))
    assert paths
    return paths


@pytest.fixture
def behaviors(spark):
    rows = [
        (1, 1, 10, 1, "pv", at(0)),
        (2, 1, 10, None, "pv", at(0)),
        (3, 2, 20, 2, "pv", at(NEXT_WEEK)),
    ]
    return create_dataframe(spark, rows, "behaviors")


@pytest.fixture
def late_files(spark):
    lines = [
        f"1,10,5,pv,{to_epoch_seconds(0)}",
        *[f"3,30,3,pv,{to_epoch_seconds(1800)}"] * 3,
        "cut,off",
    ]
    return create_dataframe(
        spark,
        [(seq, "late.csv", line) for seq, line in enumerate(lines)],
        "behavior_files",
    )


def test_rerunning_a_load_overwrites_only_that_load(spark, tmp_path):
    for load_id, order_id in (("monday", 1), ("late/extra", 2), ("monday", 1)):
        lines = create_dataframe(
            spark,
            [(1, f"{order_id},pay,{to_epoch_seconds(0)}"), (2, f"junk {order_id}")],
            "order_feed",
        )
        events = ingest_lines(lines, ORDER_LINE_FORMAT, str(tmp_path), load_id)
    assert collect_sorted_rows(events, "order_id") == [(1,), (2,)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "kind=quarantine")), "line"
    ) == [("junk 1",), ("junk 2",)]
    assert files(tmp_path / "kind=events" / "event_date=2024-01-01") == files(
        tmp_path / "kind=events"
    )


def test_ingest_scans_input_once_and_writes_one_file_per_small_partition(
    spark, tmp_path
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    line_expr = (
        f"if(id % 10 = 0, 'junk', concat(id, ',pay,{to_epoch_seconds(0)}')) AS line"
    )
    lines = spark.range(100, numPartitions=4).selectExpr("id AS seq", line_expr)
    assert (
        ingest_lines(
            lines.mapInArrow(count_rows, lines.schema),
            ORDER_LINE_FORMAT,
            str(tmp_path),
            "monday",
        ).count()
        == 90
    )
    assert rows_read.value == 100
    assert len(files(tmp_path / "kind=events")) == 1


def test_strict_ingest_writes_nothing_on_malformed_line(spark, tmp_path):
    lines = create_dataframe(
        spark, [(1, f"1,pay,{to_epoch_seconds(0)}"), (2, "junk")], "order_feed"
    )
    with pytest.raises(PySparkException, match="Malformed line"):
        ingest_lines(lines, ORDER_LINE_FORMAT, str(tmp_path), "monday", strict=True)
    assert not list(tmp_path.glob("kind=*"))


def test_collect_rejects_is_idempotent(spark, tmp_path):
    inputs = {
        "orders": (
            create_dataframe(spark, [(4, "")], "line_ref bigint, line string"),
            ORDER_LINE_FORMAT,
        )
    }
    collect_rejects(inputs, str(tmp_path))
    assert collect_sorted_rows(collect_rejects(inputs, str(tmp_path))) == [
        ("orders", 4, "blank", "")
    ]


def test_rejected_file_loads_after_fix_without_duplicates(spark, tmp_path):
    valid_line = "192.0.2.1 - - 01/01/2024:00:00:03 +0000 GET /"

    def load(last_line: str) -> list[tuple]:
        lines = [
            (1, "a.log", valid_line),
            (2, "b.log", valid_line),
            (3, "b.log", last_line),
        ]
        return collect_sorted_rows(
            load_whole_files(
                create_dataframe(spark, lines, "access_log_files"), str(tmp_path)
            )
        )

    assert load("# reopened") == [
        ("a.log", 1, 0, None, True, 1),
        ("b.log", 2, 1, 3, False, 0),
    ]
    assert (
        load(valid_line)
        == load(valid_line)
        == [("a.log", 1, 0, None, True, 1), ("b.log", 2, 0, None, True, 2)]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "events")), "seq") == [
        (1,),
        (2,),
        (3,),
    ]


def test_publish_round_trips_behaviors_and_quarantines_unencodable_rows(
    spark, tmp_path
):
    behavior_types = ["pv", "", "a b", "\xa0", "a,b", " pv", "pv ", "p\tv", None]
    rows = [
        (seq, -1, 2, 3, behavior, at(1.9))
        for seq, behavior in enumerate(behavior_types)
    ] + [(9, 1, 2, 3, "pv", at(-(10**9)))]
    topic = TextFolder(str(tmp_path / "topic"))
    publish_archive(create_dataframe(spark, rows, "behaviors"), topic, str(tmp_path))
    parsed = BEHAVIOR_LINE_FORMAT.events(topic.read(spark), strict=True)
    assert collect_sorted_rows(parsed, *BEHAVIOR_LINE_FORMAT.columns) == [
        (-1, 2, 3, behavior, 1) for behavior in sorted(behavior_types[:4])
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "unencodable")), "seq"
    ) == [(seq,) for seq in range(4, 10)]


def test_backfill_overwrites_only_affected_date_partitions(behaviors, tmp_path):
    backfill(behaviors, str(tmp_path))
    assert set(
        collect_sorted_rows(
            backfill(behaviors.where("seq = 1"), str(tmp_path)), "item_id", "cnt"
        )
    ) == {(10, 1), (20, 1)}


def test_rewriting_order_statuses_overwrites_paid_and_timeout_outputs(spark, tmp_path):
    events = create_dataframe(
        spark, [(1, 1, "create", at(0)), (2, 1, "pay", at(5))], "order_events"
    )
    assert collect_sorted_rows(
        write_order_statuses(events.where("seq = 1"), str(tmp_path)), "status"
    ) == [("timeout",)]
    assert collect_sorted_rows(
        write_order_statuses(events, str(tmp_path)), "status"
    ) == [("paid",)]


def test_merge_is_idempotent_and_preserves_other_partitions(
    spark, behaviors, late_files, tmp_path
):
    BehaviorArchive(spark, str(tmp_path)).create(behaviors)
    original_files = files(tmp_path / "events" / "event_date=2024-01-08")
    expected = [(10, 5, "updated"), (20, 2, "kept"), (30, 3, "inserted")]
    for _ in range(2):
        merged = merge_late_files(behaviors, late_files, str(tmp_path), "late")
        assert (
            collect_sorted_rows(merged, "item_id", "category_id", "outcome") == expected
        )
    assert files(tmp_path / "events" / "event_date=2024-01-08") == original_files


def test_restatement_matches_full_recompute_and_is_idempotent(
    spark, behaviors, late_files, tmp_path
):
    store = RankingStore(spark, str(tmp_path))
    store.create(behaviors)
    original_files = files(tmp_path / "rankings" / "event_date=2024-01-08")
    assert collect_sorted_rows(store.restate(behaviors, late_files))[:2] == [
        (2100, 1, 10, 2, 30, 3),
        (2100, 2, None, None, 10, 2),
    ]
    assert (
        collect_sorted_rows(restate_rankings(behaviors, late_files, str(tmp_path)))
        == []
    )
    all_behaviors = behaviors.union(
        create_dataframe(spark, [(9, 3, 30, 3, "pv", at(1800))] * 3, "behaviors")
    )
    assert collect_sorted_rows(store.rankings()) == collect_sorted_rows(
        rank_items(all_behaviors)
    )
    assert files(tmp_path / "rankings" / "event_date=2024-01-08") == original_files


@pytest.mark.parametrize("written_before_failure", ["false", "part = 0", "true"])
def test_interrupted_upsert_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, written_before_failure
):
    schema = "part int, amount bigint"
    table = upsert.UpsertTable(spark, str(tmp_path / "totals"), schema, "part")
    table.create(create_dataframe(spark, [(0, 10), (1, 20), (2, 30)], schema))
    changes = create_dataframe(spark, [(0, 1), (1, 2)], schema)
    original_write = upsert.write_partitions

    def sum_amounts(existing, updates):
        return (
            existing.unionByName(updates)
            .groupBy("part")
            .agg(F.sum("amount").alias("amount"))
        )

    def write_then_fail(df, *args):
        original_write(df.where(written_before_failure), *args)
        raise OSError("storage is away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(upsert, "write_partitions", write_then_fail)
        table.upsert(changes, sum_amounts, change_id=7)
    table.upsert(changes, sum_amounts, change_id=7)
    assert collect_sorted_rows(table.read()) == [(0, 11), (1, 22), (2, 30)]


def test_load_validated_table_rejects_schema_mismatch(spark, tmp_path):
    create_dataframe(spark, [], "seq int, line string").write.parquet(
        get_table_path(str(tmp_path), "login_feed")
    )
    with pytest.raises(SchemaMismatchError, match="seq:bigint"):
        load_validated_table(spark, str(tmp_path), "login_feed")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [path] = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    base_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
    assert base_dir.removeprefix("file:") in path


def test_backfilling_the_middle_of_three_days_is_idempotent(spark, tmp_path):
    rows = [(seq, 1, seq % 4, 1, "pv", at(1000 * seq)) for seq in range(259)]
    views = create_dataframe(spark, rows, "behaviors")
    output = str(tmp_path)
    period = {"start": at(86_400), "end": at(172_800)}
    original_rows = collect_sorted_rows(backfill(views, output))
    assert collect_sorted_rows(backfill(views, output, **period)) == original_rows
    assert (
        collect_sorted_rows(
            backfill(views.where(col("ts").between(*period.values())), output)
        )
        == original_rows
    )
    assert collect_sorted_rows(backfill(views.limit(0), output, **period)) == [
        row for row in original_rows if row[0] // 86_400 != 1
    ]


def test_reload_removes_stale_rows_from_other_dates_and_quarantine(spark, tmp_path):
    line = "192.0.2.1 - - 01/01/2024:00:00:03 +0000 GET /"
    for second_line, time_zone in (("cut off", "UTC"), (line, "Asia/Shanghai")):
        lines = create_dataframe(spark, [(1, line), (2, second_line)], "login_feed")
        events = ingest_lines(
            lines,
            replace(ACCESS_LOG_LINE_FORMAT, time_zone=time_zone),
            str(tmp_path),
            "a/b 100%",
        )
    assert collect_sorted_rows(events, "seq", "ts") == [
        (1, 3 - 8 * 3600),
        (2, 3 - 8 * 3600),
    ]
    assert spark.read.parquet(str(tmp_path / "kind=quarantine")).count() == 0


def test_files_with_same_basename_are_both_loaded(spark, tmp_path):
    for server in "ab":
        (tmp_path / server).mkdir()
        (tmp_path / server / "access.log").write_text(
            f"192.0.2.1 - - 01/01/2024:00:00:03 +0000 GET /{server}\n"
        )
        load_whole_files(
            TextFolder(str(tmp_path / server)).read(spark), str(tmp_path / "output")
        )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "output/events")), "url"
    ) == [("/a",), ("/b",)]


def test_summary_table_applies_each_batch_once_and_preserves_initial_files(
    spark, tmp_path
):
    initial_df = create_dataframe(
        spark, [(0, 100), (9, 900)], "key bigint, amount bigint"
    )
    table = SummaryTable(
        spark,
        str(tmp_path),
        initial_df.schema,
        lambda df: df.groupBy("key").agg(F.sum("amount").alias("amount")),
    )
    table.create(initial_df)
    original_files = files(tmp_path / "start")
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table.add(
            create_dataframe(spark, [(batch_id % 2, 1)], "key bigint, amount bigint"),
            batch_id,
        )
        assert (
            sum(amount for _, amount in collect_sorted_rows(table.read()))
            == 1001 + batch_id
        )
    assert collect_sorted_rows(table.read()) == [(0, 103), (1, 2), (9, 900)]
    assert files(tmp_path / "start") == original_files
