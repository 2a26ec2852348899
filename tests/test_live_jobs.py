"""Tests for streaming jobs: late data, restarts, failure recovery and end-of-input handling.

The malformed lines in these tests are synthetic.
"""

import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    at,
    to_epoch_seconds,
    create_dataframe,
    run_sql,
    to_pandas,
    collect_sorted_rows,
    write_tables,
)
from tillwatch.functions.time import HOUR, MINUTE, SECOND
from tillwatch.operators.windows import Sliding
from tillwatch.plans.intake.ingest import (
    consume_topic_job,
    ingest_job,
    ingest_lines,
    land_topic_job,
)
from tillwatch.plans.intake.queries import console_output_job
from tillwatch.plans.logins.live import risky_purchases_job
from tillwatch.plans.orders.live import order_timeout_job
from tillwatch.plans.shop.live import hot_items_job, provisional_hot_items_job
from tillwatch.plans.shop.queries import provisional_hot_items_stream
from tillwatch.plans.shop.sql import TOPIC_VIEWS
from tillwatch.plans.shop.visitors import visitors_today_job
from tillwatch.plans.traffic.queries import top_ips_job
from tillwatch.plans.traffic.rankings import top_traffic, top_traffic_job
from tillwatch.plans.traffic.visits import start_visits_job
from tillwatch.session import get_parallelism, temporary_settings
from tillwatch.sources.endpoints import DataFrameSource, ParquetFolder, TextFolder
from tillwatch.sources.lines import LOGIN_LINE_FORMAT
from tillwatch.sources.tables import SCHEMAS
from tillwatch.streaming import job as job_module
from tillwatch.streaming.job import STATE_DEFAULTS, Job, RunMode, RunConfig
from tillwatch.streaming.replay import ReplaySource, replay

CATCH_UP = RunConfig(RunMode.CATCH_UP)
FINISH = RunConfig(RunMode.FINISH)


class FileStreamHarness:
    """Manage a streaming job's input folder of text files and its output folder."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark = spark
        self.inbox = folder / "inbox"
        self.output = str(folder / "output")
        self.inbox.mkdir()
        self.source = TextFolder(str(self.inbox))

    def send(self, *lines: str) -> None:
        file_index = len(list(self.inbox.iterdir()))
        temp_file = self.inbox / ".draft"
        temp_file.write_text("".join(f"{line}\n" for line in lines))
        os.utime(
            temp_file, (to_epoch_seconds(file_index), to_epoch_seconds(file_index))
        )
        temp_file.rename(self.inbox / f"{file_index:03}.txt")

    def run(self, start, run: RunConfig = CATCH_UP, **settings) -> Job:
        return start(self.spark, self.source, self.output, run=run, **settings)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamHarness(spark, tmp_path)


def behavior(item_id: int, second: int, event_type: str = "pv", user: int = 1) -> str:
    return f"{user},{item_id},1,{event_type},{to_epoch_seconds(second)}"


def order(order_id: int, event_type: str, second: int) -> str:
    return f"{order_id},{event_type},{to_epoch_seconds(second)}"


def make_access_log_line(time_of_day: str, url: str = "/") -> str:
    return f"192.0.2.1 - - 01/01/2024:{time_of_day} +0000 GET {url}"


def count_state_rows(job: Job) -> int:
    return sum(
        operator.numRowsTotal
        for operator in job.queries["results"].lastProgress.stateOperators
    )


def count_state_updates(job: Job) -> int:
    batches = job.queries["results"].recentProgress
    return sum(
        operator.numRowsUpdated
        for batch in batches
        for operator in batch.stateOperators
    )


def test_any_event_type_advances_watermark_and_late_views_count_only_in_open_windows(
    feed,
):
    settings = {"window": 2 * MINUTE, "slide": MINUTE, "n": 1}
    feed.send(behavior(10, 5), "not a line", behavior(20, 60, "buy"))
    assert collect_sorted_rows(
        feed.run(hot_items_job, **settings).table("rankings")
    ) == [(60, 1, 10, 1)]

    feed.send(behavior(10, 30))
    job = feed.run(hot_items_job, FINISH, **settings)
    assert collect_sorted_rows(job.table("rankings")) == [
        (60, 1, 10, 1),
        (120, 1, 10, 2),
    ]
    assert (
        "时间： 2024-01-01 00:02:00.0\nNo1: 商品ID=10浏览量=2\n"
        in collect_sorted_rows(job.table("leaderboards"))[1][1]
    )
    assert collect_sorted_rows(job.table("quarantine"), "line", "reason") == [
        ("not a line", "too_few_fields")
    ]
    assert (job.late_rows(), count_state_rows(job)) == (1, 0)

    assert (
        len(
            collect_sorted_rows(
                feed.run(hot_items_job, FINISH, **settings).table("rankings")
            )
        )
        == 2
    )
    with pytest.raises(ValueError, match="has finished"):
        feed.run(hot_items_job, **settings)
    with pytest.raises(ValueError, match="cannot resume with slide=0:05:00"):
        feed.run(hot_items_job, FINISH)


def test_strict_mode_fails_on_malformed_line(feed):
    feed.send(behavior(10, 5), "1,2,3,buy,never", behavior(10, 9000))
    with pytest.raises(StreamingQueryException, match="Malformed line"):
        feed.run(hot_items_job, RunConfig(RunMode.FINISH, strict=True))
    assert not Path(feed.output, "rankings").exists()


def test_finish_mode_processes_all_files_from_rate_limited_source(feed):
    feed.send(make_access_log_line("08:00:03", "/a"))
    feed.send(
        make_access_log_line("08:00:04", "/a"), make_access_log_line("08:00:05", "/b")
    )
    feed.source = TextFolder(str(feed.inbox), options={"maxFilesPerTrigger": "1"})
    job = feed.run(
        top_traffic_job, FINISH, window=5 * SECOND, time_zone="Asia/Shanghai"
    )
    assert collect_sorted_rows(job.table("rankings")) == [
        (5, 1, "/a", 2),
        (10, 1, "/b", 1),
    ]
    assert job.late_rows() == 0


def test_running_order_job_emits_payments_immediately_and_times_out_unpaid_orders(feed):
    job = feed.run(order_timeout_job, RunConfig())

    def send_and_collect(*lines: str) -> list[list[tuple]]:
        feed.send(*lines)
        for query in job.queries.values():
            query.processAllAvailable()
        return [
            collect_sorted_rows(job.table(name), "order_id")
            for name in ("paid", "timed_out")
        ]

    try:
        same_second_events = (
            order(1, "create", 0),
            order(1, "pay", 0),
            order(2, "pay", 0),
            order(2, "create", 0),
        )
        assert send_and_collect(*same_second_events, order(3, "other", 1)) == [
            [(1,)],
            [],
        ]
        assert send_and_collect(order(4, "create", 0), order(3, "other", 601)) == [
            [(1,)],
            [(2,)],
        ]
    finally:
        job.stop()
    assert (job.late_rows(), count_state_rows(job)) == (1, 0)


def test_batch_retry_after_partial_write_is_idempotent(feed, monkeypatch):
    feed.send(order(1, "create", 0), order(2, "create", 0), order(3, "create", 500))
    feed.send(order(1, "pay", 0), order(9, "other", 700))
    original_write = job_module.write_partitions

    def fail_timed_out_write(df, path, *columns):
        if path.endswith("timed_out"):
            raise OSError("storage is away")
        original_write(df, path, *columns)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is away"
    ):
        patch.setattr(job_module, "write_partitions", fail_timed_out_write)
        feed.run(order_timeout_job)

    feed.send(order(3, "pay", 800))
    job = feed.run(order_timeout_job, FINISH)
    assert collect_sorted_rows(job.table("paid"), "order_id", "pay_ts") == [
        (1, 0),
        (3, 800),
    ]
    assert collect_sorted_rows(job.table("timed_out"), "order_id") == [(2,)]


def test_hot_key_is_spread_across_all_partitions_and_late_payments_are_dropped(feed):
    feed.send(*[order(0, "create", 0)] * 200, order(9, "other", 10))
    feed.run(order_timeout_job, heavy="order_id = 0")
    with temporary_settings(feed.spark, STATE_DEFAULTS):
        state_df = feed.spark.read.format("statestore").load(
            f"{feed.output}/state/checkpoints/results"
        )
        assert collect_sorted_rows(state_df, "partition_id") == [
            (partition,) for partition in range(get_parallelism(feed.spark))
        ]

    feed.send(
        order(0, "pay", 5),
        order(0, "pay", 20),
        order(0, "create", 20),
        order(0, "pay", 20),
    )
    feed.send(order(0, "create", 20))
    job = feed.run(order_timeout_job, FINISH, heavy="order_id = 0")
    assert collect_sorted_rows(job.table("paid"), "create_ts", "pay_ts") == [
        (0, 20)
    ] * 200 + [(20, 20)]
    assert collect_sorted_rows(job.table("timed_out"), "create_ts") == [(20,)]
    assert job.late_rows() > 0


def test_stream_without_metadata_columns_preserves_arrival_order(spark, feed):
    feed.source = DataFrameSource(feed.source.stream(spark).select("line"))
    feed.send(
        order(1, "create", 0),
        order(1, "pay", 0),
        order(2, "pay", 0),
        order(2, "create", 0),
    )
    assert collect_sorted_rows(
        feed.run(order_timeout_job, FINISH).table("paid"), "order_id"
    ) == [(1,)]


def test_late_and_redelivered_messages_are_ingested_exactly_once(spark, tmp_path):
    topic = ParquetFolder(str(tmp_path / "topic"), SCHEMAS["behavior_topic"])
    old, recent, same_payload = [
        (offset, 0, at(received), behavior(10, 0))
        for offset, received in enumerate((0, 9000, 9000))
    ]
    for messages in (
        [old, old, recent],
        [old, recent, same_payload, (3, 0, at(9001), None), (0, 1, *old[2:])],
    ):
        create_dataframe(spark, messages, "behavior_topic").write.mode(
            "append"
        ).parquet(topic.path)
        job = land_topic_job(spark, topic, str(tmp_path / "output"), run=CATCH_UP)
    assert collect_sorted_rows(
        job.table("events"), "topic_partition", "msg_offset"
    ) == [(0, 0), (0, 1), (0, 2), (1, 0)]
    assert collect_sorted_rows(
        job.table("quarantine"), "topic_partition", "msg_offset", "reason"
    ) == [(0, 3, "blank")]


def test_land_topic_job_rejects_text_file_source(feed):
    with pytest.raises(ValueError, match="must be a topic"):
        feed.run(land_topic_job)


def test_out_of_order_request_merges_two_sessions(feed):
    feed.send(
        make_access_log_line("00:00:00"),
        make_access_log_line("00:30:00"),
        make_access_log_line("01:00:00"),
    )
    assert (
        collect_sorted_rows(feed.run(start_visits_job, delay=HOUR).table("visits"))
        == []
    )
    feed.send(make_access_log_line("00:20:00"))
    job = feed.run(start_visits_job, FINISH, delay=HOUR)
    assert collect_sorted_rows(
        job.table("visits"), "start_ts", "end_ts", "requests"
    ) == [(0, 1800, 3), (3600, 3600, 1)]


def test_purchase_is_buffered_until_login_stream_catches_up(spark, feed, tmp_path):
    topic = ParquetFolder(str(tmp_path / "topic"), SCHEMAS["behavior_topic"])

    def send_and_run(
        behaviors: list[tuple[str, int]], logins: list[tuple[str, int]]
    ) -> Job:
        messages = [
            (second, 0, at(second), behavior(10, second, event_type))
            for event_type, second in behaviors
        ]
        create_dataframe(spark, messages, "behavior_topic").write.mode(
            "append"
        ).parquet(topic.path)
        feed.send(
            *[
                f"1,192.0.2.1,{event_type},{to_epoch_seconds(second)}"
                for event_type, second in logins
            ]
        )
        return risky_purchases_job(spark, topic, feed.source, feed.output, run=CATCH_UP)

    assert (
        collect_sorted_rows(
            send_and_run([("buy", 100), ("pv", 9000)], [("fail", 0)]).table("purchases")
        )
        == []
    )
    job = send_and_run(
        [("pv", 9001)], [("fail", 100), ("fail", 101), ("success", 9000)]
    )
    assert collect_sorted_rows(
        job.table("purchases"), "fail_count", "last_fail_ts"
    ) == [(2, 100)]
    assert count_state_rows(job) == 0


def test_small_batch_rewrites_small_fraction_of_order_state(feed):
    def get_changelog_bytes() -> int:
        return sum(
            file.stat().st_size
            for file in Path(feed.output, "state").rglob("*.changelog")
        )

    feed.send(
        *[order(order_id, "create", order_id % 60) for order_id in range(1, 100_001)]
    )
    feed.run(order_timeout_job)
    full_state_bytes = get_changelog_bytes()
    feed.send(*[order(order_id, "create", 59) for order_id in range(200_000, 200_020)])
    feed.run(order_timeout_job)
    assert 0 < get_changelog_bytes() - full_state_bytes < full_state_bytes / 20


def test_visitor_state_is_evicted_after_day_ends(feed):
    feed.send(
        behavior(1, 0),
        behavior(1, 7200),
        behavior(1, 7201, user=2),
        behavior(1, 86_460, "buy"),
    )
    job = feed.run(visitors_today_job)
    assert collect_sorted_rows(job.table("visitors")) == [(0, 1, 1, 1), (7200, 3, 2, 1)]
    assert count_state_rows(job) == 0


def test_state_has_one_row_per_visitor_per_day(feed):
    views = [
        behavior(1, 3600 * hour, user=user) for user in range(10) for hour in (2, 0, 1)
    ]
    feed.send(*views, behavior(1, 11_000, "buy"))
    assert count_state_rows(feed.run(visitors_today_job)) == 10

    feed.send(
        behavior(1, 15_000, user=3),
        behavior(1, 15_000, user=77),
        behavior(1, 86_400, user=3),
    )
    expected = [
        (0, 10, 10, 10),
        (3600, 20, 10, 0),
        (7200, 30, 10, 0),
        (14_400, 32, 11, 1),
        (86_400, 1, 1, 1),
    ]
    assert (
        sorted(
            collect_sorted_rows(feed.run(visitors_today_job, FINISH).table("visitors"))
        )
        == expected
    )


def test_streaming_ingestion_matches_batch_ingestion(spark, feed, tmp_path):
    feed.send(f"1,a,fail,{to_epoch_seconds(0)}", "user,ip,type,time")
    feed.run(ingest_job, line_format=LOGIN_LINE_FORMAT)
    feed.send(
        f"1,a,fail,{to_epoch_seconds(0)}", f"2,b,success,{to_epoch_seconds(-90_000)}"
    )
    job = feed.run(ingest_job, line_format=LOGIN_LINE_FORMAT)
    batch_df = ingest_lines(
        feed.source.read(spark), LOGIN_LINE_FORMAT, str(tmp_path / "table"), "all"
    )
    assert collect_sorted_rows(
        job.table("events"), *LOGIN_LINE_FORMAT.columns
    ) == collect_sorted_rows(batch_df, *LOGIN_LINE_FORMAT.columns)
    assert collect_sorted_rows(job.table("quarantine"), "line") == [
        ("user,ip,type,time",)
    ]


@pytest.mark.parametrize(("partitions", "batches"), [("8", 1), ("2", 3)])
def test_provisional_rankings_refresh_every_five_minutes_for_any_partitioning_or_batching(
    spark, awkward, partitions, batches
):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        rankings = to_pandas(provisional_hot_items_stream(spark, awkward, batches))
    views = run_sql(
        f"SELECT item_id, make_timestamp(t) AS ts FROM {TOPIC_VIEWS}", awkward
    )
    offsets = [5 * MINUTE * step for step in range(1, 12)]
    expected = []
    for as_of in sorted(
        {
            pane + offset
            for pane in views.ts.dt.floor("5min").unique()
            for offset in offsets
        }
    ):
        for window_end in (as_of + offset for offset in offsets):
            counts = Counter(
                sorted(
                    views.item_id[views.ts.between(window_end - HOUR, as_of, "left")]
                )
            )
            expected += [
                (as_of, window_end, rank, *entry)
                for rank, entry in enumerate(counts.most_common(3), 1)
            ]
    assert list(rankings.itertuples(index=False, name=None)) == expected


@pytest.mark.parametrize(("window", "slide", "refresh"), [(12, 2, 3), (7, 3, 1)])
def test_provisional_rankings_match_brute_force_for_unaligned_intervals(
    feed, window, slide, refresh
):
    rng = random.Random(window)
    views = [(rng.randrange(15), rng.randrange(40)) for _ in range(600)]
    feed.send(*[behavior(*view) for view in views])
    durations = {
        "window": window * SECOND,
        "slide": slide * SECOND,
        "refresh": refresh * SECOND,
    }
    expected = []
    for as_of in range(window - 24, 60, refresh):
        for end in (end for end in range(window - 24, 60, slide) if end > as_of):
            counts = Counter(
                sorted(
                    item_id
                    for item_id, second in views
                    if end - window <= second < as_of
                )
            )
            expected += [
                (as_of, end, rank, *entry)
                for rank, entry in enumerate(counts.most_common(3), 1)
            ]
    assert (
        collect_sorted_rows(
            feed.run(provisional_hot_items_job, FINISH, **durations).table("hot_lists")
        )
        == expected
    )


def test_provisional_rankings_prune_items_before_exploding_panes_into_windows(
    feed, monkeypatch, capsys
):
    original_write = job_module.write_partitions

    def explain_and_write(df, *args):
        df.explain()
        original_write(df, *args)

    monkeypatch.setattr(job_module, "write_partitions", explain_and_write)
    feed.send(*[behavior(item_id, 0) for item_id in range(20)])
    assert {
        *collect_sorted_rows(
            feed.run(provisional_hot_items_job, FINISH).table("hot_lists"), "item_id"
        )
    } == {(0,), (1,), (2,)}
    _, explode_input_plan = (
        capsys.readouterr()
        .out.split("== Physical Plan ==")[-1]
        .split("Generate explode")
    )
    assert "WindowGroupLimit" in explode_input_plan


def test_ranking_replay_limits_batch_size_by_events_per_task(
    spark, tmp_path, monkeypatch
):
    batch_sizes, original_append = [], Job.append

    def append_and_record(job, *outputs, **options):
        original_append(job, *outputs, **options)
        batch_sizes.extend(
            progress.sources[0].numInputRows
            for progress in job.queries["results"].recentProgress
        )
        return job

    monkeypatch.setattr(Job, "append", append_and_record)
    monkeypatch.setattr(Sliding, "events_per_task", 120, raising=False)
    rows = [
        (seq, f"192.0.2.{seq * seq % 23}", "-", at(seq), "GET", "/")
        for seq in range(600)
    ]
    rankings_df = top_ips_job(spark, write_tables(tmp_path, web_requests=rows))
    assert collect_sorted_rows(rankings_df) == collect_sorted_rows(
        top_traffic(create_dataframe(spark, rows, "web_requests"), "ip")
    )
    assert sum(batch_sizes) == 600
    assert max(batch_sizes) <= 120 * get_parallelism(spark)


def test_replay_updates_at_most_two_state_rows_per_request(spark):
    rows = [
        (seq, f"192.0.2.{seq}", "-", at(2.5 * seq), "GET", "/") for seq in range(200)
    ]
    edge_cases = [
        (200, None, "-", at(7), "GET", "/"),
        (201, "a", "-", None, "GET", "/"),
        (202, "", None, at(80), None, None),
    ]
    requests_df = create_dataframe(spark, rows + rows[::7] + edge_cases, "web_requests")
    state_updates = []

    def start_and_record(*args, **settings):
        job = top_traffic_job(*args, **settings)
        state_updates.append(count_state_updates(job))
        return job

    job = replay(start_and_record, ReplaySource.of(requests_df), batches=3, by="ip")
    assert collect_sorted_rows(job.table("rankings")) == collect_sorted_rows(
        top_traffic(requests_df, "ip")
    )
    assert (len(state_updates), job.late_rows()) == (3, 0)
    assert sum(state_updates) <= 2 * len(rows)


def test_single_batch_run_matches_live_output_with_fewer_state_updates(
    spark, feed, tmp_path
):
    rng = random.Random(3)
    lines = [
        behavior(
            rng.randrange(60), rng.randrange(20_000), rng.choice(("pv", "pv", "buy"))
        )
        for _ in range(300)
    ]
    feed.send(*lines, *lines[:40], "", "not a line", f"1,,1,pv,{to_epoch_seconds(0)}")
    live_state_updates = count_state_updates(feed.run(hot_items_job))
    live_job = feed.run(hot_items_job, FINISH)

    single_batch_job = hot_items_job(
        spark, feed.source, str(tmp_path / "at_once"), run=FINISH
    )
    for table in ("rankings", "leaderboards", "quarantine"):
        assert (
            collect_sorted_rows(single_batch_job.table(table))
            == collect_sorted_rows(live_job.table(table))
            != []
        )
    assert 0 < count_state_updates(single_batch_job) < live_state_updates / 5


def test_rate_limited_source_produces_late_rows_within_single_run(feed):
    for second in (5, 60, 61, 30):
        feed.send(behavior(10, second))
    feed.source = TextFolder(str(feed.inbox), options={"maxFilesPerTrigger": "1"})
    job = feed.run(hot_items_job, FINISH, window=2 * MINUTE, slide=MINUTE)
    assert collect_sorted_rows(job.table("rankings")) == [
        (60, 1, 10, 1),
        (120, 1, 10, 4),
        (180, 1, 10, 2),
    ]
    assert job.late_rows() == 1


def test_finish_run_that_fails_validation_does_not_block_later_rankings(feed):
    feed.send(make_access_log_line("00:00:00"), make_access_log_line("00:01:05"))
    with pytest.raises(ValueError, match="at least one place"):
        feed.run(top_traffic_job, FINISH, n=0)
    assert collect_sorted_rows(feed.run(top_traffic_job).table("rankings")) == [
        (5, 1, "/", 1)
    ]


def test_every_result_is_printed_with_its_label(feed, capsys):
    feed.send(
        *[order(order_id, "create", 0) for order_id in range(150)], order(7, "pay", 1)
    )
    feed.run(order_timeout_job, RunConfig(RunMode.FINISH, echo=True))
    expected = [
        f"timeout order> OrderResult({order_id},timeout!)"
        for order_id in range(150)
        if order_id != 7
    ]
    printed = sorted(capsys.readouterr().out.splitlines())
    assert printed == ["pay order> OrderResult(7,pay successfully!)", *sorted(expected)]


def test_console_output_job_returns_printed_records(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        behavior_topic=[(0, 0, at(0), behavior(10, 0))],
        access_log_files=[(0, "a.log", make_access_log_line("00:00:00", "/商品"))],
        login_events=[(second, 1, "a", "fail", at(second)) for second in (0, 1)],
        login_feed=[
            (second, f"1,a,fail,{to_epoch_seconds(second)}") for second in (0, 1)
        ],
        order_feed=[(seq, order(3, "create", 0)) for seq in (0, 1)],
    )
    printed = collect_sorted_rows(console_output_job(spark, data_dir))
    separator = "=" * 30
    timestamps = f"{to_epoch_seconds(0)},{to_epoch_seconds(1)}"
    assert printed[0] == (
        "hot_items_job",
        f"{separator}\n时间： 2024-01-01 00:05:00.0\nNo1: 商品ID=10浏览量=1\n{separator}",
    )
    assert printed[12:16] == [
        ("login_fail_bursts_job", f"Warning(1,{timestamps},2秒内连续登陆失败2次)"),
        (
            "login_fail_pairs_job",
            f"warning> Warning(1,{timestamps},在2秒内连续2次登陆失败！)",
        ),
        *[("order_timeout_job", "timeout order> OrderResult(3,timeout!)")] * 2,
    ]
    assert [text.splitlines()[2] for _, text in printed[16:]] == [
        "No1:URL=/商品流量=1"
    ] * 12


def test_far_future_event_is_quarantined_without_advancing_watermark(feed):
    feed.send(behavior(10, 0), behavior(20, 72 * 365 * 86_400))
    feed.run(hot_items_job, window=5 * MINUTE)
    feed.send(behavior(10, 1))
    job = feed.run(hot_items_job, FINISH, window=5 * MINUTE)
    assert collect_sorted_rows(job.table("rankings")) == [(300, 1, 10, 2)]
    assert collect_sorted_rows(job.table("quarantine"), "reason") == [
        ("ahead_of_time",)
    ]


def test_streaming_rankings_include_pre_epoch_requests(spark, feed):
    requests_df = create_dataframe(
        spark, [(1, "a", "-", at(-55 * 365 * 86_400 + 1), "GET", "/")], "web_requests"
    )
    feed.source = DataFrameSource(requests_df)
    assert collect_sorted_rows(
        feed.run(top_traffic_job, FINISH, by="ip").table("rankings")
    ) == collect_sorted_rows(top_traffic(requests_df, "ip"))


def test_topic_consumer_reuses_starting_offsets_from_first_run(spark, tmp_path):
    topic = ParquetFolder(str(tmp_path / "topic"), SCHEMAS["behavior_topic"])
    view = behavior(10, 0)
    first_batch = [
        (0, 0, at(0), view),
        (1, 0, at(60), None),
        (2, 0, at(0), view),
        (2, 0, at(0), view),
        (5, 1, at(0), view),
    ]
    for messages, since in (
        (first_batch, at(60)),
        ([first_batch[0], (6, 1, at(0), view), (0, 2, at(0), "junk")], None),
    ):
        create_dataframe(spark, messages, "behavior_topic").write.mode(
            "append"
        ).parquet(topic.path)
        job = consume_topic_job(
            spark, topic, str(tmp_path / "output"), since=since, run=CATCH_UP
        )
    assert collect_sorted_rows(
        job.table("events"), "topic_partition", "msg_offset"
    ) == [(0, 2), (0, 2), (1, 6)]
    assert collect_sorted_rows(
        job.table("quarantine"), "topic_partition", "msg_offset"
    ) == [(0, 1), (2, 0)]
