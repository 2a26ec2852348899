"""Tests for sliding windows, rankings and leaderboard formatting."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import count, spark_partition_id

from tests.support import at, to_epoch_seconds, create_dataframe, collect_sorted_rows
from tillwatch.functions.text import fill_template
from tillwatch.functions.time import SECOND, format_utc_timestamp
from tillwatch.operators.ranking import LeaderboardTemplate, rank_counts
from tillwatch.operators.windows import Sliding
from tillwatch.plans.shop import rankings as shop
from tillwatch.plans.traffic import rankings as traffic


@pytest.mark.parametrize(("size", "slide"), [(60, 5), (7, 3), (4, 4), (600, 1)])
def test_window_counts_match_brute_force(spark, size, slide):
    rng = random.Random(size)
    epoch_offset = -to_epoch_seconds(0)
    rows = [
        (
            rng.choice("ab"),
            rng.choice((1, 2, 3, None)),
            rng.choice((0, epoch_offset)) + rng.randrange(-300, 300) / 2,
        )
        for _ in range(300)
    ]
    values_by_window = defaultdict(list)
    for key, value, second in rows:
        for start in range(int(second) - size - 1, int(second) + 2):
            if to_epoch_seconds(start) % slide == 0 and start <= second < start + size:
                values_by_window[start + size, key].append(value)
    expected_counts = sorted(
        (*window, len(values)) for window, values in values_by_window.items()
    )
    expected_distinct = sorted(
        (*window, len({*values} - {None}))
        for window, values in values_by_window.items()
        if any(values)
    )

    event_rows = [(key, value, at(second)) for key, value, second in rows]
    events = create_dataframe(spark, event_rows, "key string, value int, ts timestamp")
    windows = Sliding(size * SECOND, slide * SECOND)
    assert collect_sorted_rows(windows.counts(events, ["key"])) == expected_counts
    assert (
        collect_sorted_rows(
            windows.counts_from_strips(windows.strip_counts(events, ["key"]), ["key"])
        )
        == expected_counts
    )
    assert (
        collect_sorted_rows(windows.distinct_counts(events, ["key"], "value", "values"))
        == expected_distinct
    )
    if size < 100:
        assert (
            collect_sorted_rows(windows.aggregate(events, ["key"], count("*")))
            == expected_counts
        )


def test_pruned_rankings_match_full_rankings(spark):
    rng = random.Random(4)
    baseline_rows = [
        (rng.randrange(2), int(rng.paretovariate(0.7)), at(rng.randrange(200)))
        for _ in range(3000)
    ]
    burst_rows = [
        (0, -second, at(second)) for second in range(0, 200, 37) for _ in range(9)
    ]
    events = create_dataframe(
        spark, baseline_rows + burst_rows, "shelf int, key bigint, ts timestamp"
    )
    windows = Sliding(6 * SECOND, SECOND)
    counts = windows.aggregate(events, ["shelf", "key"], count("*").alias("cnt"))
    expected = rank_counts(counts, "key", 3, ["window_end", "shelf"])
    assert collect_sorted_rows(
        windows.top(events, "key", 3, ["shelf"])
    ) == collect_sorted_rows(expected)


def test_partition_size_stays_bounded_for_large_input(spark):
    events = spark.range(960_000).selectExpr(
        "7 * id AS item_id", "timestamp_seconds(id % 86400) AS ts"
    )
    counts = shop.LAST_HOUR.counts_with_previous(events, ["item_id"])
    partition_sizes = [
        row_count
        for _, row_count in collect_sorted_rows(
            counts.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 12 * 960_000
    assert max(partition_sizes) <= 3_000_000


def test_single_input_split_is_repartitioned_before_window_expansion(spark, capsys):
    events = spark.range(0, 100, 1, 1).selectExpr(
        "id % 7 AS key", "timestamp_seconds(id) AS ts"
    )
    traffic.LAST_MINUTE.aggregate(events, ["key"], count("*")).explain()
    _, expand_subplan = capsys.readouterr().out.split("Expand")
    assert "Exchange hashpartitioning(key" in expand_subplan


def test_trending_items_match_brute_force_with_hot_key_and_many_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(Sliding, "events_per_task", 200)
    rng = random.Random(7)
    views = [(rng.randrange(12), rng.randrange(700)) for _ in range(1500)] + [
        (5, 300 + n % 3) for n in range(2500)
    ]
    counts = Counter(
        (second + offset, item) for item, second in views for offset in range(1, 13)
    )
    expected = []
    for end in range(720):
        trends = sorted(
            (counts[end - 12, item] - counts[end, item], item) for item in range(12)
        )
        trending_items = [
            (item, counts[end, item], counts[end - 12, item])
            for decrease, item in trends[:3]
            if decrease < 0
        ]
        expected += [
            (end, rank, *entry) for rank, entry in enumerate(trending_items, 1)
        ]
    rows = [
        (seq, 1, item, 1, "pv", at(second)) for seq, (item, second) in enumerate(views)
    ]
    assert (
        collect_sorted_rows(
            shop.rank_trending_items(
                create_dataframe(spark, rows, "behaviors"), Sliding(12 * SECOND, SECOND)
            )
        )
        == expected
    )


def test_rejects_slide_larger_than_window_size():
    with pytest.raises(ValueError, match="at most the window size"):
        Sliding(SECOND, 2 * SECOND)


def test_hot_items_with_tie_purchase_and_view_on_window_boundary(spark):
    events = [(10, "pv", 0), (10, "pv", 1), (20, "pv", 2), (30, "pv", 3)]
    events += [(40, "pv", 4), (40, "buy", 5), (40, "pv", 300)]
    rows = [
        (seq, 1, item, 1, behavior, at(second))
        for seq, (item, behavior, second) in enumerate(events)
    ]
    ranking = shop.rank_items(create_dataframe(spark, rows, "behaviors"))
    assert collect_sorted_rows(ranking) == [
        *[(300, 1, 10, 2), (300, 2, 20, 1), (300, 3, 30, 1)],
        *[
            (end, *entry)
            for end in range(600, 3900, 300)
            for entry in [(1, 10, 2), (2, 40, 2), (3, 20, 1)]
        ],
        (3900, 1, 40, 1),
    ]
    rule = "=" * 30
    report = f"{rule}\n时间： 2024-01-01 01:05:00.0\nNo1: 商品ID=40浏览量=1\n{rule}\n"
    assert collect_sorted_rows(shop.LEADERBOARD.render(ranking, "item_id"))[-1] == (
        3900,
        report,
    )


def test_leaderboard_supports_custom_template(spark):
    rows = [(seq, "a", "-", at(3), "GET", f"/{{{seq}}}%s") for seq in range(11)]
    ranking = traffic.top_traffic(
        create_dataframe(spark, rows, "web_requests"),
        windows=Sliding(5 * SECOND, 5 * SECOND),
        n=10,
    )
    [(_, report)] = collect_sorted_rows(
        LeaderboardTemplate("{{{window_end}}}", " {rank}={key}x{count}", "").render(
            ranking, "url"
        )
    )
    assert report.startswith("{2024-01-01 00:00:05.0} 1=/{0}%sx1 2=/{10}%sx1 3=")
    assert report.endswith(" 10=/{8}%sx1")


def test_fill_template_rejects_unknown_placeholder(spark):
    with pytest.raises(ValueError, match="price"):
        fill_template("{price}", count="cnt")


def test_format_utc_timestamp_trims_trailing_zeros(spark):
    timestamps = create_dataframe(
        spark, [(at(0),), (at(0.25),), (at(86_399.000001),)], "ts timestamp"
    )
    expected = [
        "2024-01-01 00:00:00.0",
        "2024-01-01 00:00:00.25",
        "2024-01-01 23:59:59.000001",
    ]
    assert collect_sorted_rows(timestamps.select(format_utc_timestamp("ts"))) == [
        (text,) for text in expected
    ]
