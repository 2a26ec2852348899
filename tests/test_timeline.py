"""Timelines and salted joins must match plain Spark results while spreading a hot key across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, last, spark_partition_id

from tests.support import at, create_dataframe, collect_sorted_rows
from tillwatch.operators.skew import SkewedRows, skew_aware_join
from tillwatch.operators.timeline import Timeline, greatest, nearest, total

NUM_ROWS = 6_000


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: one key has half the rows, all with the same timestamp, and another has a third."""
    rng = random.Random(1)
    keys = rng.choices(
        ["flood", "crawler", *"abcdefghij", None], [30, 20, *[1] * 11], k=NUM_ROWS
    )
    values = [rng.randrange(-9, 99) if rng.random() < 0.01 else None for _ in keys]
    rows = [
        (key, at(0 if key == "flood" else rng.randrange(50)), seq, values[seq])
        for seq, key in enumerate(keys)
    ]
    return create_dataframe(
        spark,
        rng.sample(rows, NUM_ROWS),
        "key string, ts timestamp, seq bigint, value int",
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    ("scan", "direction"), [(Timeline.before, asc), (Timeline.after, desc)]
)
def test_timeline_aggregates_match_plain_window_functions(
    events, keys, scan, direction
):
    window = Window.partitionBy(*keys).orderBy(direction("ts"), direction("seq"))
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = (events.dropna(subset=keys) if keys else events).withColumns(
        {
            "a": last("value", True).over(window),
            "b": F.max("value").over(window),
            "c": F.sum("value").over(window),
        }
    )
    actual = scan(
        Timeline.of(events, keys),
        a=nearest("value"),
        b=greatest("value"),
        c=total("value"),
    ).rows
    assert collect_sorted_rows(actual, *expected.columns) == collect_sorted_rows(
        expected
    )


def test_scans_and_filters_can_be_chained(events):
    timeline = (
        Timeline.of(events, ["key"])
        .numbered("place")
        .where("place % 7 = 0")
        .before(previous=nearest("place"))
    )
    assert set(
        collect_sorted_rows(timeline.rows.selectExpr("place - coalesce(previous, 0)"))
    ) == {(7,)}


def test_hot_key_is_split_even_with_identical_timestamps(events):
    chunk_sizes = Timeline.of(events, ["key"]).pieces.groupBy("key", "_piece").count()
    assert (
        max(count for (count,) in collect_sorted_rows(chunk_sizes, "count"))
        < NUM_ROWS / 4
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, events, no_broadcasts, how):
    lookup_df = create_dataframe(
        spark,
        [("flood", 1), ("flood", 2), ("a", 3), ("unseen", 4), (None, 5)],
        "key string, tag int",
    )
    assert collect_sorted_rows(
        skew_aware_join(events, lookup_df, ["key"], how)
    ) == collect_sorted_rows(events.join(lookup_df, "key", how))


def test_salted_join_matches_int_and_bigint_keys(spark, no_broadcasts):
    df = spark.range(NUM_ROWS).selectExpr("id AS seq", "CAST(id % 2 AS int) AS key")
    assert (
        skew_aware_join(
            df, create_dataframe(spark, [(1,), (2**40,)], "key bigint"), ["key"]
        ).count()
        == NUM_ROWS / 2
    )


def test_salted_join_distributes_hot_key_across_partitions(
    spark, events, no_broadcasts
):
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    try:
        with SkewedRows(events, ["key"], "seq") as skewed_rows:
            partition_sizes = (
                skewed_rows.join(create_dataframe(spark, [("flood",)], "key string"))
                .groupBy(spark_partition_id())
                .count()
            )
            assert (
                max(count for (count,) in collect_sorted_rows(partition_sizes, "count"))
                < NUM_ROWS / 4
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "2")


def test_salted_join_rejects_join_types_that_would_duplicate_rows(events):
    with pytest.raises(ValueError, match="full join"):
        skew_aware_join(events, events, ["key"], "full")
