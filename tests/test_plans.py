"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tests.support import get_data_dir
from tillwatch.functions.time import DAY, in_periods, period_number
from tillwatch.plans.shop.audience import sessions
from tillwatch.plans.shop.journeys import compute_funnel
from tillwatch.plans.shop.rankings import rank_items
from tillwatch.sources.lines import BEHAVIOR_LINE_FORMAT
from tillwatch.sources.tables import load


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_ranking_scans_three_columns_once_and_limits_before_final_shuffle(
    spark, final_plan
):
    plan = final_plan(rank_items(load(spark, get_data_dir("sf0.01"), "behaviors")))
    [scan] = re.findall(r"FileScan.*", plan)
    assert "EqualTo(behavior,pv)" in scan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:timestamp>" in scan
    assert re.search(r"WindowGroupLimit \[window_end.*Partial", plan)


def test_line_is_split_once_when_filtering_on_parsed_fields(spark, final_plan):
    events_df = BEHAVIOR_LINE_FORMAT.events(
        load(spark, get_data_dir("sf0.001"), "behavior_files")
    )
    assert (
        final_plan(events_df.where("behavior = 'pv' AND item_id > 0")).count("split(")
        == 1
    )


def test_non_contiguous_dates_are_pushed_down_as_range_filters(spark, final_plan):
    behaviors_df = load(spark, get_data_dir("sf0.001"), "behaviors")
    filtered_df = behaviors_df.where(in_periods("ts", [19_780, 19_781, 19_784], DAY))
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(ts" in final_plan(filtered_df)
    assert (
        filtered_df.count()
        == behaviors_df.where(
            period_number("ts", DAY).isin(19_780, 19_781, 19_784)
        ).count()
        > 0
    )


@pytest.mark.parametrize("report", [sessions, compute_funnel])
def test_chained_measures_on_hot_key_scan_and_sort_source_once(
    spark, final_plan, tmp_path, report
):
    path = str(tmp_path / "archive")
    spark.range(6000).selectExpr(
        "id AS seq",
        "if(id % 2 = 0, 0, id % 301) AS user_id",
        "1L AS item_id",
        "1 AS category_id",
        "array('pv', 'cart', 'buy')[id % 3] AS behavior",
        "timestamp_seconds(id * 60) AS ts",
    ).write.parquet(path)
    plan = final_plan(report(spark.read.parquet(path)))
    scans = re.findall(r"FileScan parquet \[[^]]*", plan)
    assert len([scan for scan in scans if "_carried" not in scan]) == 1 < len(scans)
    assert len(re.findall(r"Exchange hashpartitioning\(.*_piece", plan)) == 1
