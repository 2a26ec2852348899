"""Tests for the archive quality report. All rows, including the malformed ones, are synthetic."""

import re
from itertools import product

import pytest

from tests.support import (
    assert_results_equal,
    at,
    run_sql,
    collect_sorted_rows,
    write_tables,
)
from tillwatch.plans.intake import audits
from tillwatch.plans.intake.queries import archive_quality_report
from tillwatch.plans.intake.sql import ARCHIVE_QUALITY_REPORT


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(audits, "_ROWS_PER_TASK", 100, raising=False)


@pytest.mark.parametrize("size", [500, 1000])
def test_partitions_by_actor_and_hour_and_scales_partition_count(
    spark, tmp_path, capsys, size
):
    rows = [(seq, seq % 50, seq % 250, 1, "pv", at(0)) for seq in range(size)]
    report_df = archive_quality_report(spark, write_tables(tmp_path, behaviors=rows))
    report_df.explain()
    plan = capsys.readouterr().out
    assert re.search(
        rf"Exchange hashpartitioning\(user_id#\w+, _hour#\w+, {size // 100}\)", plan
    )
    assert not re.search(r"Exchange.*item_id", plan)
    assert collect_sorted_rows(report_df, "row_count", "resent_rows") == [
        (size, size - 250)
    ]


@pytest.mark.parametrize(("ip", "ts"), [("192.0.2.1", at(0)), (None, None)])
def test_skewed_key_is_partitioned_by_row_and_counted_exactly_with_nulls_and_duplicates(
    spark, tmp_path, capsys, ip, ts
):
    timestamps = (
        None,
        at(-55 * 365 * 86_400),
        at(-0.000001),
        at(0),
        at(0.000001),
        at(3600),
    )
    edge_cases = list(
        product(
            ("192.0.2.1", "", None),
            ("-", None),
            timestamps,
            ("GET", "get", None),
            ("/", "", None),
        )
    )
    skewed_rows = [(ip, "-", ts, "GET", f"/{max(i, 700)}") for i in range(900)]
    rows = [
        (seq, *row)
        for seq, row in enumerate(edge_cases + skewed_rows + edge_cases[::5])
    ]
    data_dir = write_tables(tmp_path, web_requests=rows + rows[::9])
    report_df = archive_quality_report(spark, data_dir)
    report_df.explain()
    assert re.search(r"Exchange hashpartitioning\(.*url#", capsys.readouterr().out)
    assert_results_equal(report_df, run_sql(ARCHIVE_QUALITY_REPORT, data_dir))
