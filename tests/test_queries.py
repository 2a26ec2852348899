"""Check that every catalog query matches its reference SQL, if it has any, and handles empty input."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from tests.support import assert_results_equal, get_data_dir, run_sql
from tillwatch.functions.time import DAY
from tillwatch.plans.catalog import QUERIES
from tillwatch.plans.logins.live import burst_warnings_job
from tillwatch.plans.orders.live import order_timeout_job
from tillwatch.plans.shop.live import hot_items_job
from tillwatch.sources.tables import load
from tillwatch.streaming.replay import ReplaySource, replay

EMPTY_INPUT_ROW_COUNTS = {
    "shop_traffic_totals": 1,
    "order_deadline_sweep": 60,
    "login_rule_backtest": 20,
}


def get_reference_sql(name: str) -> str | None:
    package = QUERIES[name].__module__.removesuffix(".queries")
    return getattr(importlib.import_module(f"{package}.sql"), name.upper(), None)


@pytest.fixture(scope="module")
def folders(awkward, empty):
    return {"awkward": awkward, "sample": get_data_dir("sf0.001"), "empty": empty}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Provide a future for each selected test case. Small queries are latency-bound, so run them concurrently.

    Automatic broadcast joins are disabled for the sample dataset to exercise the salted joins used for large tables.
    """
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(name: str, tables: str):
        is_streaming = "batches" in inspect.signature(QUERIES[name]).parameters
        replay_options = {"batches": 3} if is_streaming and tables == "awkward" else {}
        return QUERIES[name](
            no_broadcast_spark if tables == "sample" else spark,
            folders[tables],
            **replay_options,
        ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(get_reference_sql, QUERIES)))
@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_query_matches_reference_sql(runs, folders, name, tables):
    expected = run_sql(get_reference_sql(name), folders[tables])
    assert len(expected) > 0 or tables == "sample"
    assert_results_equal(runs[name, tables].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_handles_empty_input(runs, name, tables):
    assert len(runs[name, tables].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    ("name", "start", "source", "results"),
    [
        ("hot_items_job", hot_items_job, "behavior_topic", ["rankings"]),
        ("login_fail_bursts_job", burst_warnings_job, "login_events", ["warnings"]),
        ("order_timeout_job", order_timeout_job, "order_feed", ["paid", "timed_out"]),
    ],
)
def test_results_are_independent_of_arrival_order_within_watermark_delay(
    spark, awkward, name, start, source, results
):
    shuffled_source = ReplaySource.of(
        load(spark, awkward, source), "timestamp_seconds(hash(*))"
    )
    job = replay(start, shuffled_source, batches=3, delay=2 * DAY)
    assert_results_equal(
        reduce(DataFrame.union, map(job.table, results)),
        run_sql(get_reference_sql(name), awkward),
    )
    assert job.late_rows() == 0
