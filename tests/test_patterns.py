"""Boundary cases for the burst, pair and order timeout detectors, in batch and streaming mode.

An event sequence such as ``f0 s1`` is a failure at second 0 and a success at second 1, in arrival order.
"""

from datetime import UTC, datetime

import pytest

from tests.support import at, to_epoch_seconds, create_dataframe, collect_sorted_rows
from tillwatch.functions.time import MINUTE
from tillwatch.plans.logins import alerts
from tillwatch.plans.logins.live import burst_warnings_job, pair_warnings_job
from tillwatch.plans.orders.deadlines import write_order_statuses, write_unpaid_orders
from tillwatch.plans.orders.live import order_timeout_job
from tillwatch.sources.endpoints import DataFrameSource
from tillwatch.streaming.job import RunMode, RunConfig
from tillwatch.streaming.replay import ReplaySource, replay

EVENT_TYPES = {"f": "fail", "s": "success", "c": "create", "p": "pay", "o": "other"}
FINISH = RunConfig(RunMode.FINISH)

# Maps each event sequence to its expected bursts as (first, last, count) and pairs as (first, last).
LOGIN_CASES = {
    "f0": ([], []),
    "f0 f1 f2": ([(0, 2, 3)], [(0, 1), (1, 2)]),
    "f0 s3 f1 f2": ([(0, 2, 3)], [(0, 1), (1, 2)]),
    "f0 f2": ([(0, 2, 2)], []),
    "f0 f0": ([(0, 0, 2)], [(0, 0)]),
    "f0 s1 f1": ([], []),
    "f0 f1 s2": ([], [(0, 1)]),
    "f0 f1 s3": ([(0, 1, 2)], [(0, 1)]),
    "f0 s0 f1 f2 f3": ([(1, 2, 2)], [(1, 2), (2, 3)]),
    "f0 f1 f2 f3 f4 f5": ([(0, 2, 3)], [(0, 1), (1, 2), (2, 3), (3, 4), (4, 5)]),
    "f1 f0": ([(0, 1, 2)], [(0, 1)]),
    "f0 f900": ([], []),
}
EXPECTED_BURSTS = [
    (user_id, *burst)
    for user_id, (bursts, _) in enumerate(LOGIN_CASES.values())
    for burst in bursts
]
EXPECTED_PAIRS = [
    (user_id, *pair)
    for user_id, (_, pairs) in enumerate(LOGIN_CASES.values())
    for pair in pairs
]

# Maps each event sequence to one (create time, pay time) per create event. Pay time is None on timeout.
ORDER_CASES = {
    "c0 o2 p7": [(0, 7)],
    "c0 p599": [(0, 599)],
    "c0 p600": [(0, None)],
    "c0 p1078": [(0, None)],
    "c0": [(0, None)],
    "p0": [],
    "c0 p5 p6": [(0, 5)],
    "c0 c1 p5": [(0, 5), (1, 5)],
    "c0 c500 p700": [(0, None), (500, 700)],
    "c0 p0": [(0, 0)],
    "p0 c0": [(0, None)],
}
EXPECTED_PAYMENTS = [
    (order_id, *outcome)
    for order_id, outcomes in enumerate(ORDER_CASES.values())
    for outcome in outcomes
]


def events(cases: dict) -> list[tuple[int, str, int]]:
    return [
        (key, EVENT_TYPES[token[0]], int(token[1:]))
        for key, sequence in enumerate(cases)
        for token in sequence.split()
    ]


@pytest.fixture
def logins(spark):
    rows = [
        (user_id, "192.0.2.1", event_type, at(second))
        for user_id, event_type, second in events(LOGIN_CASES)
    ]
    return DataFrameSource.literal(
        spark, rows, "user_id bigint, ip string, event_type string, ts timestamp"
    )


@pytest.fixture
def orders(spark):
    rows = [
        (seq, order_id, event_type, at(second))
        for seq, (order_id, event_type, second) in enumerate(events(ORDER_CASES))
    ]
    return create_dataframe(spark, rows, "order_events")


def test_detects_bursts_in_batch(logins):
    assert (
        collect_sorted_rows(
            alerts.find_bursts(logins.rows),
            "user_id",
            "first_fail_ts",
            "last_fail_ts",
            "fail_count",
        )
        == EXPECTED_BURSTS
    )


def test_detects_bursts_in_stream_of_literal_rows(spark, logins, tmp_path, capsys):
    job = burst_warnings_job(
        spark, logins, str(tmp_path), run=RunConfig(RunMode.FINISH, echo=True)
    )
    assert collect_sorted_rows(job.table("warnings")) == [
        (*burst, f"2秒内连续登陆失败{burst[-1]}次") for burst in EXPECTED_BURSTS
    ]
    assert "2秒内连续登陆失败3次" in capsys.readouterr().out


def test_detects_bursts_at_sentinel_timestamps(spark):
    timestamps = [datetime(year, 1, 1, tzinfo=UTC) for year in (1900, 1970, 2024, 9999)]
    rows = [(seq, 1, None, "fail", ts) for seq, ts in enumerate(timestamps * 2)]
    job = replay(
        burst_warnings_job,
        ReplaySource.of(create_dataframe(spark, rows, "login_events")),
        batches=4,
    )
    assert (
        sorted(job.table("warnings").toArrow()["first_fail_ts"].to_pylist())
        == timestamps
    )


def test_detects_pairs_in_batch(logins):
    assert (
        collect_sorted_rows(
            alerts.find_pairs(logins.rows), "user_id", "first_fail_ts", "last_fail_ts"
        )
        == EXPECTED_PAIRS
    )


def test_detects_pairs_in_stream(spark, tmp_path):
    lines = [
        (f"{user_id},192.0.2.1,{event_type},{to_epoch_seconds(second)}",)
        for user_id, event_type, second in events(LOGIN_CASES)
    ]
    job = pair_warnings_job(
        spark,
        DataFrameSource.literal(spark, lines, "line string"),
        str(tmp_path),
        run=FINISH,
    )
    warnings_df = job.table("warnings").drop("first_seq")
    assert collect_sorted_rows(warnings_df) == [
        (*pair, "在2秒内连续2次登陆失败！", "warning") for pair in EXPECTED_PAIRS
    ]


def test_matches_payments_to_orders_in_batch(orders, tmp_path):
    assert (
        collect_sorted_rows(
            write_order_statuses(orders, str(tmp_path)),
            "order_id",
            "create_ts",
            "pay_ts",
        )
        == EXPECTED_PAYMENTS
    )


def test_stream_writes_paid_and_timed_out_orders_to_separate_labelled_tables(
    spark, tmp_path
):
    lines = [
        (f"{order_id},{event_type},{to_epoch_seconds(second)}",)
        for order_id, event_type, second in events(ORDER_CASES)
    ]
    job = order_timeout_job(
        spark,
        DataFrameSource.literal(spark, lines, "line string"),
        str(tmp_path),
        run=FINISH,
    )
    columns = ("order_id", "create_ts", "pay_ts", "result_msg", "label")
    expected_paid = [
        (*row, "pay successfully!", "pay order")
        for row in EXPECTED_PAYMENTS
        if row[2] is not None
    ]
    expected_timed_out = [
        (*row, "timeout!", "timeout order")
        for row in EXPECTED_PAYMENTS
        if row[2] is None
    ]
    assert collect_sorted_rows(job.table("paid"), *columns) == expected_paid
    assert collect_sorted_rows(job.table("timed_out"), *columns) == expected_timed_out


def test_longer_deadline_yields_fewer_unpaid_orders(orders, tmp_path):
    expected = [("c0 p1078", 1078), ("c0", None), ("p0 c0", None)]
    unpaid_orders = collect_sorted_rows(
        write_unpaid_orders(orders, str(tmp_path), 15 * MINUTE),
        "order_id",
        "late_pay_ts",
    )
    assert unpaid_orders == [
        (list(ORDER_CASES).index(sequence), late_pay_ts)
        for sequence, late_pay_ts in expected
    ]
