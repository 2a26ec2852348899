"""Tests for line format parsing. The malformed lines are synthetic."""

from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import to_epoch_seconds, create_dataframe, collect_sorted_rows
from tillwatch.sources.lines import (
    ACCESS_LOG_LINE_FORMAT,
    BEHAVIOR_LINE_FORMAT,
    LOGIN_LINE_FORMAT,
    ORDER_LINE_FORMAT,
)

NOW = to_epoch_seconds(0)

BEHAVIOR_CASES = {
    f"1,10,2,pv,{NOW}": (1, 10, 2, "pv", 0),
    f" 1 ,\t10\t,2, pv ,{NOW}\r": (1, 10, 2, "pv", 0),
    f"+1,-010,0,PV,{NOW},extra,": (1, -10, 0, "PV", 0),
    f"1,10,2,,{NOW}": (1, 10, 2, "", 0),
    f'1,10,2,"pv"\xa0,{NOW}': (1, 10, 2, '"pv"\xa0', 0),
    f"{2**63 - 1},{-(2**63)},{2**31 - 1},pv,{'0' * 30}{NOW}": (
        2**63 - 1,
        -(2**63),
        2**31 - 1,
        "pv",
        0,
    ),
    "1,10,2,pv,946684800": (1, 10, 2, "pv", 946684800 - NOW),
    "1,10,2,pv,4102444799": (1, 10, 2, "pv", 4102444799 - NOW),
    None: "blank",
    "": "blank",
    " \t\x00": "blank",
    "\xa0": "too_few_fields",
    "1,10,2,pv": "too_few_fields",
    "user,item,category,behavior,time": "bad_id",
    f"1.0,10,2,pv,{NOW}": "bad_id",
    f"１,10,2,pv,{NOW}": "bad_id",
    f"1\x7f,10,2,pv,{NOW}": "bad_id",
    f"{2**63},10,2,pv,{NOW}": "bad_id",
    f"1,10,{2**31},pv,{NOW}": "bad_id",
    f"1,+,2,pv,{NOW}": "bad_id",
    "1,10,2,pv,": "bad_time",
    "1,10,2,pv,946684799": "bad_time",
    "1,10,2,pv,4102444800": "bad_time",
    f"1,10,2,pv,{2**63 - 1}": "bad_time",
}

REQUEST_CASES = {
    "192.0.2.1 - - 01/01/2024:00:00:03 +0800 GET /a?b=%20": (
        "192.0.2.1",
        "-",
        3,
        "GET",
        "/a?b=%20",
    ),
    "\t192.0.2.1 7 - 1/1/2024:1:2:3 x get /A HTTP/1.1 200  ": (
        "192.0.2.1",
        "7",
        3723,
        "get",
        "/A",
    ),
    "192.0.2.1 - - 01/01/2024:00:00:03 +0000 GET  /a": ("192.0.2.1", "-", 3, "GET", ""),
    "   29/02/2024:00:00:00   \r": ("", "", 59 * 86_400, "", ""),
    "       ": "blank",
    "192.0.2.1 - - 01/01/2024:00:00:03 +0000 GET   ": "too_few_fields",
    " 192.0.2.1 - - 01/01/2024:00:00:03 +0000 GET /a": "bad_time",
    **{
        f"192.0.2.1 - - {timestamp} +0000 GET /a": "bad_time"
        for timestamp in (
            "29/02/2023:00:00:00",
            "00/01/2024:00:00:00",
            "01/13/2024:00:00:00",
            "01/01/2024:24:00:00",
            "01/01/2024:23:59:60",
            "01/01/24:00:00:00",
            "31/12/1999:23:59:59",
            "[01/Jan/2024:00:00:00",
        )
    },
}


@pytest.mark.parametrize(
    ("line_format", "cases"),
    [
        (BEHAVIOR_LINE_FORMAT, BEHAVIOR_CASES),
        (ACCESS_LOG_LINE_FORMAT, REQUEST_CASES),
        (
            LOGIN_LINE_FORMAT,
            {
                f"1, ,fail,{NOW}": (1, "", "fail", 0),
                f",a,fail,{NOW}": "bad_id",
                "1,a,b": "too_few_fields",
            },
        ),
        (
            ORDER_LINE_FORMAT,
            {
                f"0,pay,{NOW},,": (0, "pay", 0),
                f"1,pay,{NOW}000": "bad_time",
                "1;pay": "too_few_fields",
            },
        ),
    ],
)
def test_each_line_is_parsed_or_rejected(spark, line_format, cases):
    lines_df = create_dataframe(
        spark, list(enumerate(cases)), "seq bigint, line string"
    )
    parsed_rows = [
        (seq, tuple(fields))
        for seq, *fields in collect_sorted_rows(line_format.events(lines_df))
    ]
    outcomes = sorted(
        parsed_rows
        + collect_sorted_rows(line_format.rejects(lines_df), "seq", "reason")
    )
    assert outcomes == list(enumerate(cases.values()))


def test_parses_log_timestamps_in_configured_time_zone(spark):
    lines_df = create_dataframe(
        spark, [("a - - 01/01/2024:08:00:05 +0000 GET /",)], "line string"
    )
    assert collect_sorted_rows(
        replace(ACCESS_LOG_LINE_FORMAT, time_zone="Asia/Shanghai").events(lines_df),
        "ts",
    ) == [(5,)]
    with pytest.raises(ValueError, match="Unknown time zone"):
        replace(ACCESS_LOG_LINE_FORMAT, time_zone="Nowhere/Town")


def test_strict_parsing_error_includes_malformed_line(spark):
    lines_df = create_dataframe(
        spark, [(f"1,create,{NOW}",), ("2,pay,soon",)], "line string"
    )
    with pytest.raises(
        SparkRuntimeException, match=r"Malformed line \(bad_time\): 2,pay,soon"
    ):
        ORDER_LINE_FORMAT.events(lines_df, strict=True).where(
            "event_type = 'create' AND ts IS NOT NULL"
        ).collect()
