"""Tests for endpoints. Kafka and sockets are covered only up to the point of opening a connection."""

import pytest

from tests.support import at, create_dataframe, collect_sorted_rows
from tillwatch.sources.endpoints import (
    DataFrameSource,
    NumberedTextFolder,
    ParquetFolder,
    SocketSource,
    TextFolder,
    KafkaTopic,
    endpoint,
)
from tillwatch.sources.tables import SCHEMAS

# Synthetic edge cases that text readers and writers tend to corrupt.
LINES = ["a,b", "a,b", "", " \t", "ends in\r", "in\rside", '"quoted', "商品", "\x1bn"]


@pytest.mark.parametrize("folder", [TextFolder, NumberedTextFolder, ParquetFolder])
def test_published_lines_round_trip(spark, tmp_path, folder):
    destination = folder(str(tmp_path / "topic"))
    destination.publish(
        create_dataframe(spark, list(enumerate(LINES)), "seq bigint, line string")
    )
    assert collect_sorted_rows(destination.read(spark), "line") == [
        (line,) for line in sorted(LINES)
    ]


def test_numbered_files_preserve_sequence_numbers_and_newlines(spark, tmp_path):
    rows = [(-4, "\N{BYTE ORDER MARK}first"), (9, "two\nlines\tand a tab")]
    destination = NumberedTextFolder(str(tmp_path / "files"))
    destination.publish(create_dataframe(spark, rows, "seq bigint, line string"))
    assert collect_sorted_rows(destination.read(spark), "seq", "line") == rows


def test_text_file_sequence_numbers_follow_line_order_across_partitions(
    spark, tmp_path
):
    for file_name, line_count in (("a.log", 900), ("b.log", 350)):
        (tmp_path / file_name).write_text("".join(f"{i}\n" for i in range(line_count)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        rows = collect_sorted_rows(
            TextFolder(str(tmp_path)).read(spark), "file_name", "seq", "line"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [int(line) for _, _, line in rows] == [*range(900), *range(350)]
    assert len({seq for _, seq, _ in rows}) == len(rows)


def test_kafka_topic_options():
    topic = KafkaTopic("broker:9092", "views", options={"maxOffsetsPerTrigger": "10"})
    assert (
        topic.reader_options.items()
        >= {"kafka.bootstrap.servers": "broker:9092", "subscribe": "views"}.items()
    )
    assert topic.writer_options["topic"] == "views"
    assert topic.is_throttled
    assert topic.reader_options["startingOffsets"] == "earliest"
    assert (
        topic.starting_at({"0": 7}).reader_options["startingOffsets"]
        == '{"views": {"0": 7}}'
    )


def test_decodes_kafka_records_to_lines(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = [
        (None, "商品".encode(), "views", 1, 2**40, at(1)),
        (b"k", None, "views", 0, 2**40 + 1, at(2)),
    ]
    decoded_df = KafkaTopic.decode(spark.createDataFrame(records, schema))
    assert [row[1:] for row in collect_sorted_rows(decoded_df)] == [
        (2**40, 1, 1, None, "商品"),
        (2**40 + 1, 0, 2, "k", None),
    ]


def test_literal_rows_are_numbered_by_position(spark):
    source = DataFrameSource.literal(spark, [("b",), ("a",)], "line string")
    assert source.holds_lines
    assert collect_sorted_rows(source.read(spark)) == [(0, "b"), (1, "a")]


@pytest.mark.parametrize(
    ("address", "expected"),
    [
        (
            "kafka://a:1,b:2/views?minPartitions=64",
            KafkaTopic("a:1,b:2", "views", options={"minPartitions": "64"}),
        ),
        ("socket://feed:4000", SocketSource("feed", 4000)),
        ("messages:/data/topic", ParquetFolder("/data/topic")),
        (
            "login_events:hdfs://nn/logins",
            ParquetFolder("hdfs://nn/logins", SCHEMAS["login_events"]),
        ),
        ("numbered:/data/logs", NumberedTextFolder("/data/logs")),
        ("hdfs://nn/logs", TextFolder("hdfs://nn/logs")),
    ],
)
def test_parses_endpoint_addresses(address, expected):
    assert endpoint(address) == expected
