"""Tests for writing WARC archives and reading them in byte-range splits."""

import base64
import gzip
import hashlib
import random

import pytest

from tests.llm.corpus import sort_rows, generate_text, table, with_conflicting_columns
from tillwatch.llm.queries import warc_round_trip
from tillwatch.llm.warc import read_warc, write_warc

PAGES_SCHEMA = "page_id bigint, url string, html string"
EDGE_CASE_PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (7, "http://a.example/7", "<p>same</p>"),
    (None, "http://a.example/none", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "http://a.example/é\r\nWARC-Type: forged", "é\r\n\r\nWARC/1.1\r\n\r\n"),
    (5, "http://a.example/long", generate_text(1, 100_000)),
    (6, "http://a.example/6", "twice"),
    (6, "http://a.example/6", "twice"),
]


def member(payload: bytes, level: int = 6) -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def test_pages_round_trip_as_response_and_revisit_records(
    spark, tmp_path, no_broadcasts
):
    with_conflicting_columns(table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    revisit_to_original_id = {1: 7, None: 7, 2: 3}
    expected = []
    for page_id, _, html in EDGE_CASE_PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if page_id in revisit_to_original_id else "response"
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                record_type,
                revisit_to_original_id.get(page_id),
            )
        )
    assert sort_rows(
        warc_round_trip(spark, str(tmp_path)).drop("url").collect()
    ) == sort_rows(expected)


def test_revisits_reference_their_response_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    output_dir = tmp_path / "with space"
    files = write_warc(
        table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA),
        str(output_dir),
        min_revisit_bytes=1,
    ).collect()
    assert sum(file.records for file in files) == len(EDGE_CASE_PAGES)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in output_dir.iterdir()
    )
    records = read_warc(spark, str(output_dir), split_bytes=1000).collect()
    responses = {
        record.record_id: record
        for record in records
        if record.record_type == "response"
    }
    revisits = [record for record in records if record.record_type == "revisit"]
    assert [
        responses[record.headers["warc-refers-to"]].payload for record in revisits
    ] == [b"<p>same</p>"] * 2
    assert not any(record.payload for record in revisits)
    with pytest.raises(FileExistsError):
        write_warc(table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA), str(output_dir))


@pytest.mark.parametrize("split_bytes", [61, 4096, 70_000, 10**9])
def test_each_record_is_read_once_even_if_payloads_look_like_records(
    spark, tmp_path, split_bytes
):
    rng = random.Random(0)
    nested_archive = b"".join(member(rng.randbytes(3000)) for _ in range(30))
    payloads = [
        b"",
        b"\x1f\x8b\x08" * 50,
        nested_archive,
        member(b"inner"),
        gzip.compress(b"no record"),
    ]
    payloads += [rng.randbytes(90_000), *(f"small {i}".encode() for i in range(20))]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(member(payload, level=0) for payload in payloads)
    )
    records = read_warc(spark, str(tmp_path), split_bytes).collect()
    assert [
        record.payload for record in sorted(records, key=lambda record: record.offset)
    ] == payloads


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-5], lambda data: data[:2500] + b"????" + data[2504:]]
)
def test_corrupt_archive_raises_error(spark, tmp_path, damage):
    # Build a valid archive, then intentionally corrupt it.
    valid_archive = b"".join(
        member(random.Random(seed).randbytes(200)) for seed in range(20)
    )
    (tmp_path / "a.warc.gz").write_bytes(damage(valid_archive))
    with pytest.raises(Exception, match="is damaged at byte"):
        read_warc(spark, str(tmp_path), split_bytes=100).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path)).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []
