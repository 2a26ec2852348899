"""Web archives (WARC 1.1) with one gzip member per record: a deduplicating writer and a splittable reader.

The reader needs no index. Each task takes a byte range, scans it for the gzip magic number, validates a
candidate by decoding its WARC header, and reads the records that start in its range, wherever they end.

A payload may itself be an archive, which deflate stores verbatim, so a candidate that decodes can still
be a false positive. However, a stored block holds at most 65,535 bytes, and no block header starts
with the magic number. A candidate is therefore accepted only if it starts a run of consecutive members
that spans more than that many bytes or reaches the end of the file.
"""

import base64
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha1, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.llm.columns import cast_id_to_long, text_or_empty, sanitize_utf8
from tillwatch.llm.task_files import (
    list_files,
    create_output_dir,
    open_file,
    open_atomic_writer,
)
from tillwatch.operators.skew import skew_aware_join
from tillwatch.session import get_parallelism
from tillwatch.sources.scratch import materialize

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_MAX_STORED_BLOCK_BYTES = 65_535
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
_BATCH_BYTES = 8 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when there is no valid gzip member containing a WARC record at the expected offset."""


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Write one record per page to archives in the new directory ``path``; return the ``records`` count per ``file``.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` becomes the response
    record and the others become header-only revisit records. Null IDs sort lowest, and rows tied for the
    largest ID are all responses. IDs are stored in the ``Page-ID`` and ``Refers-To-Page-ID`` fields. A null
    URL is written as an empty string, and line breaks in URLs are percent-encoded. Other columns are
    ignored, and empty input produces an empty directory.
    """
    folder = create_output_dir(pages.sparkSession, path)
    payloads = pages.select(
        cast_id_to_long("page_id"),
        sanitize_utf8("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumns({"digest": unhex(sha1("payload")), "size": F.length("payload")})
    digests = materialize(
        payloads.where(col("size") >= min_revisit_bytes).select(
            "digest", "page_id", "url"
        )
    )
    counts = digests.groupBy("digest").agg(
        F.max(struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    )
    originals = materialize(counts.where("n > 1").drop("n"))
    records = (
        skew_aware_join(
            payloads,
            originals,
            ["digest"],
            "left",
            spread_by="page_id, url",
            like=digests,
        )
        .withColumn(
            "original", expr("if(original.page_id <=> page_id, NULL, original)")
        )
        .withColumn("payload", expr("if(original IS NULL, payload, X'')"))
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_archive, folder=folder, date=date, level=level)
    return materialize(
        records.mapInArrow(write_partition, "file string, records bigint")
    )


def read_warc(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read all records from the ``.warc.gz`` files under ``path``, in splits of ``split_bytes``.

    The split size defaults to Spark's ``maxPartitionBytes``. Returns ``file``, ``offset``, ``record_type``,
    ``record_id``, ``url``, the maps ``headers`` and ``http_headers`` with lowercase keys, and
    ``payload``: the HTTP body as stored, or the whole block for a non-HTTP record.
    A corrupt or truncated member fails the job; it is never skipped.
    """
    split_bytes = (
        split_bytes
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    files = list_files(spark, path, "*.warc.gz").where("length > 0")
    splits = files.withColumn(
        "start", expr(f"explode(sequence(0L, length - 1, {split_bytes}L))")
    )
    read_partition = partial(_read_splits, split_bytes=split_bytes)
    return splits.repartition(get_parallelism(spark)).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _write_archive(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    first_page = next(pages, None)
    if first_page is None:
        return
    file_path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
    record_count = 0
    with open_atomic_writer(file_path) as stream:
        for page in chain([first_page], pages):
            stream.write(zlib.compress(_format_record(page, date), level, _GZIP_FORMAT))
            record_count += 1
    yield pa.record_batch({"file": [file_path], "records": [record_count]})


def _format_record(page: dict, date: str) -> bytes:
    original = page["original"]
    digest = base64.b32encode(page["digest"]).decode()
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}"
    block = http_header.encode() + _BLANK_LINE + page["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_newlines(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, digest, date)
        fields["WARC-Refers-To-Target-URI"] = _escape_newlines(original["url"])
        fields["WARC-Refers-To-Date"] = date
        fields["Refers-To-Page-ID"] = original["page_id"]
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _record_id(page: dict, digest: str, date: str) -> str:
    """Return a deterministic record ID, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {digest} {page["page_id"]} {page["url"]}').urn}>"


def _escape_newlines(url: str) -> str:
    return url.replace("\r", "%0D").replace("\n", "%0A")


def _read_splits(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        with open_file(split["path"]) as file:
            reader, records, buffered_bytes = (
                _ArchiveReader(file, split["path"], split["length"]),
                [],
                0,
            )
            for record in reader.records(
                split["start"], min(split["start"] + split_bytes, split["length"])
            ):
                records.append(record)
                buffered_bytes += len(record["payload"]) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


class _ArchiveReader:
    """Reads records from an open archive through a 1 MiB buffer."""

    def __init__(self, file: pa.NativeFile, name: str, length: int) -> None:
        self._file = file
        self._name = name
        self._length = length
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, stop: int) -> Iterator[dict]:
        """Yield the records whose gzip members start in the byte range ``[start, stop)``."""
        offset = (
            next(filter(self._starts_record, self._candidates(start, stop)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < stop:
            record, offset = self._member(offset)
            yield record
        # Validate ahead: the next split would treat corruption near its first record as a false positive and skip it.
        self._follow(offset)

    def _candidates(self, start: int, stop: int) -> Iterator[int]:
        for chunk_start in range(start, stop, _INFLATE_BYTES):
            chunk = self._bytes(
                chunk_start,
                min(_INFLATE_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1,
            )
            match_index = chunk.find(_GZIP_MAGIC)
            while match_index >= 0:
                yield chunk_start + match_index
                match_index = chunk.find(_GZIP_MAGIC, match_index + 1)

    def _starts_record(self, offset: int) -> bool:
        try:
            self._follow(offset)
        except CorruptArchiveError:
            return False
        return True

    def _follow(self, offset: int) -> None:
        """Validate members from ``offset`` until they exceed the maximum stored block size or the file ends."""
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._length)
        while offset < lookahead_end:
            _, offset = self._member(offset)

    def _member(self, offset: int) -> tuple[dict, int]:
        """Return the record at ``offset`` and the offset of the next record."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        end = offset
        try:
            while not decompressor.eof:
                compressed = self._bytes(end, _INFLATE_BYTES)
                if not compressed:
                    raise ValueError("the member is cut off")
                content += decompressor.decompress(compressed)
                end += len(compressed) - len(decompressor.unused_data)
                if not b"WARC/".startswith(content[:5]):
                    raise ValueError("the member holds no WARC record")
            return {
                "file": self._name,
                "offset": offset,
                **_parse_record(bytes(content)),
            }, end
        except (zlib.error, ValueError) as error:
            raise CorruptArchiveError(
                f"{self._name} is damaged at byte {offset}: {error}"
            ) from error

    def _bytes(self, offset: int, count: int) -> bytes:
        count = min(count, self._length - offset)
        if (
            not self._buffer_start
            <= offset
            <= self._buffer_start + len(self._buffer) - count
        ):
            self._buffer = self._file.read_at(
                min(_READ_BYTES, self._length - offset), offset
            )
            self._buffer_start = offset
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + count
        ]


def _parse_record(content: bytes) -> dict:
    raw_headers, _, body = content.partition(_BLANK_LINE)
    headers = _parse_fields(raw_headers)
    length = int(headers.get("content-length", -1))
    if (
        "warc-type" not in headers
        or not 0 <= length <= len(body)
        or body[length:].strip()
    ):
        raise ValueError("the header does not describe the record")
    payload, http_headers = body[:length], {}
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = payload.partition(_BLANK_LINE)
        http_headers = _parse_fields(raw_http_headers)
    return {
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
    }


def _parse_fields(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}
