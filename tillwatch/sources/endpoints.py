"""Endpoints for reading and publishing events.

Every text endpoint exposes a ``line`` column, so jobs can read from a topic, a folder or a socket
interchangeably.
"""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import ClassVar, Self
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    lit,
    monotonically_increasing_id,
    split,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillwatch.sources.scratch import new_scratch_path
from tillwatch.sources.tables import SCHEMAS

MESSAGE_SCHEMA = "msg_key string, line string"

_MAX_TOPIC_PARTITIONS = 1 << 16
_ESCAPE = "\x1b"
_ESCAPES = ((_ESCAPE, _ESCAPE + "e"), ("\n", _ESCAPE + "n"))


@dataclass(frozen=True)
class Endpoint:
    """A source or sink. ``options`` are passed through to Spark's reader or writer."""

    can_rewind: ClassVar[bool] = True
    options: Mapping[str, str] = field(default_factory=dict, kw_only=True)

    @property
    def holds_lines(self) -> bool:
        """Whether the rows are raw lines rather than typed events."""
        return True

    @property
    def is_throttled(self) -> bool:
        """Whether a stream may need several micro-batches to consume the existing backlog."""
        return any(name.lower().endswith("pertrigger") for name in self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the endpoint's current contents as a batch DataFrame."""
        raise TypeError(f"A {type(self).__name__} can only be read as a stream")

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read existing and future records as a streaming DataFrame."""
        raise TypeError(f"A {type(self).__name__} cannot be read as a stream")

    def publish(self, lines: DataFrame) -> None:
        """Append column ``line`` as one unkeyed message per row."""
        raise TypeError(f"Cannot publish to a {type(self).__name__}")


@dataclass(frozen=True)
class TextFolder(Endpoint):
    """A folder of text files, read as ``file_name`` (the full path) and ``line``. Lines are split on LF only.

    ``read`` adds a unique ``seq`` that increases monotonically within each file.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return self._lines(spark.read).select(
            monotonically_increasing_id().alias("seq"), "*"
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._lines(spark.readStream)

    def publish(self, lines: DataFrame) -> None:
        lines.select("line").write.mode("append").options(**self.options).text(
            self.path, lineSep="\n"
        )

    def _lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        text_df = reader.options(**self.options).text(self.path, lineSep="\n")
        return text_df.selectExpr("_metadata.file_path AS file_name", "value AS line")


@dataclass(frozen=True)
class NumberedTextFolder(TextFolder):
    """Text files with each line prefixed by ``seq`` and a tab, so exports preserve arrival sequence numbers."""

    def read(self, spark: SparkSession) -> DataFrame:
        return self._lines(spark.read)

    def publish(self, lines: DataFrame) -> None:
        super().publish(lines.select(self.encoded()))

    @staticmethod
    def encoded() -> Column:
        """Encode ``seq`` and the escaped ``line`` as a single tab-separated line."""
        line = col("line")
        for plain, escaped in _ESCAPES:
            line = F.replace(line, lit(plain), lit(escaped))
        return concat_ws("\t", "seq", line).alias("line")

    def _lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        parts = split("line", "\t", 2)
        line = get(parts, 1)
        for plain, escaped in reversed(_ESCAPES):
            line = F.replace(line, lit(escaped), lit(plain))
        seq = get(parts, 0).cast("bigint")
        return (
            super()
            ._lines(reader)
            .select(seq.alias("seq"), "file_name", line.alias("line"))
        )


@dataclass(frozen=True)
class ParquetFolder(Endpoint):
    """A Parquet folder with a declared schema, storing typed events or, when no broker is available, messages."""

    path: str
    schema: str = MESSAGE_SCHEMA

    @property
    def holds_lines(self) -> bool:
        return "line" in StructType.fromDDL(self.schema).names

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).options(**self.options).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        return (
            spark.readStream.schema(self.schema)
            .options(**self.options)
            .parquet(self.path)
        )

    def publish(self, lines: DataFrame) -> None:
        messages = lines.selectExpr("CAST(NULL AS string) AS msg_key", "line")
        messages.write.mode("append").options(**self.options).parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic(Endpoint):
    """A Kafka topic of UTF-8 lines. Requires the ``spark-sql-kafka`` connector on the classpath."""

    servers: str
    name: str

    @property
    def reader_options(self) -> dict[str, str]:
        """Kafka source options. Reads from the earliest offsets by default."""
        required = {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}
        return {**required, "startingOffsets": "earliest", **self.options}

    def starting_at(self, offsets: Mapping[str, int]) -> Self:
        """Return a copy that starts reading at the given per-partition offsets."""
        return replace(
            self,
            options={
                **self.options,
                "startingOffsets": json.dumps({self.name: dict(offsets)}),
            },
        )

    @property
    def writer_options(self) -> dict[str, str]:
        """Kafka sink options for producing to the topic."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return self.decode(
            spark.read.format("kafka").options(**self.reader_options).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return self.decode(
            spark.readStream.format("kafka").options(**self.reader_options).load()
        )

    def publish(self, lines: DataFrame) -> None:
        records = lines.selectExpr("line AS value")
        records.write.format("kafka").mode("append").options(
            **self.writer_options
        ).save()

    @staticmethod
    def decode(records: DataFrame) -> DataFrame:
        """Decode Kafka records into lines. ``seq`` is unique and increases within each topic partition."""
        return records.selectExpr(
            f"offset * {_MAX_TOPIC_PARTITIONS} + partition AS seq",
            "offset AS msg_offset",
            "partition AS topic_partition",
            "timestamp AS received_at",
            "CAST(key AS string) AS msg_key",
            "CAST(value AS string) AS line",
        )


@dataclass(frozen=True)
class SocketSource(Endpoint):
    """A TCP socket source of lines. Intended for testing, as it is read by one machine and is not replayable."""

    can_rewind: ClassVar[bool] = False
    host: str
    port: int

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("socket").options(
            host=self.host, port=self.port, **self.options
        )
        return reader.load().selectExpr("value AS line")


@dataclass(frozen=True, eq=False)
class DataFrameSource(Endpoint):
    """A source backed by an existing batch or streaming DataFrame, or by literal rows."""

    rows: DataFrame

    @classmethod
    def literal(cls, spark: SparkSession, rows: Iterable[tuple], schema: str) -> Self:
        """Create a source from literal rows, using each row's index as ``seq``."""
        return cls(
            spark.createDataFrame(
                [(seq, *row) for seq, row in enumerate(rows)], f"seq bigint, {schema}"
            )
        )

    @property
    def holds_lines(self) -> bool:
        return "line" in self.rows.columns

    @property
    def is_throttled(self) -> bool:
        return self.rows.isStreaming

    def read(self, spark: SparkSession) -> DataFrame:
        return super().read(spark) if self.rows.isStreaming else self.rows

    def stream(self, spark: SparkSession) -> DataFrame:
        if self.rows.isStreaming:
            return self.rows
        path = new_scratch_path(spark, "rows")
        self.rows.write.parquet(path)
        return spark.readStream.schema(self.rows.schema).parquet(path)


def endpoint(address: str) -> Endpoint:
    """Parse an address into an endpoint. A trailing ``?name=value&...`` query string sets options.

    * ``kafka://host:9092/topic`` or ``socket://host:port``
    * ``messages:FOLDER`` for published messages, ``numbered:FOLDER`` for numbered text files
    * ``TABLE:FOLDER`` for Parquet files with the declared schema of an input table
    * any other path for a folder of plain text files
    """
    location, _, query = address.partition("?")
    options = dict(parse_qsl(query))
    scheme, _, rest = location.partition(":")
    if scheme == "kafka":
        servers, _, topic = rest.removeprefix("//").partition("/")
        return KafkaTopic(servers, topic, options=options)
    if scheme == "socket":
        parts = urlsplit(location)
        return SocketSource(parts.hostname, parts.port, options=options)
    if scheme == "numbered":
        return NumberedTextFolder(rest, options=options)
    if scheme == "messages" or scheme in SCHEMAS:
        return ParquetFolder(rest, SCHEMAS.get(scheme, MESSAGE_SCHEMA), options=options)
    return TextFolder(location, options=options)
