"""Parsers for the four delimited event formats, built from column expressions.

Lines are split on every separator: quoting is unsupported, empty fields are preserved and extra fields
are ignored. Characters up to U+0020 are trimmed from both ends of each field. A line is valid if all
fields are present, numbers fit their types and the timestamp is a valid time in the years 2000 to 2099.
"""

from dataclasses import dataclass
from datetime import UTC, datetime
from enum import Enum
from zoneinfo import available_timezones

from pyspark.sql import DataFrame

_TRIM_CHARS = f"CAST(X'{bytes(range(0x21)).hex()}' AS string)"
_INTEGER_PATTERN = "[+-]?[0-9]+"
_LOG_TIME_PATTERN = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}:[0-9]{1,2}:[0-5]?[0-9]:[0-5]?[0-9]"
_MIN_EPOCH_SECONDS = int(datetime(2000, 1, 1, tzinfo=UTC).timestamp())
_MAX_EPOCH_SECONDS = int(datetime(2100, 1, 1, tzinfo=UTC).timestamp()) - 1


class FieldType(Enum):
    """The type a field's text is parsed as."""

    TEXT = "string"
    INT = "int"
    BIGINT = "bigint"
    EPOCH_SECONDS = "seconds since 1970"
    LOG_TIME = "day/month/year:hour:minute:second"


@dataclass(frozen=True)
class Field:
    """A named field of a line; ``position`` is zero-based."""

    name: str
    position: int
    kind: FieldType


def is_plausible_time(epoch_seconds: str) -> str:
    """Return a SQL predicate for times in the years 2000 to 2099, which excludes zero and epoch milliseconds."""
    return f"{epoch_seconds} BETWEEN {_MIN_EPOCH_SECONDS} AND {_MAX_EPOCH_SECONDS}"


def accepted(strict: bool) -> str:
    """Return a SQL predicate for valid parsed lines. With ``strict``, a malformed line fails the query."""
    on_malformed = (
        "raise_error(format_string('Malformed line (%s): %s', reason, line))"
        if strict
        else "false"
    )
    return f"if(reason IS NULL, true, {on_malformed})"


def _trim_sql(expr: str) -> str:
    return f"btrim({expr}, {_TRIM_CHARS})"


def _full_match_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A{pattern}\z'"


def _parse_integer_sql(expr: str, sql_type: str) -> str:
    return f"if({_full_match_sql(expr, _INTEGER_PATTERN)}, try_cast({expr} AS {sql_type}), NULL)"


def _extract_field_sql(field: Field) -> str:
    """Return SQL that extracts a field's trimmed text, or the six integer components of a log timestamp."""
    expr = _trim_sql(f"get(_parts, {field.position})")
    if field.kind is not FieldType.LOG_TIME:
        return expr
    return f"if({_full_match_sql(expr, _LOG_TIME_PATTERN)}, CAST(split(replace({expr}, '/', ':'), ':') AS array<int>), NULL)"


@dataclass(frozen=True)
class LineFormat:
    """A delimited line format. Its methods support both batch and streaming DataFrames.

    ``time_zone``, such as ``Asia/Shanghai``, is the zone used to interpret log timestamps.
    """

    separator: str
    fields: tuple[Field, ...]
    time_zone: str = "UTC"

    def __post_init__(self) -> None:
        # Fail fast: with an unknown zone, Spark would treat every log timestamp as malformed.
        if self.time_zone != "UTC" and self.time_zone not in available_timezones():
            raise ValueError(f"Unknown time zone {self.time_zone}")

    @property
    def columns(self) -> list[str]:
        """The names of the typed columns."""
        return [field.name for field in self.fields]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add typed columns parsed from ``line`` and a rejection ``reason``, which is null for valid lines."""
        min_fields = max(field.position for field in self.fields) + 1
        input_columns = lines.columns
        line_expr = "rtrim(line)" if self.separator == " " else "line"
        parsed_df = (
            lines.selectExpr(
                *input_columns,
                f"split({line_expr}, '{self.separator}', {min_fields + 1}) AS _parts",
            )
            .selectExpr(
                *input_columns,
                "size(_parts) AS _fields",
                *[
                    f"{_extract_field_sql(field)} AS {field.name}"
                    for field in self.fields
                ],
            )
            .selectExpr(
                *input_columns,
                "_fields",
                *[f"{self._value(field)} AS {field.name}" for field in self.fields],
            )
        )
        null_id_checks = [
            f"{field.name} IS NULL"
            for field in self.fields
            if field.kind in (FieldType.INT, FieldType.BIGINT)
        ]
        reason_expr = f"""CASE WHEN line IS NULL OR {_trim_sql("line")} = '' THEN 'blank'
                          WHEN _fields < {min_fields} THEN 'too_few_fields'
                          WHEN {" OR ".join(null_id_checks) or "false"} THEN 'bad_id'
                          WHEN ({is_plausible_time("ts")}) IS NOT TRUE THEN 'bad_time' END AS reason"""
        ts_expr = f"if({is_plausible_time('ts')}, timestamp_seconds(ts), NULL) AS ts"
        fields_sql = ", ".join(
            ts_expr if name == "ts" else name for name in self.columns
        )
        # The generator blocks predicate pushdown, so each line is split once rather than once per reference.
        return parsed_df.selectExpr(
            *input_columns, f"inline(array(struct({fields_sql}, {reason_expr})))"
        )

    def events(self, lines: DataFrame, strict: bool = False) -> DataFrame:
        """Return valid lines as typed rows. With ``strict``, a malformed line fails the query."""
        return self.parse(lines).where(accepted(strict)).drop("line", "reason")

    def rejects(self, lines: DataFrame) -> DataFrame:
        """Return malformed lines unchanged, each with the first ``reason`` that applies."""
        return (
            self.parse(lines)
            .where("reason IS NOT NULL")
            .select(*lines.columns, "reason")
        )

    def _value(self, field: Field) -> str:
        """Return SQL that parses an extracted field, yielding null if invalid. Timestamps become epoch seconds."""
        if field.kind is FieldType.TEXT:
            return field.name
        if field.kind is FieldType.EPOCH_SECONDS:
            return _parse_integer_sql(field.name, "bigint")
        if field.kind is FieldType.LOG_TIME:
            day, month, year, *time_parts = (
                f"{field.name}[{index}]" for index in range(6)
            )
            return f"unix_seconds(try_make_timestamp_ltz({', '.join([year, month, day, *time_parts])}, '{self.time_zone}'))"
        return _parse_integer_sql(field.name, field.kind.value)


BEHAVIOR_LINE_FORMAT = LineFormat(
    ",",
    (
        Field("user_id", 0, FieldType.BIGINT),
        Field("item_id", 1, FieldType.BIGINT),
        Field("category_id", 2, FieldType.INT),
        Field("behavior", 3, FieldType.TEXT),
        Field("ts", 4, FieldType.EPOCH_SECONDS),
    ),
)

LOGIN_LINE_FORMAT = LineFormat(
    ",",
    (
        Field("user_id", 0, FieldType.BIGINT),
        Field("ip", 1, FieldType.TEXT),
        Field("event_type", 2, FieldType.TEXT),
        Field("ts", 3, FieldType.EPOCH_SECONDS),
    ),
)

ORDER_LINE_FORMAT = LineFormat(
    ",",
    (
        Field("order_id", 0, FieldType.BIGINT),
        Field("event_type", 1, FieldType.TEXT),
        Field("ts", 2, FieldType.EPOCH_SECONDS),
    ),
)

# Access log fields 2 and 4 (the time zone offset) are ignored.
ACCESS_LOG_LINE_FORMAT = LineFormat(
    " ",
    (
        Field("ip", 0, FieldType.TEXT),
        Field("user_id", 1, FieldType.TEXT),
        Field("ts", 3, FieldType.LOG_TIME),
        Field("http_method", 5, FieldType.TEXT),
        Field("url", 6, FieldType.TEXT),
    ),
)
