"""Timestamp arithmetic.

All calculations use epoch microseconds, so dates and hours are in UTC regardless of the
session time zone, and a day is always 24 hours.
"""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    expr,
    format_string,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_micros,
)

from tillwatch.functions.columns import Expression, as_column, floor_div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def epoch_micros(ts: Expression) -> Column:
    """Convert ``ts`` to microseconds since the epoch."""
    return unix_micros(as_column(ts))


def shift_timestamp(ts: Expression, duration: timedelta) -> Column:
    """Add ``duration`` to ``ts``."""
    return timestamp_micros(epoch_micros(ts) + to_micros(duration))


def seconds_between(start: Expression, end: Expression) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (epoch_micros(end) - epoch_micros(start)) / to_micros(SECOND)


def within(start: Expression, end: Expression, limit: timedelta) -> Column:
    """Check whether ``end - start`` is strictly less than ``limit``; false if either timestamp is null."""
    return coalesce(
        epoch_micros(end) - epoch_micros(start) < to_micros(limit), lit(False)
    )


def period_number(ts: Expression, period: timedelta) -> Column:
    """Return the index of the period containing ``ts``, counted from the epoch."""
    return floor_div(epoch_micros(ts), to_micros(period))


def in_periods(ts: str, period_numbers: Iterable[int], period: timedelta) -> Column:
    """Check whether ``ts`` is in any given period. Consecutive periods are merged into ranges for predicate pushdown."""
    period_numbers = set(period_numbers)
    starts = sorted(
        number for number in period_numbers if number - 1 not in period_numbers
    )
    ends = sorted(
        number + 1 for number in period_numbers if number + 1 not in period_numbers
    )
    range_predicates = [
        f"({ts} >= timestamp_micros({start * to_micros(period)}) AND {ts} < timestamp_micros({end * to_micros(period)}))"
        for start, end in zip(starts, ends)
    ]
    return expr(" OR ".join(range_predicates) or "false")


def floor_to(ts: Expression, period: timedelta) -> Column:
    """Truncate ``ts`` to the start of its period."""
    micros = epoch_micros(ts)
    return timestamp_micros(micros - pmod(micros, lit(to_micros(period))))


def utc_date(ts: Expression) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(period_number(ts, DAY).cast("int"))


def utc_hour(ts: Expression) -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return pmod(period_number(ts, HOUR), lit(24))


def format_utc_timestamp(ts: Expression) -> Column:
    """Format ``ts`` in UTC, e.g. ``2024-01-01 00:05:00.0``, trimming trailing zeros after the first decimal place."""
    fraction = format_string("%06d", pmod(epoch_micros(ts), lit(to_micros(SECOND))))
    return format_string(
        "%s %02d:%02d:%02d.%s",
        utc_date(ts).cast("string"),
        utc_hour(ts),
        pmod(period_number(ts, MINUTE), lit(60)),
        pmod(period_number(ts, SECOND), lit(60)),
        regexp_replace(fraction, "(?<=.)0+$", ""),
    )
