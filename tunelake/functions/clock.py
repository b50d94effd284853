"""UTC time arithmetic, independent of the session and system time zones."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    substring,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
FIVE_MINUTES = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

HOUR_MS = 3_600_000
# Epoch milliseconds at the start of the years 1, 9999 and 10000.
YEAR_1_MS = -62_135_596_800_000
YEAR_9999_MS = 253_370_764_800_000
YEAR_10000_MS = 253_402_300_800_000


def timestamp_literal(dt: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    return timestamp_micros(lit((dt - EPOCH) // MICROSECOND))


def from_micros(micros: int) -> datetime:
    """Convert a collected `unix_micros` value to a timezone-aware datetime."""
    return EPOCH + micros * MICROSECOND


def floor_to_window(dt: datetime, duration: timedelta) -> datetime:
    """Return the start of the tumbling window containing a timezone-aware datetime."""
    return dt - (dt - EPOCH) % duration


def window_start(timestamp: Column | str, duration: timedelta = FIVE_MINUTES) -> Column:
    """Return the start of the tumbling window containing a timestamp."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(
        seconds - pmod(seconds, lit(int(duration.total_seconds())))
    )


def shift_timestamp(timestamp: Column | str, delta: timedelta) -> Column:
    """Shift a timestamp by elapsed time, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + delta // MICROSECOND)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as `YYYY-MM`."""
    return substring(utc_day(timestamp).cast("string"), 1, 7)


def from_epoch_ms(
    column: str, earliest: int = YEAR_1_MS, before: int = YEAR_10000_MS
) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range, as client clocks are unreliable."""
    return when(col(column).between(earliest, before - 1), timestamp_millis(column))


def epoch_hour(column: str) -> Column:
    """Convert epoch milliseconds to hours since the epoch, rounding down."""
    return floor(col(column) / HOUR_MS)
