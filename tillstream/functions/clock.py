"""UTC time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MAX_MILLIS = (2**63 - 1) // 1000


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // MILLISECOND} milliseconds"


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit(to_micros(aware_dt - EPOCH)))


def shift_timestamp(time: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(duration))


def floor_time(time: Column | str, window_size: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window."""
    return F.timestamp_micros(_floor_micros(time, window_size))


def window_number(time: Column | str, window_size: timedelta) -> Column:
    """Return the index of the window containing the timestamp, starting from 0 at the epoch."""
    return F.call_function(
        "div", _floor_micros(time, window_size), F.lit(to_micros(window_size))
    )


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(window_number(time, DAY).cast("int"))


def utc_hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(window_number(time, HOUR), F.lit(24)).cast("int")


def utc_wall_clock(time: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ holding its UTC date and time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(time), F.expr(_NTZ_EPOCH))


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to a timestamp, interpreting it as UTC."""
    return F.timestamp_seconds(
        (timestamp_ntz - F.expr(_NTZ_EPOCH)).cast("decimal(20,6)")
    )


def try_from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or return null if out of range."""
    return F.when(millis.between(-_MAX_MILLIS, _MAX_MILLIS), F.timestamp_millis(millis))


def _floor_micros(time: Column | str, window_size: timedelta) -> Column:
    epoch_micros = F.unix_micros(time)
    return epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(window_size)))
