"""Timestamp arithmetic in UTC.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def instant(time: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are interpreted as UTC."""
    return F.lit(time if time.tzinfo else time.replace(tzinfo=UTC))


def is_at_or_after(time: str, start: datetime) -> Column:
    """Check whether the column ``time`` is at or after ``start``."""
    return F.col(time) >= instant(start)


def floor_micros(time: Column | str, interval: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``interval`` and return it as epoch microseconds."""
    epoch_micros = F.unix_micros(time)
    return epoch_micros - F.pmod(epoch_micros, to_micros(interval))


def floor_time(time: Column | str, interval: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``interval`` and return it as a timestamp."""
    return F.timestamp_micros(floor_micros(time, interval))


def time_bucket_index(time: Column | str, interval: timedelta) -> Column:
    """Return the index of the bucket containing ``time``, counted from the epoch. Adjacent buckets differ by one."""
    return F.call_function(
        "div", floor_micros(time, interval), F.lit(to_micros(interval))
    )


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return F.date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.pmod(time_bucket_index(time, HOUR), 24).cast("int")


def local_hour(time: Column | str, timezone: Column) -> Column:
    """Return the hour of the day in ``timezone``."""
    return utc_hour(F.from_utc_timestamp(time, timezone))


def timezone_or_utc(timezone_col: str) -> Column:
    """Return the time zone in ``timezone_col``, falling back to UTC if it is null or unrecognised."""
    return F.expr(
        f"if(try_make_timestamp(2000, 1, 1, 0, 0, 0, {timezone_col}) is null, 'UTC', {timezone_col})"
    )


def add_duration(time: Column | str, duration: timedelta) -> Column:
    """Add an exact ``duration`` to ``time``, unaffected by daylight saving time transitions."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(duration))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_time(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` in ``unit``, without rounding."""
    return elapsed_micros(start, end) / to_micros(unit)


def is_within_duration(
    start: Column | str, end: Column | str, max_duration: timedelta
) -> Column:
    """Check whether ``end`` is at most ``max_duration`` after ``start``. False if either is null."""
    return F.coalesce(
        elapsed_micros(start, end) <= to_micros(max_duration), F.lit(False)
    )
