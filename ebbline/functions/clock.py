"""Column expressions for exchange wall-clock time and the weekday calendar.

All timestamps are ``TIMESTAMP_NTZ``. The arithmetic avoids ``date_trunc`` and ``unix_timestamp``,
which use the session time zone and would shift timestamps during a daylight-saving transition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    expr,
    hour,
    lit,
    pmod,
    sequence,
    substring_index,
    unix_date,
    weekday,
    when,
)

from ebbline.functions.numbers import as_column, floor_div
from ebbline.settings import Period

OPEN_MINUTE = 9 * 60 + 30
CLOSE_MINUTE = 16 * 60
MINUTES_PER_DAY = 24 * 60
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = MINUTES_PER_DAY * MICROS_PER_MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MILLIS_PER_MINUTE = 60_000
# About 3,000 years. Larger offsets could overflow a timestamp.
_MAX_ABS_MILLIS = 10**14
_COMPACT_DATE_PATTERN = r"\A[0-9]{8}\z"
_ISO_TIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
)


def epoch_micros(ts: Column | str) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00."""
    elapsed = as_column(ts) - expr(_EPOCH)
    return call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))


def epoch_minute(ts: Column | str) -> Column:
    """Return wall-clock minutes since 1970-01-01 00:00, rounded down."""
    return floor_div(epoch_micros(ts), MICROS_PER_MINUTE)


def ceil_minute(ts: Column | str) -> Column:
    """Return the :func:`epoch_minute` of the first whole minute at or after ``ts``."""
    return floor_div(epoch_micros(ts) + (MICROS_PER_MINUTE - 1), MICROS_PER_MINUTE)


def minute_of_day(ts: Column | str) -> Column:
    """Return the number of whole minutes since midnight."""
    return hour(ts) * 60 + F.minute(ts)


def minute_interval(minutes: Column | str | int) -> Column:
    """Convert a number of minutes to an interval."""
    return expr("INTERVAL '1' MINUTE") * as_column(minutes)


def minute_start(minute: Column | str) -> Column:
    """Convert an :func:`epoch_minute` to its start timestamp."""
    return expr(_EPOCH) + minute_interval(minute)


def floor_time(ts: Column | str, interval_minutes: int) -> Column:
    """Round ``ts`` down to a multiple of ``interval_minutes`` since the epoch."""
    return minute_start(
        floor_div(epoch_micros(ts), interval_minutes * MICROS_PER_MINUTE)
        * interval_minutes
    )


def at_minute(day: Column | str, minute: Column | str | int) -> Column:
    """Build a timestamp from a date and a minute offset from midnight."""
    return as_column(day).cast("timestamp_ntz") + minute_interval(minute)


def time_between(ts: Column | str, start_minute: int, end_minute: int) -> Column:
    """Check whether the time of day is between two exact minute boundaries, inclusive."""
    micros_since_start = pmod(
        epoch_micros(ts) - start_minute * MICROS_PER_MINUTE, lit(MICROS_PER_DAY)
    )
    return micros_since_start <= (end_minute - start_minute) * MICROS_PER_MINUTE


def in_market_hours(ts: Column | str) -> Column:
    """Check whether the time of day is between 09:30:00 and 16:00:00, inclusive."""
    return time_between(ts, OPEN_MINUTE, CLOSE_MINUTE)


def millis_in_market_hours(millis: Column | str) -> Column:
    """Check whether a millisecond offset from midnight falls within market hours."""
    millis = as_column(millis)
    millis_of_day = pmod(millis, lit(MINUTES_PER_DAY * _MILLIS_PER_MINUTE))
    in_hours = millis_of_day.between(
        OPEN_MINUTE * _MILLIS_PER_MINUTE, CLOSE_MINUTE * _MILLIS_PER_MINUTE
    )
    return in_hours & millis.between(-_MAX_ABS_MILLIS, _MAX_ABS_MILLIS)


def at_millis(day: Column, millis: Column | str) -> Column:
    """Add a millisecond offset to midnight on ``day``; null if the offset is out of range."""
    millis = as_column(millis)
    ts = day.cast("timestamp_ntz") + expr("INTERVAL '0.001' SECOND") * millis
    return when(millis.between(-_MAX_ABS_MILLIS, _MAX_ABS_MILLIS), ts)


def parse_day(text: Column | str) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` string as a date; null if invalid."""
    text = as_column(text)
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(_COMPACT_DATE_PATTERN), iso_date.try_cast("date"))


def parse_iso_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd``, a space or T, ``HH:mm:ss`` and an optional fraction; else null."""
    text = as_column(text)
    return when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_time(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` for reports."""
    return substring_index(as_column(ts).cast("string"), ".", 1)


def is_weekday(day: Column | str) -> Column:
    """Check whether a date falls on Monday through Friday."""
    return weekday(day) < 5


def is_weekday_in_period(day: Column | str, period: Period) -> Column:
    """Check whether a date is a weekday within ``period``."""
    return as_column(day).between(period.start, period.end) & is_weekday(day)


def weekday_number(day: Column | str) -> Column:
    """Return a sequential weekday index that skips weekends, so Monday follows Friday."""
    days_since_epoch_monday = unix_date(as_column(day)) + 3
    return floor_div(days_since_epoch_monday, 7) * 5 + weekday(day)


def weekdays_between(start: Column | str, end: Column | str) -> Column:
    """Return an array of the weekdays from ``start`` to ``end``, inclusive."""
    start, end = as_column(start), as_column(end)
    return F.filter(sequence(start, end), lambda day: is_weekday(day) & (start <= end))


def weekdays_in_period(period: Period) -> Column:
    """Return an array of the weekdays in ``period``."""
    return weekdays_between(lit(period.start), lit(period.end))
