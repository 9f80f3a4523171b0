"""Event-time arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The shop's business day starts at midnight in this time zone.
STORE_TIMEZONE = "+08:00"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(value: Column, divisor: int) -> Column:
    """Apply exact integer floor division, so timestamps before 1970 fall in the correct bucket."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_index(ts: Column | str, length: timedelta) -> Column:
    """Return the number of whole periods of the given length between the epoch and ``ts``."""
    return floor_div(F.unix_micros(ts), to_micros(length))


def period_end(ts: Column | str, length: timedelta) -> Column:
    """Return the exclusive end of the epoch-aligned period that contains ``ts``."""
    return F.timestamp_micros((period_index(ts, length) + 1) * to_micros(length))


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add an elapsed-time duration, which may be negative, to ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / 1e6


def to_local_date(ts: Column | str, zone: str = STORE_TIMEZONE) -> Column:
    """Return the calendar date of ``ts`` in a time zone given as an offset or a region name."""
    return F.date_from_unix_date(
        period_index(F.from_utc_timestamp(ts, zone), DAY).cast("int")
    )


def to_utc_date(ts: Column | str) -> Column:
    """Return the calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def format_utc_timestamp(ts: Column | str) -> Column:
    """``ts`` in UTC with at least one fractional digit, like ``2024-01-01 00:05:00.0``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    text = F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch).cast("string")
    return F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".0")))


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{to_micros(duration)} microseconds"
