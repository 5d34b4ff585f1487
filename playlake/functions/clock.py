"""UTC date and timestamp functions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    year,
)

# Durations in microseconds.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

MINUTES_PER_DAY = 1440


def date_literal(day: date | str) -> Column:
    """Create a date literal by casting a string, which unlike `lit(date)` is also correct for years before 1583."""
    return lit(str(day)).cast("date")


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a `timestamp_ntz` to a timestamp, interpreting it as UTC."""
    since_epoch = timestamp_ntz - lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_seconds(since_epoch.cast("decimal(20,6)"))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC."""
    since_epoch = expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)
    return lit("1970-01-01").cast("timestamp_ntz") + since_epoch


def add_minutes(timestamp: Column, minutes: Column | int) -> Column:
    """Add elapsed minutes to a timestamp, unaffected by daylight saving transitions."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(minutes).cast("bigint") * MICROS_PER_MINUTE
    )


def truncate_to_period(timestamp: Column, period_micros: int) -> Column:
    """Round a timestamp down to a multiple of `period_micros` microseconds."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(period_micros)))


def period_index(timestamp: Column, period_micros: int) -> Column:
    """Return the number of periods of `period_micros` microseconds since the Unix epoch, rounded down."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, MICROS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_index(timestamp, MICROS_PER_HOUR), lit(24)).cast("int")


def month_index(day: Column) -> Column:
    """Return an index that increases by one per calendar month."""
    return year(day) * 12 + month(day)
