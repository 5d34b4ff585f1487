"""Safe parsing and casting of raw values.

Invalid values become null instead of raising an error, regardless of ANSI mode or the session time zone.
Strings are validated with a regex before casting: Spark's casts accept values that the lake does not
(`1d`, `0x1p3`, `Infinity`), and `try_cast` incurs the cost of an exception for every invalid value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    instr,
    lit,
    lower,
    octet_length,
    regexp_replace,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from playlake.functions.clock import from_utc_ntz, utc_date

# Leading and trailing characters ignored when parsing.
WHITESPACE_CHARS = " \t\r\n"

# Accepted boolean strings, in lowercase.
TRUE_VALUES = ("t", "true", "y", "yes", "1")
FALSE_VALUES = ("f", "false", "n", "no", "0")

_INTEGER = r"[+-]?[0-9]+(?:\.[0-9]*)?"
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_YEAR = r"(?!0000)[0-9]{4}"
_DATETIME_FIELD = r"[0-9]{1,2}"
_DATE = rf"{_YEAR}(?:-{_DATETIME_FIELD}(?:-{_DATETIME_FIELD}(?:[ T].*)?)?)?"
_DATE_ONLY = rf"{_YEAR}(?:-{_DATETIME_FIELD}){{0,2}}"
_DATE_HOUR_MINUTE = rf"{_YEAR}-{_DATETIME_FIELD}-{_DATETIME_FIELD}[ T]{_DATETIME_FIELD}:{_DATETIME_FIELD}"
_SECONDS = rf":{_DATETIME_FIELD}(?:\.[0-9]*)?"
_ZONE = r"Z|[+-][0-9]{2}:[0-9]{2}"


def _anchor_pattern(pattern: str) -> str:
    return rf"(?s)\A[ \t\r\n]*{pattern}[ \t\r\n]*\z"


def _ends_in_digit(text: Column) -> Column:
    return substring(text, -1, 1).between("0", "9")


def _finite_or_null(number: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(number) < float("inf"), number)


def parse_integer(text: Column, target_type: str = "int") -> Column:
    """Parse an optionally signed integer. Any fractional part is truncated, so `-3.7` becomes -3."""
    return when(
        text.rlike(_anchor_pattern(_INTEGER)),
        substring_index(text, ".", 1).try_cast(target_type),
    )


def parse_fractional(text: Column, target_type: str = "double") -> Column:
    """Parse a number with an optional sign, decimal point and exponent. Return null unless finite in `target_type`."""
    return when(
        text.rlike(_anchor_pattern(_DECIMAL)),
        _finite_or_null(text.try_cast(target_type)),
    )


def parse_boolean(text: Column) -> Column:
    """Parse a boolean by matching `TRUE_VALUES` or `FALSE_VALUES` case-insensitively."""
    normalized = lower(btrim(text, lit(WHITESPACE_CHARS)))
    return when(normalized.isin(*FALSE_VALUES), False).when(
        normalized.isin(*TRUE_VALUES), True
    )


def parse_date(text: Column) -> Column:
    """Parse `yyyy`, `yyyy-m` or `yyyy-m-d`. After a full date, any suffix starting with a space or `T` is ignored."""
    # Fast path: nearly all dates use the standard ten-character format, where the cast is as strict as the slower regex.
    is_standard_format = (
        (octet_length(text) == 10)
        & (text > "1")
        & (instr(text, "-") == 5)
        & _ends_in_digit(text)
    )
    return when(
        is_standard_format | text.rlike(_anchor_pattern(_DATE)), text.try_cast("date")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a date, or `yyyy-m-d h:m` with optional seconds and offset. Assume UTC if there is no offset."""
    minute_zone_pattern = _anchor_pattern(rf"({_DATE_HOUR_MINUTE})({_ZONE})")
    # Spark only recognises a time zone after the seconds field, so normalise every format to include both.
    return (
        when(
            text.rlike(_anchor_pattern(_DATE_HOUR_MINUTE + _SECONDS)),
            concat(btrim(text, lit(WHITESPACE_CHARS)), lit("Z")),
        )
        .when(
            text.rlike(_anchor_pattern(f"{_DATE_HOUR_MINUTE}{_SECONDS}(?:{_ZONE})")),
            text,
        )
        .when(
            text.rlike(_anchor_pattern(_DATE_HOUR_MINUTE)),
            concat(btrim(text, lit(WHITESPACE_CHARS)), lit(":00Z")),
        )
        .when(
            text.rlike(minute_zone_pattern),
            regexp_replace(text, minute_zone_pattern, "$1:00$2"),
        )
        .when(
            text.rlike(_anchor_pattern(_DATE_ONLY)),
            concat(text.try_cast("date").cast("string"), lit(" 00:00:00Z")),
        )
        .try_cast("timestamp")
    )


def read_text(text: Column, target_type: str) -> Column:
    """Parse a string column as `target_type`."""
    match target_type:
        case "string":
            return text
        case "int" | "bigint":
            return parse_integer(text, target_type)
        case "float" | "double":
            return parse_fractional(text, target_type)
        case "boolean":
            return parse_boolean(text)
        case "date":
            return parse_date(text)
        case "timestamp":
            return parse_timestamp(text)
    raise ValueError(f"text cannot be read as {target_type}")


def safe_cast(value: Column, source_type: DataType, target_type: str) -> Column:
    """Cast a column from any `source_type` to `target_type`, with the same constraints as string parsing."""
    if isinstance(source_type, StringType):
        return read_text(value, target_type)
    if target_type in ("float", "double"):
        return _finite_or_null(value.try_cast(target_type))
    if target_type == "timestamp" and isinstance(
        source_type, (TimestampNTZType, DateType)
    ):
        return from_utc_ntz(value.cast("timestamp_ntz"))
    if target_type == "date" and isinstance(source_type, TimestampType):
        return utc_date(value)
    return (
        value
        if source_type.simpleString() == target_type
        else value.try_cast(target_type)
    )
