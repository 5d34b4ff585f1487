"""String cleaning functions. Unless noted, trimming removes only plain spaces, not tabs or non-breaking spaces."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    initcap,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)


def quote_identifier(name: str) -> str:
    """Quote a column name so that any dots or backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def trim_spaces(text: Column) -> Column:
    """Trim leading and trailing spaces, preserving case."""
    return trim(text)


def lower_case(text: Column) -> Column:
    """Trim spaces and convert to lowercase."""
    return lower(trim(text))


def title_case(text: Column) -> Column:
    """Trim spaces and capitalise each space-separated word: `ultra-hd 4K` becomes `Ultra-hd 4k`."""
    return initcap(trim(text))


def normalize_label(label: Column) -> Column:
    """Lowercase a label and trim all surrounding whitespace so that variants match. Return null if the result is empty."""
    return empty_to_null(lower(btrim(label, lit(" \t\r\n\N{NO-BREAK SPACE}"))))


def extract_digits(text: Column) -> Column:
    """Return the ASCII digits in a string, or null if there are none."""
    return empty_to_null(regexp_replace(text, "[^0-9]", ""))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, comma-separated in the given order, or an empty string if none match."""
    return concat_ws(
        ",", *[when(condition, label) for label, condition in conditions.items()]
    )
