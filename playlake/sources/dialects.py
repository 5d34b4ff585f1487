"""Dialect-specific SQL for parsing `watch_date` strings as dates.

This is the only database-specific logic. Sorting is done in Spark, so database collation has no effect.
"""

from __future__ import annotations

# Captures year, month and day using the lake's parsing rules: see `functions.reading.parse_date`.
_DATE_PATTERN = r"(?s)^[ \t\r\n]*([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?[ \t\r\n]*$"

STANDARD_DAY_SQL = "CAST(watch_date AS DATE)"
"""For dates or well-formed strings. Standard SQL has no safe cast, so a malformed value fails the load."""


def postgres_day_sql() -> str:
    """Return a PostgreSQL expression that follows the lake's parsing rules, yielding null for invalid dates."""
    text = "CAST(watch_date AS VARCHAR)"
    year, month, day = (
        f"CAST(COALESCE(NULLIF(regexp_replace({text}, '{_DATE_PATTERN}', '\\{group}'), ''), '1') AS INTEGER)"
        for group in (1, 2, 3)
    )
    # Adding days to the first of the month cannot fail; an out-of-range day rolls over into another month.
    date_expr = f"(make_date({year}, {month}, 1) + ({day} - 1))"
    day_check = f"CASE WHEN EXTRACT(DAY FROM {date_expr}) = {day} THEN {date_expr} END"
    year_month_check = (
        f"CASE WHEN {year} > 0 AND {month} BETWEEN 1 AND 12 THEN {day_check} END"
    )
    return f"CASE WHEN {text} ~ '{_DATE_PATTERN}' THEN {year_month_check} END"


def day_sql_for(url: str) -> str:
    """Return the date parsing expression for the dialect of a JDBC URL."""
    return (
        postgres_day_sql() if url.startswith("jdbc:postgresql:") else STANDARD_DAY_SQL
    )
