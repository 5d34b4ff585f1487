"""Date utilities: collect distinct dates, filter by date, and fill in missing days in reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, expr, lit

from playlake.functions.clock import date_literal

Dates = Sequence[str | None]
"""Dates formatted as `yyyy-mm-dd`; None represents rows with a null date."""


def collect_distinct_dates(
    df: DataFrame, column: str = "watch_date"
) -> list[str | None]:
    """Collect the distinct dates in a column. The result size is bounded by the date range, not the row count."""
    return [
        day
        for (day,) in df.select(column)
        .distinct()
        .select(col(column).cast("string"))
        .collect()
    ]


def date_filter(dates: Iterable[str | None], column: str = "watch_date") -> Column:
    """Build a predicate that matches the given dates, supports partition pruning, and never evaluates to null."""
    date_set = set(dates)
    literals = ", ".join(f"DATE'{day}'" for day in sorted(date_set - {None}))
    if not literals:
        return col(column).isNull() if date_set else lit(False)
    return coalesce(expr(f"`{column}` IN ({literals})"), lit(None in date_set))


def fill_missing_days(
    daily_counts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return counts for every `day` from `start_date` to `end_date` inclusive, filling missing days with 0."""
    offsets = daily_counts.sparkSession.range(
        0, (end_date - start_date).days + 1, numPartitions=1
    )
    date_spine = offsets.select(
        date_add(date_literal(start_date), col("id").cast("int")).alias("day")
    )
    return date_spine.join(daily_counts, "day", "left").fillna(0)


def combine_by_date(*daily_dfs: DataFrame) -> DataFrame:
    """Merge DataFrames with one row per `watch_date`, keeping all columns and dates, including the null date."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), daily_dfs
    )
    return unioned.groupBy("watch_date").agg(
        *[F.max(name).alias(name) for name in unioned.columns[1:]]
    )
