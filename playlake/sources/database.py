"""Read the source database over JDBC or from a Parquet export of its tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from playlake.functions.clock import date_literal
from playlake.functions.reading import safe_cast
from playlake.operators.calendar import date_filter
from playlake.schemas import SESSIONS
from playlake.sources.dialects import day_sql_for

WATCH_DAY = "watch_day"
"""The column holding `watch_date` parsed as a date. Bronze is partitioned by it and preserves the raw string."""


def with_watch_day(df: DataFrame) -> DataFrame:
    """Add `WATCH_DAY`, derived from a `watch_date` column of any type."""
    return df.withColumn(
        WATCH_DAY,
        safe_cast(col("watch_date"), df.schema["watch_date"].dataType, "date"),
    )


class Position(NamedTuple):
    """A keyset pagination position in the watch history, ordered by date and then session id."""

    day: date
    session_id: int

    def passed_by(self) -> Column:
        """Return a predicate matching rows after this position, in a form that lets the source use an index."""
        day = col(WATCH_DAY)
        cursor_day = date_literal(self.day)
        return (day >= cursor_day) & (
            (day > cursor_day) | (col("session_id") > self.session_id)
        )


def slice_conditions(key: str, boundaries: Sequence[int]) -> list[str]:
    """Return disjoint SQL predicates covering all rows: one per key range, plus one for null keys."""
    predicates = []
    for lower, upper in pairwise([None, *sorted(set(boundaries)), None]):
        lower_predicate = (
            f"{key} IS NOT NULL" if lower is None else f"{key} >= {int(lower)}"
        )
        predicates.append(
            lower_predicate
            if upper is None
            else f"{lower_predicate} AND {key} < {int(upper)}"
        )
    return [*predicates, f"{key} IS NULL"]


def _day_predicate(day: str | None) -> str:
    return f"{WATCH_DAY} = CAST('{day}' AS DATE)" if day else f"{WATCH_DAY} IS NULL"


class DayCount(NamedTuple):
    """The total row count and the non-null session id count for one watch day."""

    rows: int
    keyed: int


DailyCounts = Mapping[str | None, DayCount]
"""Row counts per watch day, keyed by `yyyy-mm-dd`, or by None for rows with a null date."""


def count_rows_by_day(history_df: DataFrame) -> DailyCounts:
    """Count rows per `WATCH_DAY`. The size of the collected result is bounded by the number of dates."""
    return _collect_daily_counts(
        history_df.groupBy(WATCH_DAY).agg(F.count("*"), F.count("session_id"))
    )


def _collect_daily_counts(counts_df: DataFrame) -> DailyCounts:
    renamed_df = counts_df.toDF("day", "rows", "keyed").withColumn(
        "day", col("day").cast("string")
    )
    return {
        day: DayCount(int(row_count), int(key_count))
        for day, row_count, key_count in renamed_df.collect()
    }


class Source(ABC):
    """The interface that ingestion jobs use to read the system of record."""

    @abstractmethod
    def table(
        self, name: str, key: str | None = None, slices: int | None = None
    ) -> DataFrame:
        """Read a full table with its source schema, in about `slices` disjoint ranges of the integer column `key`.

        By default the source chooses the partitioning.
        """

    @abstractmethod
    def dated_table(
        self, name: str, key: str | None = None, slices: int | None = None
    ) -> DataFrame:
        """Read a table as `table` does and add `WATCH_DAY`. Filters on that column are evaluated by the source."""

    @abstractmethod
    def census(self) -> DailyCounts:
        """Return daily row counts for the entire watch history, from a single scan of two columns."""

    @abstractmethod
    def history(self, daily_counts: DailyCounts | None = None) -> DataFrame:
        """Read the watch history with `WATCH_DAY` in parallel, optionally limited to some days from `census`."""


@dataclass(frozen=True)
class ParquetSource(Source):
    """An export with one `<table>.parquet` file or directory per table; `tables` holds table name overrides.

    An export is a snapshot, so the history's file listing and counts are cached. Create a new source per export.
    """

    spark: SparkSession
    folder: str
    tables: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the path of an exported table."""
        return f"{self.folder}/{self.tables.get(name, name)}.parquet"

    def table(
        self, name: str, key: str | None = None, slices: int | None = None
    ) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        if slices in (None, 1):
            return df
        quantiles = [i / slices for i in range(1, slices)]
        boundaries = (
            df.agg(percentile_approx(key, quantiles, 10 * slices)).first()[0] or []
        )
        return reduce(
            DataFrame.union,
            [df.filter(predicate) for predicate in slice_conditions(key, boundaries)],
        )

    def dated_table(
        self, name: str, key: str | None = None, slices: int | None = None
    ) -> DataFrame:
        return with_watch_day(self.table(name, key, slices))

    def census(self) -> DailyCounts:
        return self._census

    def history(self, daily_counts: DailyCounts | None = None) -> DataFrame:
        covers_all_days = daily_counts is None or (
            daily_counts and daily_counts.keys() >= self._census.keys()
        )
        return (
            self._history
            if covers_all_days
            else self._history.filter(date_filter(daily_counts, WATCH_DAY))
        )

    @cached_property
    def _history(self) -> DataFrame:
        return self.dated_table(SESSIONS.name)

    @cached_property
    def _census(self) -> DailyCounts:
        return count_rows_by_day(self._history)


@dataclass(frozen=True)
class JdbcSource(Source):
    """A standard SQL database, such as PostgreSQL. Counts and filters are pushed down; full-row sorts never are.

    `properties` holds the credentials and any other Spark JDBC options. `tables` maps lake table names to database
    table names where they differ. `day_sql` parses `watch_date` as a date and defaults to the expression from
    `dialects`; an index on that expression and `session_id` makes pagination cheap. Reads use up to `connections`
    connections. Tables are partitioned by key range and the history by day, with large days also split by key range.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    tables: Mapping[str, str] = field(default_factory=dict)
    day_sql: str | None = None
    connections: int = 8

    def table(
        self, name: str, key: str | None = None, slices: int | None = None
    ) -> DataFrame:
        return self._in_slices(self.tables.get(name, name), key, slices)

    def dated_table(
        self, name: str, key: str | None = None, slices: int | None = None
    ) -> DataFrame:
        return self._in_slices(self._dated(name), key, slices)

    def census(self) -> DailyCounts:
        query = f"SELECT {WATCH_DAY}, COUNT(*) AS plays, COUNT(session_id) AS keyed FROM {self._dated(SESSIONS.name)}"
        return _collect_daily_counts(self._read(f"({query} GROUP BY {WATCH_DAY}) days"))

    def history(self, daily_counts: DailyCounts | None = None) -> DataFrame:
        daily_counts, relation = (
            self.census() if daily_counts is None else daily_counts
        ), self._dated(SESSIONS.name)
        total_rows = sum(count.rows for count in daily_counts.values())
        predicates = []
        for day, count in daily_counts.items():
            slices, day_filter = round(
                self.connections * count.rows / total_rows
            ), _day_predicate(day)
            if slices > 1:
                boundaries = self._even_cuts(
                    f"(SELECT * FROM {relation} WHERE {day_filter}) one_day",
                    SESSIONS.key,
                    slices,
                )
                predicates += [
                    f"{day_filter} AND {key_range}"
                    for key_range in slice_conditions(SESSIONS.key, boundaries)
                ]
            else:
                predicates.append(day_filter)
        return self._read(relation, predicates)

    def _dated(self, name: str) -> str:
        day_expr = self.day_sql or day_sql_for(self.url)
        return f"(SELECT plays.*, {day_expr} AS {WATCH_DAY} FROM {self.tables.get(name, name)} plays) dated"

    def _in_slices(
        self, relation: str, key: str | None, slices: int | None
    ) -> DataFrame:
        slices = slices or self.connections
        if key is None or slices == 1:
            return self._read(relation)
        return self._read(
            relation, slice_conditions(key, self._even_cuts(relation, key, slices))
        )

    def _even_cuts(self, relation: str, key: str, slices: int) -> list[int]:
        """Return key boundaries that split the table into ranges of equal row count, even if the keys are skewed.

        Each lookup starts from the previous boundary, so the total cost is one scan of the key's index.
        """
        key_count = self._read(
            f"(SELECT COUNT({key}) AS keyed FROM {relation}) counted"
        ).first()[0]
        boundaries: list[int] = []
        for _ in range(slices - 1):
            predicate = (
                f"{key} > {boundaries[-1]}" if boundaries else f"{key} IS NOT NULL"
            )
            offset_sql = f"OFFSET {int(key_count) // slices} ROWS FETCH NEXT ROW ONLY"
            row = self._read(
                f"(SELECT {key} FROM {relation} WHERE {predicate} ORDER BY {key} {offset_sql}) cut"
            ).first()
            if row is None:
                break
            boundaries.append(int(row[0]))
        return boundaries

    def _read(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        # Without a fetch size, some JDBC drivers load the entire result set into the task's memory.
        properties = {"fetchsize": "10000", **self.properties}
        df = self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )
        # Some databases fold unquoted identifiers to upper case.
        columns = [name.lower() if name.isupper() else name for name in df.columns]
        return (df.coalesce(self.connections) if predicates else df).toDF(*columns)
