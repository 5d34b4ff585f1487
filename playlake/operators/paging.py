"""Date-ordered pagination (`ORDER BY ... OFFSET ... LIMIT ...`) without a global sort.

Spark's built-in offset and limit send every row up to the end of the page through a single task. Instead,
per-date row counts identify the dates that fall entirely within the page, which need no sorting. Only the
one or two dates at the page boundaries have to be sorted.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from playlake.operators.calendar import date_filter
from playlake.operators.ordered import ascending_nulls_last, with_exclusive_prefix_sum
from playlake.operators.ranges import ROWS_PER_TASK, repeat_rows


class Page(NamedTuple):
    """A page of consecutive rows and its row count."""

    rows: DataFrame
    size: int


class DateSlice(NamedTuple):
    """The row range `[start, stop)` of one date that falls within a page. `rows` is the date's total row count."""

    day: str | None
    rows: int
    start: int
    stop: int

    @property
    def whole(self) -> bool:
        """Whether the page contains every row for this date."""
        return self.stop - self.start == self.rows


def sort_dates(dates: Iterable[str | None]) -> list[str | None]:
    """Sort dates in ascending order, with None last."""
    return sorted(dates, key=lambda day: (day is None, day))


def get_page_slices(
    rows_per_date: Mapping[str | None, int], offset: int, size: int
) -> list[DateSlice]:
    """Return the date slices covering `size` rows starting at `offset`, in date order with the null date last."""
    slices, preceding_rows = [], 0
    for day in sort_dates(rows_per_date):
        count = rows_per_date[day]
        start = max(offset - preceding_rows, 0)
        stop = min(offset + size - preceding_rows, count)
        if start < stop:
            slices.append(DateSlice(day, count, start, stop))
        preceding_rows += count
    return slices


class Pager:
    """Paginates a table ordered by `date_column` and then the remaining columns, ascending with nulls last.

    Each task sorts or replicates at most roughly `per_task` rows of a date. Row counts per date are computed unless
    supplied in `per_date`.
    """

    def __init__(
        self,
        rows: DataFrame,
        date_column: str,
        per_task: int = ROWS_PER_TASK,
        per_date: Mapping[str | None, int] | None = None,
    ) -> None:
        self._rows = rows
        self._date = date_column
        self._per_task = per_task
        self._others = rows.drop(date_column).columns
        # Safe to collect: the result size is bounded by the date range, not the row count.
        counts = (
            rows.groupBy(date_column)
            .count()
            .select(col(date_column).cast("string"), "count")
        )
        self._per_date = dict(counts.collect()) if per_date is None else per_date
        self.total = sum(self._per_date.values())

    def page(self, offset: int, size: int) -> Page:
        """Return up to `size` rows starting at `offset`."""
        slices = get_page_slices(self._per_date, offset, size)
        full_slices = [s for s in slices if s.whole]
        partial_slices = [s for s in slices if not s.whole]
        if not partial_slices:
            rows = self._on(full_slices)
        elif sum(s.rows for s in slices) <= self._per_task:
            # Sorting a few extra dates is cheaper than reading them in a second scan.
            rows = self._trim_by_date(slices)
        elif max(s.rows for s in partial_slices) <= self._per_task:
            rows = self._on(full_slices).unionByName(self._trim_by_date(partial_slices))
        else:
            rows = self._on(full_slices).unionByName(
                self._trim_in_slices(partial_slices)
            )
        return Page(rows, sum(s.stop - s.start for s in slices))

    def _on(self, slices: Sequence[DateSlice]) -> DataFrame:
        return self._rows.filter(date_filter([s.day for s in slices], self._date))

    def _trim_by_date(self, slices: Sequence[DateSlice]) -> DataFrame:
        """Return the rows within `slices` when each date is small enough to sort in a single task."""
        first = slices[0]
        last = slices[-1]
        position = col("_place")
        before_page = date_filter([first.day], self._date) & (position <= first.start)
        after_page = date_filter([last.day], self._date) & (position > last.stop)
        row_number = F.row_number().over(
            Window.partitionBy(self._date).orderBy(*ascending_nulls_last(self._others))
        )
        return (
            self._on(slices)
            .withColumn("_place", row_number)
            .filter(~before_page & ~after_page)
            .drop("_place")
        )

    def _trim_in_slices(self, slices: Sequence[DateSlice]) -> DataFrame:
        """Return the rows within `slices` for dates of any size.

        Range partitioning cannot split identical rows, so duplicates are collapsed into one row with a count,
        assigned an offset, and expanded again in chunks.
        """
        sort_cols = [self._date, *self._others]
        row_counts = (
            self._on(slices).groupBy(*sort_cols).agg(F.count("*").alias("_copies"))
        )
        # Offsets cover only the selected dates and ignore any dates between them.
        start = slices[0].start
        stop = sum(s.rows for s in slices[:-1]) + slices[-1].stop
        num_copies = least(col("_before") + col("_copies"), lit(stop)) - greatest(
            "_before", lit(start)
        )
        with_offsets = with_exclusive_prefix_sum(
            row_counts, sort_cols, "_copies", "_before"
        )
        return repeat_rows(
            with_offsets, "_before", num_copies, "_copy", self._per_task
        ).select(*self._rows.columns)
