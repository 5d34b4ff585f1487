"""Paginated incremental loads of the watch history, using an offset or keyset cursor.

Bronze is partitioned as `run=<n>/watch_day=<date>`. A run writes its page before saving the cursor. If it
fails in between, the next run reuses the run number and overwrites the same partition, so no rows are lost
or duplicated.

Each call counts the source once and reads the required days once, regardless of how many pages it loads.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playlake.functions.clock import date_literal
from playlake.lake import Lake
from playlake.operators.calendar import Dates, date_filter
from playlake.operators.paging import Pager, get_page_slices, sort_dates
from playlake.runtime.files import list_children
from playlake.runtime.scratch import scratch_path, scratch_scope
from playlake.schemas import SESSIONS
from playlake.sources.cursor import Cursor
from playlake.sources.database import (
    WATCH_DAY,
    DailyCounts,
    Position,
    Source,
    count_rows_by_day,
    with_watch_day,
)
from playlake.sources.tables import (
    DatePartitionedTable,
    partitioned_writer,
    date_folder,
    empty_folders,
)

log = logging.getLogger(__name__)

PAGE_SIZE = 10_000

UNLIMITED_PAGE_SIZE = 2**62
"""A page size large enough to load any backlog in a single parallel run."""

CursorState = dict[str, Any]


class SourceChangedError(RuntimeError):
    """Previously loaded rows were updated or deleted in the source, which an append-only load cannot reconcile."""


@dataclass(frozen=True, kw_only=True)
class PagedLoad(ABC):
    """Base class for loads that use offset or keyset pagination."""

    source: Source
    lake: Lake
    page_size: int = PAGE_SIZE

    def __post_init__(self) -> None:
        if self.page_size < 1:
            raise ValueError("a page holds at least one row")

    @property
    def cursor(self) -> Cursor:
        """The cursor that persists the load state."""
        return self.lake.cursor(SESSIONS.name)

    def loaded(self) -> DataFrame:
        """Read the bronze table: the source columns, `WATCH_DAY`, and the `run` that loaded each row."""
        schema = {**dict(self.source.history({}).dtypes), "run": "int"}
        return self.lake.dated_table("bronze", SESSIONS.name, schema, WATCH_DAY).read()

    def accounted_for(self) -> DataFrame:
        """Return the source rows loaded or rejected by completed runs, with `WATCH_DAY`."""
        loaded_df = self._loaded_by(self.cursor.read().get("run", 0))
        rejects = self.lake.table("rejects", SESSIONS.name)
        return (
            loaded_df.unionByName(with_watch_day(rejects.read()))
            if rejects.exists()
            else loaded_df
        )

    def write_page(self) -> CursorState | None:
        """Write the next page and return the cursor state to save. If no rows remain, write nothing and return None."""
        with scratch_scope(self.lake.spark):
            return next(self._pages(self.page_size), None)

    def run(self, pages: int | None = 1) -> int:
        """Load up to `pages` pages, or all remaining pages if None, and return the number loaded."""
        pages_loaded = 0
        with scratch_scope(self.lake.spark):
            for state in islice(
                self._pages(
                    UNLIMITED_PAGE_SIZE if pages is None else pages * self.page_size
                ),
                pages,
            ):
                self.cursor.save(**state)
                log.info("bronze watch history has run %d", state["run"])
                pages_loaded += 1
        return pages_loaded

    @abstractmethod
    def _pages(self, num_rows: int) -> Iterator[CursorState]:
        """Write roughly the next `num_rows` rows in pages, yielding the cursor state to save after each page."""

    def _loaded_by(self, run: int) -> DataFrame:
        return self.loaded().filter(col("run") <= run).drop("run")

    def _staged(self, df: DataFrame) -> DataFrame:
        """Stage a single read of the source, partitioned by day so that each page scans only its own partitions."""
        table = DatePartitionedTable(
            self.lake.spark, scratch_path(self.lake.spark), dict(df.dtypes), WATCH_DAY
        )
        table.overwrite(df)
        return table.read()

    def _write(self, df: DataFrame, run: int, replace_all: bool = False) -> None:
        table_path = self.lake.path("bronze", SESSIONS.name)
        if replace_all:
            partitioned_writer(df.withColumn("run", lit(run)), "run", WATCH_DAY).mode(
                "overwrite"
            ).parquet(table_path)
        else:
            partitioned_writer(df, WATCH_DAY).mode("overwrite").parquet(
                f"{table_path}/run={run}"
            )


@dataclass(frozen=True, kw_only=True)
class OffsetLoad(PagedLoad):
    """Loads the history with offset pagination, ordered by date and then by every column.

    New source rows can sort before the offset: late-arriving rows do, as do all rows once null or far-future dates
    are loaded. The cursor therefore also stores the row count of each day it has `reached`. If any count has grown,
    the next page holds all rows of those days missing from bronze, regardless of page size, which realigns the offset.
    """

    def offset(self) -> int:
        """Return the number of rows loaded so far."""
        return self._saved()["offset"]

    def backfill(self, slices: int | None = None) -> None:
        """Overwrite bronze with the full history, read in parallel slices. Offset and keyset loads can resume from it."""
        history_df = self.source.dated_table(SESSIONS.name, SESSIONS.key, slices)
        if history_df.isEmpty():
            return
        # Reset the cursor first, so that a failed overwrite cannot leave an offset that counts deleted rows.
        self.cursor.save()
        self._write(history_df, run=1, replace_all=True)
        self.cursor.save(**_build_offset_state(1, count_rows_by_day(self.loaded())))

    def reload(self, days: Dates, daily_counts: DailyCounts) -> None:
        """Replace `days` in bronze with the current source rows. All other days in `daily_counts` must be fully loaded."""
        spark = self.lake.spark
        table_path = self.lake.path("bronze", SESSIONS.name)
        run = self._saved()["run"] + 1
        source_df = self.source.history(_filter_days(daily_counts, days))
        self._write(source_df, run, replace_all=run == 1)
        partitions = {date_folder(WATCH_DAY, day) for day in days}
        previous_run_paths = (
            f"{table_path}/run={previous_run}" for previous_run in range(1, run)
        )
        stale_paths = [
            f"{path}/{name}"
            for path in previous_run_paths
            for name in partitions & set(list_children(spark, path))
        ]
        empty_folders(spark, stale_paths, dict(source_df.drop(WATCH_DAY).dtypes))
        self.cursor.save(**_build_offset_state(run, daily_counts))

    def _saved(self) -> CursorState:
        state = self.cursor.read() or _build_offset_state(0, {})
        if "offset" not in state:
            raise ValueError(
                "the saved cursor has no offset; it belongs to another kind of load"
            )
        return state

    def _pages(self, num_rows: int) -> Iterator[CursorState]:
        state = self._saved()
        daily_counts = self.source.census()
        if updated_state := self._complete_grown_days(state, daily_counts):
            state = updated_state
            yield state

        offset, run = state["offset"], state["run"]
        day_slices = get_page_slices(_get_row_counts(daily_counts), offset, num_rows)
        days = _filter_days(daily_counts, (s.day for s in day_slices))
        end = offset + sum(s.stop - s.start for s in day_slices)
        history_df = self.source.history(days)
        if end - offset > self.page_size:
            history_df = self._staged(history_df)
        pager = Pager(history_df, WATCH_DAY, per_date=_get_row_counts(daily_counts))
        while offset < end:
            page = pager.page(offset, self.page_size)
            run = run + 1
            self._write(page.rows, run, replace_all=offset == 0)
            offset += page.size
            yield _build_offset_state(run, daily_counts, offset)

    def _reached(self, state: CursorState) -> dict[str | None, int]:
        """Return the saved row count of each day up to the offset, or count bronze if the cursor has no counts."""
        if "reached" in state:
            return dict(state["reached"])
        return _get_row_counts(count_rows_by_day(self._loaded_by(state["run"])))

    def _complete_grown_days(
        self, state: CursorState, daily_counts: DailyCounts
    ) -> CursorState | None:
        """If days up to the offset have new source rows, write their rows missing from bronze as the next run."""
        saved_counts = self._reached(state)
        source_counts = _get_row_counts(daily_counts)
        days = sort_dates({*saved_counts, *source_counts})
        covered_days = (
            days[: days.index(sort_dates(saved_counts)[-1]) + 1] if saved_counts else []
        )
        if not (
            changed_days := [
                day
                for day in covered_days
                if saved_counts.get(day) != source_counts.get(day)
            ]
        ):
            return None

        source_df = self._staged(
            self.source.history(_filter_days(daily_counts, changed_days))
        )
        loaded_df = self._loaded_by(state["run"]).filter(
            date_filter(changed_days, WATCH_DAY)
        )
        if not loaded_df.exceptAll(source_df).isEmpty():
            raise SourceChangedError(
                f"loaded rows have changed or vanished on some of {len(changed_days)} days; resync the lake"
            )
        self._write(source_df.exceptAll(loaded_df), state["run"] + 1)
        last_day_remaining = (
            0
            if covered_days[-1] in changed_days
            else sum(saved_counts.values()) - state["offset"]
        )
        return _build_offset_state(
            state["run"] + 1,
            daily_counts,
            sum(source_counts.get(day, 0) for day in covered_days) - last_day_remaining,
        )


@dataclass(frozen=True, kw_only=True)
class KeysetLoad(PagedLoad):
    """Loads the history with keyset pagination on date and session id, so inserts cannot shift the cursor.

    Rows that share a position stay in one page, so a page may exceed `page_size`. Rows dated after `run_date` are
    deferred: loading one would advance the cursor past rows that have yet to arrive. Rows with a null date or
    session id are rejected. It can resume from an `OffsetLoad` cursor without reloading any existing rows.
    """

    run_date: date

    def position(self) -> Position | None:
        """Return the high-water mark: the greatest position loaded so far."""
        return _parse_position(self.cursor.read())

    def _pages(self, num_rows: int) -> Iterator[CursorState]:
        state = self._saved()
        daily_counts = self.source.census()
        self._set_aside_unplaced(state, daily_counts)

        watermark = _parse_position(state)
        first_day = watermark.day.isoformat() if watermark else ""
        last_day = self.run_date.isoformat()
        pending_counts = {
            day: count.keyed
            for day, count in daily_counts.items()
            if day and first_day < day <= last_day
        }
        days = _filter_days(
            daily_counts,
            [
                *([first_day] if first_day <= last_day else []),
                *(s.day for s in get_page_slices(pending_counts, 0, num_rows)),
            ],
        )
        pending_df = self._not_inherited(days, state).filter(
            col("session_id").isNotNull()
        )
        pending_df = self._staged(
            pending_df.filter(watermark.passed_by()) if watermark else pending_df
        )

        positions = Pager(pending_df.select(WATCH_DAY, "session_id"), WATCH_DAY)
        for start in range(0, positions.total, self.page_size):
            end = Position(
                *positions.page(
                    min(start + self.page_size, positions.total) - 1, 1
                ).rows.first()
            )
            if end != watermark:
                page_df = pending_df.filter(
                    (col(WATCH_DAY) <= date_literal(end.day)) & ~end.passed_by()
                )
                state = {
                    **state,
                    "run": state["run"] + 1,
                    "position": [end.day.isoformat(), end.session_id],
                }
                self._write(
                    page_df.filter(watermark.passed_by()) if watermark else page_df,
                    state["run"],
                )
                watermark = end
                yield state

    def _saved(self) -> CursorState:
        state = self.cursor.read() or {"run": 0}
        if "offset" not in state:
            return state
        # The last eligible day may be only partially loaded, so reread it from the start.
        loaded_days = list(count_rows_by_day(self._loaded_by(state["run"])))
        eligible_days = [
            day for day in loaded_days if day and day <= self.run_date.isoformat()
        ]
        position = [max(eligible_days), -(2**63)] if eligible_days else None
        return {
            "run": state["run"],
            "position": position,
            "inherited": {"run": state["run"], "days": loaded_days},
        }

    def _not_inherited(self, days: DailyCounts, state: CursorState) -> DataFrame:
        source_df = self.source.history(days)
        inherited = state.get("inherited", {"days": []})
        if overlapping_days := days.keys() & inherited["days"]:
            return source_df.exceptAll(
                self._loaded_by(inherited["run"]).filter(
                    date_filter(overlapping_days, WATCH_DAY)
                )
            )
        return source_df

    def _set_aside_unplaced(
        self, state: CursorState, daily_counts: DailyCounts
    ) -> None:
        """Sync rows with a null date or session id to the rejects table, reading only days whose count has changed."""
        reject_counts = {
            day: count.rows - (count.keyed if day else 0)
            for day, count in daily_counts.items()
        }
        cursor = self.lake.cursor(f"{SESSIONS.name}_rejects")
        rejects = self.lake.table("rejects", SESSIONS.name)
        saved_counts = dict(cursor.read().get("counts", []))
        if changed_days := [
            day
            for day in {*reject_counts, *saved_counts}
            if reject_counts.get(day, 0) != saved_counts.get(day, 0)
        ]:
            rejected_df = self._not_inherited(
                _filter_days(daily_counts, changed_days), state
            )
            rejected_df = rejected_df.filter(
                col(WATCH_DAY).isNull() | col("session_id").isNull()
            )
            if rejects.exists():
                rejected_df = rejected_df.unionByName(
                    with_watch_day(rejects.read()).filter(
                        ~date_filter(changed_days, WATCH_DAY)
                    )
                )
            rejects.overwrite(rejected_df.drop(WATCH_DAY))
            cursor.save(
                counts=[(day, count) for day, count in reject_counts.items() if count]
            )


def _get_row_counts(daily_counts: DailyCounts) -> dict[str | None, int]:
    return {day: count.rows for day, count in daily_counts.items()}


def _filter_days(daily_counts: DailyCounts, days: Iterable[str | None]) -> DailyCounts:
    return {day: daily_counts[day] for day in days if day in daily_counts}


def _build_offset_state(
    run: int, daily_counts: DailyCounts, offset: int = UNLIMITED_PAGE_SIZE
) -> CursorState:
    """Build the `OffsetLoad` cursor state after loading the first `offset` rows of a source with these daily counts."""
    day_slices = get_page_slices(_get_row_counts(daily_counts), 0, offset)
    return {
        "run": run,
        "offset": sum(s.stop for s in day_slices),
        "reached": [(s.day, s.rows) for s in day_slices],
    }


def _parse_position(state: CursorState) -> Position | None:
    position = state.get("position")
    return Position(date.fromisoformat(position[0]), position[1]) if position else None
