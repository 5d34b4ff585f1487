"""Run a single job or report on a Parquet export of the source tables, without an existing lake.

Each package's `queries` module provides the entry points: functions that take a Spark session and the export
folder, and return the result as a DataFrame. Any output is written under `root`, which defaults to a new
folder in the session's checkpoint directory.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame

from playlake.lake import STREAM_TABLE, Lake
from playlake.runtime.parallel import run_concurrently
from playlake.runtime.scratch import new_shared_path
from playlake.schemas import MOVIES, SESSIONS, USERS
from playlake.silver.cleaning import clean_table
from playlake.silver.jobs import add_new_sessions
from playlake.sources.database import ParquetSource

# Default run dates for jobs that run on an export.
FIRST_RUN_DATE = date(2025, 3, 1)
SECOND_RUN_DATE = date(2025, 3, 2)
THIRD_RUN_DATE = date(2025, 3, 3)

NEXT_USERS_TABLE = "users_next"
"""The export's later snapshot of the users table."""


@dataclass(frozen=True)
class Export(ParquetSource):
    """A Parquet source that also returns cleaned silver rows. Pass `columns` to skip cleaning all other columns."""

    @cached_property
    def feeds(self) -> list[DataFrame]:
        """The raw watch rows from the database feed and the stream feed."""
        return run_concurrently(
            self.spark,
            lambda: self.table(SESSIONS.name),
            lambda: self.table(STREAM_TABLE),
        )

    def later(self) -> Export:
        """Return a copy of this export that reads users from the later snapshot."""
        return replace(self, tables={**self.tables, USERS.name: NEXT_USERS_TABLE})

    def titles(self, *columns: str) -> DataFrame:
        """Return the cleaned movies, one row per `movie_id`."""
        return clean_table([self.table(MOVIES.name)], MOVIES, columns)

    def accounts(self, *columns: str) -> DataFrame:
        """Return the cleaned users, one row per `user_id`."""
        return clean_table([self.table(USERS.name)], USERS, columns)

    def sessions(self, *columns: str) -> DataFrame:
        """Return the cleaned watch history from both feeds, one row per `session_id`."""
        return clean_table(self.feeds, SESSIONS, columns)

    def batch_sessions(self, *columns: str) -> DataFrame:
        """Return the cleaned sessions from the database feed only."""
        return clean_table([self.table(SESSIONS.name)], SESSIONS, columns)

    def stream_sessions(self, *columns: str) -> DataFrame:
        """Return the cleaned sessions from the stream feed only, including `started_at`."""
        return clean_table(
            [self.table(STREAM_TABLE)],
            SESSIONS,
            columns,
            extra={"started_at": "timestamp"},
        )

    def lake(self, root: str | None, *bronze_tables: str) -> Lake:
        """Create a lake that has its own catalog database and reads `bronze_tables` from this export."""
        root = root or new_shared_path(self.spark, "lake")
        database = f"gold_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
        return self.mount(Lake(self.spark, root, database), *bronze_tables)

    def mount(self, lake: Lake, *bronze_tables: str) -> Lake:
        """Return a copy of `lake` that reads `bronze_tables` from this export. Never mount a table that a load writes."""
        return replace(
            lake,
            locations={
                **lake.locations,
                **{f"bronze/{name}": self.path(name) for name in bronze_tables},
            },
        )

    def lake_with_batch_sessions(self, root: str | None) -> Lake:
        """Create a lake with both feeds in bronze and the database feed loaded into silver as of `FIRST_RUN_DATE`."""
        lake = self.lake(root, SESSIONS.name)
        add_new_sessions(lake, FIRST_RUN_DATE)
        return self.mount(lake, STREAM_TABLE)
