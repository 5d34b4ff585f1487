"""Full load of the users and movies tables, overwriting their previous snapshots."""

from __future__ import annotations

import logging

from playlake.lake import Lake
from playlake.runtime.parallel import run_concurrently
from playlake.schemas import MOVIES, USERS
from playlake.sources.database import Source

log = logging.getLogger(__name__)


def load_users(source: Source, lake: Lake, slices: int | None = None) -> None:
    """Load the users table into bronze, partitioning the read into `slices` id ranges."""
    lake.table("bronze", USERS.name).overwrite(
        source.table(USERS.name, USERS.key, slices)
    )
    log.info("bronze users replaced")


def load_movies(source: Source, lake: Lake, slices: int | None = None) -> None:
    """Archive the movies extract in the raw zone, then load it from there into bronze."""
    raw_table = lake.table("raw", MOVIES.name)
    raw_table.overwrite(source.table(MOVIES.name, MOVIES.key, slices))
    lake.table("bronze", MOVIES.name).overwrite(raw_table.read())
    log.info("raw and bronze movies replaced")


def full_load(source: Source, lake: Lake, slices: int | None = None) -> None:
    """Load users and movies concurrently.

    The load is idempotent. If either source table cannot be read, it fails and keeps that table's previous snapshot.
    """
    run_concurrently(
        lake.spark,
        lambda: load_users(source, lake, slices),
        lambda: load_movies(source, lake, slices),
    )
