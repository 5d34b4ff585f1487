"""Data retention: move old sessions from silver to the archive while keeping the all-time marts complete."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from playlake.functions.clock import date_literal
from playlake.gold.jobs import read_daily_marts
from playlake.gold.totals import refresh_archived_totals, get_archive_cursor
from playlake.lake import Lake
from playlake.operators.calendar import Dates, collect_distinct_dates, combine_by_date
from playlake.operators.joins import null_safe_anti_join
from playlake.schemas import SESSIONS

log = logging.getLogger(__name__)


def archive_sessions(lake: Lake, cutoff_date: date) -> Dates:
    """Move sessions dated before `cutoff_date` to the archive and return their dates. Idempotent and restartable.

    Sessions with a null date stay in silver, and files for retained dates are untouched. Later writes to silver
    exclude archived sessions, and the marts continue to count them through the totals persisted here.
    """
    dates = copy_to_archive(lake, cutoff_date)
    lake.sessions.rewrite(dates, lake.sessions.read_dates([]))
    if get_archive_cursor(lake).read():
        refresh_archived_totals(lake)
        get_archive_cursor(lake).save()
    log.info("archived %d dates", len(dates))
    return dates


def copy_to_archive(lake: Lake, cutoff_date: date) -> Dates:
    """Append expired sessions that are not yet archived, leaving silver unchanged. First step of `archive_sessions`.

    Sessions copied by an interrupted run are also included, even if that run used a later cutoff.
    """
    lake.sessions.finish_rewrite()
    effective_cutoff = max(
        cutoff_date.isoformat(), get_archive_cursor(lake).read().get("cut_off", "")
    )
    if dates := collect_distinct_dates(
        lake.sessions.read().filter(col("watch_date") < date_literal(effective_cutoff))
    ):
        get_archive_cursor(lake).save(cut_off=effective_cutoff)
        expired = lake.sessions.read_dates(dates)
        archived = lake.archive.read_dates(dates)
        lake.archive.append(null_safe_anti_join(expired, archived, [SESSIONS.key]))
    return dates


def retention_report(lake: Lake) -> DataFrame:
    """Return silver and archive row counts per date, alongside the daily mart metrics."""
    tables = {"silver_rows": lake.sessions, "archived_rows": lake.archive}
    counts = [
        table.read().groupBy("watch_date").agg(count("*").alias(name))
        for name, table in tables.items()
    ]
    return combine_by_date(*counts, *read_daily_marts(lake)).fillna(0, list(tables))
