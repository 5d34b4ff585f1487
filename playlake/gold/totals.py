"""Persisted aggregates that back all marts, so that each run can process sessions incrementally.

Silver is normally append-only. Totals for new files are appended to the `TieredStore` without rewriting earlier
ones. Distinct user counts are not additive, so they are recomputed for the dates that have new sessions.
Any other change to silver, such as a merge, repair or compaction, triggers a full rebuild of the user and title
totals. Daily and country totals are keyed by date and are recomputed only for the dates whose files have changed.
The archive has separate totals, so its sessions are read only once, when they are archived.
"""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playlake.gold import marts
from playlake.lake import Lake
from playlake.operators.calendar import collect_distinct_dates, date_filter
from playlake.operators.dedup import deduplicate_by_max
from playlake.sources.arrivals import arrivals_since
from playlake.sources.cursor import Cursor
from playlake.sources.tables import DatePartitionedTable
from playlake.sources.tiers import Merge, TieredStore

log = logging.getLogger(__name__)


class Totals(NamedTuple):
    """Session aggregates at four grains. Key columns come first; stored country totals are also keyed by `watch_date`."""

    per_user: DataFrame
    per_title: DataFrame
    per_country: DataFrame
    per_day: DataFrame


def compute_totals(sessions: DataFrame) -> Totals:
    """Aggregate sessions by user, title, country and day. Each aggregation scans only a few columns."""
    return Totals(
        per_user=marts.aggregate_by_user(sessions),
        per_title=marts.aggregate_by_title(sessions),
        per_country=marts.country_insights(sessions, "watch_date"),
        per_day=marts.aggregate_by_day(sessions),
    )


def merge_totals(totals: DataFrame, keys: int = 1) -> DataFrame:
    """Merge partial totals by their first `keys` columns, taking the max of dates and summing other measures."""
    key_columns = totals.columns[:keys]
    measures = totals.dtypes[keys:]
    aggregates = [
        (F.max(name) if dtype == "date" else F.sum(name)).alias(name)
        for name, dtype in measures
    ]
    return totals.groupBy(key_columns).agg(*aggregates)


def _merge_daily_counts(per_day: DataFrame) -> DataFrame:
    """Keep the latest row per date. Session counts only increase, so that is the row with the highest count."""
    return deduplicate_by_max(per_day, "watch_date", by=["sessions"])


def _roll_up_country_totals(totals: Totals) -> Totals:
    return totals._replace(
        per_country=merge_totals(totals.per_country.drop("watch_date"))
    )


_MERGE_FUNCTIONS: dict[str, Merge] = {
    "per_user": merge_totals,
    "per_title": merge_totals,
    "per_country": partial(merge_totals, keys=2),
    "per_day": _merge_daily_counts,
}

_DATE_KEYED_TOTALS = ("per_country", "per_day")


def get_archive_cursor(lake: Lake) -> Cursor:
    """Return the cursor that holds the cutoff during archiving, when sessions may be in both silver and the archive."""
    return lake.cursor("archiving")


def refresh_archived_totals(lake: Lake, rebuild: bool = False) -> Totals:
    """Refresh and return the stored totals for archived sessions."""
    return _refresh_totals(lake.archive, lake.tiers("archived_totals"), rebuild)


def refresh_all_time_totals(lake: Lake, rebuild: bool = False) -> Totals:
    """Refresh the stored totals, from scratch if `rebuild` is set, and return the combined silver and archive totals."""
    if get_archive_cursor(lake).read():
        raise RuntimeError(
            "archiving has stopped halfway, so sessions would count twice; run it again first"
        )
    silver_totals = _refresh_totals(lake.sessions, lake.tiers("totals"), rebuild)
    if not lake.archive.exists():
        return _roll_up_country_totals(silver_totals)
    unioned = Totals(
        *map(
            DataFrame.unionByName, silver_totals, refresh_archived_totals(lake, rebuild)
        )
    )
    # Late-arriving sessions can land in silver after their date was archived. Recount distinct users only for those dates.
    overlap_dates = collect_distinct_dates(
        unioned.per_day.groupBy("watch_date").count().filter(col("count") > 1)
    )
    recomputed = marts.aggregate_by_day(
        lake.sessions.read_dates(overlap_dates).union(
            lake.archive.read_dates(overlap_dates)
        )
    )
    per_day = unioned.per_day.filter(~date_filter(overlap_dates)).union(recomputed)
    return _roll_up_country_totals(
        Totals(
            merge_totals(unioned.per_user),
            merge_totals(unioned.per_title),
            unioned.per_country,
            per_day,
        )
    )


def _refresh_totals(
    table: DatePartitionedTable, store: TieredStore, rebuild: bool
) -> Totals:
    metadata = {} if rebuild else store.notes()
    changes = arrivals_since(table, metadata.get("mark"))
    processed_files = dict(metadata.get("dates", []))
    sessions = table.read()
    new_sessions = changes.among(sessions)
    totals = compute_totals(new_sessions)._asdict()

    def read_stored(name: str) -> DataFrame:
        return store.read(name, totals[name], _MERGE_FUNCTIONS[name])

    if changes.whole:
        reused = {}
        if unchanged_dates := [
            day for day, files in changes.dates if processed_files.get(day) == files
        ]:
            is_unchanged = date_filter(unchanged_dates)
            updates = compute_totals(new_sessions.filter(~is_unchanged))._asdict()
            reused = {
                name: read_stored(name).filter(is_unchanged).unionByName(updates[name])
                for name in _DATE_KEYED_TOTALS
            }
        store.replace(totals | reused, mark=changes.mark, dates=changes.dates)
        log.info("totals built from all sessions")
    elif changes.anything:
        recomputed = marts.aggregate_by_day(
            sessions.filter(date_filter(collect_distinct_dates(new_sessions)))
        )
        # Totals stored without date metadata cannot be split by date later, even after further appends.
        store.add(
            totals | {"per_day": recomputed},
            _MERGE_FUNCTIONS,
            mark=changes.mark,
            dates=changes.dates if processed_files else [],
        )
        log.info("totals advanced by the new sessions")
    return Totals(*map(read_stored, totals))
