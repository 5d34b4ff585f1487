"""Incremental refreshes of individual marts, given a batch of new sessions or an ingestion date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playlake.functions.clock import date_literal
from playlake.gold import marts
from playlake.gold.jobs import publish
from playlake.gold.totals import merge_totals
from playlake.lake import Lake
from playlake.operators.calendar import Dates, collect_distinct_dates, date_filter
from playlake.runtime.scratch import scratch_scope, materialize
from playlake.sources.tables import Table

DAILY_MARTS = {
    "daily_active_users": marts.daily_active_users,
    "peak_hours": marts.peak_hours,
}

RUNNING_ENGAGEMENT_TABLE = "user_engagement_running"

ENGAGEMENT_COLUMNS = (
    "user_id",
    "sessions",
    "total_watch_minutes",
    "avg_session_minutes",
    "last_watch_date",
)


def refresh_engagement(lake: Lake, new_sessions: DataFrame, batch: int) -> Table:
    """Merge a batch of new sessions into the running engagement mart, publish it, and return the table.

    Batch numbers must increase. A batch at or below the stored number is skipped, which makes retries idempotent.
    Besides the mart columns, the table stores `timed_sessions`, needed to update the average incrementally, and the
    latest `batch` number, so that it is committed in the same write as the data.
    """
    mart = lake.warehouse.table(RUNNING_ENGAGEMENT_TABLE)
    per_user = marts.aggregate_by_user(new_sessions)
    totals = per_user.withColumn("new_sessions", col("sessions"))
    if mart.exists():
        existing = mart.read()
        if not existing.filter(col("batch") >= batch).isEmpty():
            return mart
        totals = merge_totals(totals.union(existing.select(*per_user.columns, lit(0))))
    with_batch = totals.withColumn("batch", lit(batch).cast("bigint"))
    engagement = marts.user_engagement(
        with_batch, "new_sessions", "timed_sessions", "batch"
    )
    lake.warehouse.publish(RUNNING_ENGAGEMENT_TABLE, engagement)
    return mart


def refresh_daily(lake: Lake, ingested_since: date) -> Dates:
    """Recompute the daily marts for dates with sessions ingested on or after `ingested_since`, and return those dates.

    The affected dates are derived from silver, so a failed refresh is safe to retry. Parquet statistics let
    that scan skip files from earlier runs. If either mart does not exist yet, all dates are computed.
    """
    sessions = lake.sessions.read()
    warehouse = lake.warehouse
    existing = {
        name: warehouse.table(name).read()
        for name in DAILY_MARTS
        if warehouse.table(name).exists()
    }
    is_recent = col("ingestion_date") >= date_literal(ingested_since)
    all_sessions = sessions.union(lake.archive.read())
    dates = collect_distinct_dates(
        sessions.filter(is_recent)
        if len(existing) == len(DAILY_MARTS)
        else all_sessions
    )
    with scratch_scope(lake.spark):
        per_day = materialize(
            marts.aggregate_by_day(all_sessions.filter(date_filter(dates)))
        )
        updates = {
            name: build_mart(per_day) for name, build_mart in DAILY_MARTS.items()
        }
        merged = {
            name: df.filter(~date_filter(dates)).unionByName(updates[name])
            for name, df in existing.items()
        }
        publish(lake, **{**updates, **merged})
    return dates
