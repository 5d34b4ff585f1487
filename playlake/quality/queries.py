"""Data quality reports that run against an export. See `playlake.export`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playlake.bronze.incremental import UNLIMITED_PAGE_SIZE, KeysetLoad
from playlake.export import FIRST_RUN_DATE, Export
from playlake.lake import STREAM_TABLE
from playlake.quality import reports
from playlake.quality.quarantine import quarantine
from playlake.schemas import MOVIES, SESSIONS, USERS


def cast_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values in each source column that become null when cast to their silver type."""
    export = Export(spark, folder)
    return reports.count_cast_failures(
        {entity.name: export.table(entity.name) for entity in (MOVIES, USERS, SESSIONS)}
    )


def quarantine_sessions(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Quarantine watch rows with missing keys or out-of-range values, and return them with their reasons."""
    return quarantine(Export(spark, folder).lake(root, SESSIONS.name, STREAM_TABLE))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the duplicate keys in each raw table and whether their rows conflict."""
    export = Export(spark, folder)
    return reports.find_duplicate_keys(
        {name: export.table(name) for name in reports.ENTITIES}
    )


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Report movie and user IDs used by sessions but missing from silver, with the activity an inner join would drop."""
    export = Export(spark, folder)
    sessions = export.sessions(
        "user_id", "movie_id", "watch_date", "watch_duration_minutes"
    )
    return reports.find_orphan_keys(
        sessions, export.titles("movie_id"), export.accounts("user_id")
    )


def batch_stream_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the batch and stream feeds by day, reporting missing and mismatched sessions."""
    export = Export(spark, folder)
    return reports.reconcile_feeds(export.batch_sessions(), export.stream_sessions())


def arrival_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how many days late play reports arrive, to help choose lookback windows and watermarks."""
    return reports.summarize_arrival_delays(Export(spark, folder).table(STREAM_TABLE))


def bronze_load_audit(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    run_date: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Load all history due by `run_date`, then compare bronze and its rejected rows with the source by day."""
    export = Export(spark, folder)
    load = KeysetLoad(
        source=export,
        lake=export.lake(root),
        page_size=UNLIMITED_PAGE_SIZE,
        run_date=run_date,
    )
    load.run()
    return reports.audit_load(export.history(), load.accounted_for())


def silver_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column of the three silver tables: null count, distinct count and most frequent value's share."""
    export = Export(spark, folder)
    tables = {
        MOVIES.name: export.titles(),
        USERS.name: export.accounts(),
        SESSIONS.name: export.sessions(),
    }
    return reports.profile_columns(tables)
