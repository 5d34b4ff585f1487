"""Entry points that run the silver jobs using an export as the bronze layer. See `playlake.export`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from playlake.bronze.full_load import load_users
from playlake.export import (
    FIRST_RUN_DATE,
    NEXT_USERS_TABLE,
    SECOND_RUN_DATE,
    THIRD_RUN_DATE,
    Export,
)
from playlake.lake import STREAM_TABLE
from playlake.operators.joins import split_by_keys
from playlake.runtime.scratch import materialize
from playlake.schemas import MOVIES, SESSION, SESSIONS, USERS
from playlake.silver.cleaning import align_sources
from playlake.silver.history import record_accounts
from playlake.silver.jobs import (
    add_new_sessions,
    build_silver,
    rebuild_table,
    recompute_dates,
    silver_summary,
    read_watch_sources,
)
from playlake.silver.maintenance import detach_users
from playlake.silver.merging import snapshot_changes, upsert_accounts, upsert_sessions


def clean_movies(
    spark: SparkSession,
    export_dir: str,
    root: str | None = None,
    run_date: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Build and return silver movies: typed, trimmed and deduplicated by movie."""
    lake = Export(spark, export_dir).lake(root, MOVIES.name)
    rebuild_table(lake, MOVIES, run_date)
    return lake.table("silver", MOVIES.name).read()


def clean_users(
    spark: SparkSession,
    export_dir: str,
    root: str | None = None,
    run_date: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Build and return silver users: typed, normalized and deduplicated by user."""
    lake = Export(spark, export_dir).lake(root, USERS.name)
    rebuild_table(lake, USERS, run_date)
    return lake.table("silver", USERS.name).read()


def clean_watch_history(
    spark: SparkSession,
    export_dir: str,
    root: str | None = None,
    run_date: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Build and return the silver watch history from both feeds: typed, normalized and deduplicated by session."""
    lake = Export(spark, export_dir).lake(root, SESSIONS.name, STREAM_TABLE)
    add_new_sessions(lake, run_date)
    return lake.sessions.read()


def align_watch_sources(spark: SparkSession, export_dir: str) -> DataFrame:
    """Union both feeds into a common schema, labeling each row with its `source`."""
    return align_sources(
        read_watch_sources(
            Export(spark, export_dir).lake(None, SESSIONS.name, STREAM_TABLE)
        )
    )


def full_reload_users(
    spark: SparkSession, export_dir: str, root: str | None = None
) -> DataFrame:
    """Run a full load of each users extract in order; the later one adds a column.

    Returns silver users, containing only the later extract.
    """
    export = Export(spark, export_dir)
    lake = export.lake(root)
    for source, run_date in (
        (export, FIRST_RUN_DATE),
        (export.later(), SECOND_RUN_DATE),
    ):
        load_users(source, lake)
        rebuild_table(lake, USERS, run_date)
    return lake.table("silver", USERS.name).read()


def silver_append_new_sessions(
    spark: SparkSession, export_dir: str, root: str | None = None
) -> DataFrame:
    """Run three daily loads: the database feed, then both feeds twice. Returns the duplicate-free silver sessions."""
    lake = Export(spark, export_dir).lake_with_batch_sessions(root)
    for run_date in (SECOND_RUN_DATE, THIRD_RUN_DATE):
        add_new_sessions(lake, run_date)
    return lake.sessions.read()


def silver_job(
    spark: SparkSession,
    export_dir: str,
    root: str | None = None,
    run_date: date = FIRST_RUN_DATE,
    num_runs: int = 2,
) -> DataFrame:
    """Build the silver layer `num_runs` times and report how many bronze rows cleaning removed from each table."""
    lake = Export(spark, export_dir).lake(
        root, MOVIES.name, USERS.name, SESSIONS.name, STREAM_TABLE
    )
    for _ in range(num_runs):
        build_silver(lake, run_date)
    return silver_summary(lake)


def read_date_range(
    spark: SparkSession,
    export_dir: str,
    root: str | None = None,
    start_date: date = date(2025, 2, 10),
    end_date: date = date(2025, 2, 16),
) -> DataFrame:
    """Write the sessions partitioned by date and read back a date range using partition pruning."""
    lake = Export(spark, export_dir).lake(root, SESSIONS.name, STREAM_TABLE)
    add_new_sessions(lake, FIRST_RUN_DATE)
    return lake.sessions.read_range(start_date, end_date).select(*SESSION)


def replace_date_partitions(
    spark: SparkSession,
    export_dir: str,
    root: str | None = None,
    start_date: date = date(2025, 2, 8),
    end_date: date = date(2025, 2, 14),
    num_runs: int = 2,
) -> DataFrame:
    """Load the database feed, backfill a date range from both feeds `num_runs` times, and return the silver sessions."""
    lake = Export(spark, export_dir).lake_with_batch_sessions(root)
    for _ in range(num_runs):
        recompute_dates(lake, start_date, end_date, SECOND_RUN_DATE)
    return lake.sessions.read()


def upsert_latest_sessions(
    spark: SparkSession, export_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the latest stream reports into the database feed's sessions. Returns silver with each row's `outcome`."""
    export = Export(spark, export_dir)
    lake = export.lake_with_batch_sessions(root)
    outcomes_df = materialize(
        upsert_sessions(lake, export.table(STREAM_TABLE), SECOND_RUN_DATE)
    )
    candidates_df, unmatched_df = split_by_keys(
        lake.sessions.read(), outcomes_df, SESSIONS.key
    )
    outcome_lookup_df = outcomes_df.withColumnRenamed("session_id", "merged_id")
    joined_df = candidates_df.join(
        outcome_lookup_df, col("session_id").eqNullSafe(col("merged_id")), "left"
    )
    labeled_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return labeled_df.select(
        *SESSION, coalesce("outcome", lit("kept")).alias("outcome")
    )


def upsert_users(
    spark: SparkSession, export_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the later users extract into silver, soft-deleting missing accounts, and return the result."""
    export = Export(spark, export_dir)
    lake = export.lake(root, USERS.name)
    rebuild_table(lake, USERS, FIRST_RUN_DATE)
    upsert_accounts(lake, export.table(NEXT_USERS_TABLE), SECOND_RUN_DATE)
    return lake.table("silver", USERS.name).read()


def users_snapshot_changes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the accounts that were added, removed or changed between the two users extracts."""
    export = Export(spark, export_dir)
    return snapshot_changes(export.accounts(), export.later().accounts(), USERS.key)


def account_history(
    spark: SparkSession, export_dir: str, root: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history from both users extracts and return every account version with its validity dates."""
    export = Export(spark, export_dir)
    lake = export.lake(root)
    record_accounts(lake, export.table(USERS.name), FIRST_RUN_DATE)
    return record_accounts(lake, export.table(NEXT_USERS_TABLE), SECOND_RUN_DATE).read()


def detach_closed_accounts(
    spark: SparkSession, export_dir: str, root: str | None = None
) -> DataFrame:
    """Null out `user_id` in sessions whose account is missing from the later extract. Returns the silver sessions."""
    export = Export(spark, export_dir)
    lake = export.lake(root, SESSIONS.name, STREAM_TABLE)
    add_new_sessions(lake, FIRST_RUN_DATE)
    remaining_ids_df = export.table(NEXT_USERS_TABLE).select("user_id").distinct()
    detach_users(
        lake, export.accounts("user_id").join(remaining_ids_df, "user_id", "left_anti")
    )
    return lake.sessions.read().select(*SESSION)
