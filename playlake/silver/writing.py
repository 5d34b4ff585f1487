"""Invariants for all silver writes: exclude archived sessions, mask closed accounts, register tables in the catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from playlake.lake import Lake
from playlake.operators.calendar import Dates
from playlake.operators.joins import (
    join_dimension,
    prefilter_by_keys,
    split_by_keys,
    null_safe_anti_join,
)
from playlake.schemas import SESSIONS
from playlake.silver.cleaning import add_audit_columns
from playlake.sources.catalog import CatalogEntry
from playlake.sources.tables import Table


def closed_accounts(lake: Lake) -> Table:
    """Return the state table of closed accounts, whose `user_id` must be masked in sessions."""
    return lake.table("state", "closed_accounts")


def mask_closed_users(lake: Lake, sessions_df: DataFrame) -> DataFrame:
    """Set `user_id` to null in sessions that belong to a closed account."""
    if not (closed_table := closed_accounts(lake)).exists():
        return sessions_df
    flagged_df = join_dimension(
        sessions_df,
        closed_table.read().withColumn("is_closed", lit(True)),
        "user_id",
        "left",
    )
    return flagged_df.withColumn(
        "user_id", when(col("is_closed").isNull(), col("user_id"))
    ).select(*sessions_df.columns)


def prepare_replacement_sessions(lake: Lake, sessions_df: DataFrame) -> DataFrame:
    """Prepare sessions to replace silver rows by dropping archived sessions and masking closed accounts."""
    if lake.archive.exists():
        archived_df = prefilter_by_keys(lake.archive.read(), sessions_df, SESSIONS.key)
        sessions_df = null_safe_anti_join(sessions_df, archived_df, [SESSIONS.key])
    return mask_closed_users(lake, sessions_df)


def get_existing_session_ids(
    lake: Lake, incoming_df: DataFrame, mostly_offered: bool = False
) -> DataFrame | None:
    """Return the silver and archived session IDs that may match `incoming_df` (see `prefilter_by_keys`).

    Returns None if neither table exists.
    """
    if not lake.sessions.exists() and not lake.archive.exists():
        return None
    existing_df = (
        lake.sessions.read().union(lake.archive.read())
        if lake.archive.exists()
        else lake.sessions.read()
    )
    return prefilter_by_keys(
        existing_df.select(SESSIONS.key), incoming_df, SESSIONS.key, mostly_offered
    )


def append_sessions(lake: Lake, sessions_df: DataFrame, run_date: date | None) -> None:
    """Append cleaned sessions to silver. Callers must exclude existing sessions; see `get_existing_session_ids`."""
    lake.sessions.append(
        add_audit_columns(mask_closed_users(lake, sessions_df), run_date)
    )
    register_sessions_table(lake)


def replace_sessions(
    lake: Lake,
    dates: Dates,
    deletes_df: DataFrame,
    inserts_df: DataFrame,
    run_date: date,
) -> None:
    """Rewrite the partitions for `dates`, removing the IDs in `deletes_df` and adding the cleaned `inserts_df`.

    Sessions known to be unaffected are copied without a shuffle.
    """
    silver = lake.sessions
    candidates_df, unaffected_df = split_by_keys(
        silver.read_dates(dates), deletes_df, SESSIONS.key
    )
    merged_df = null_safe_anti_join(
        candidates_df, deletes_df, [SESSIONS.key]
    ).unionByName(add_audit_columns(inserts_df, run_date))
    silver.rewrite(
        dates, unaffected_df.unionByName(silver.cluster(merged_df)), clustered=True
    )


def register_sessions_table(lake: Lake) -> None:
    """Register the silver watch history table in the catalog."""
    lake.catalog.record(CatalogEntry.of_dated("silver", SESSIONS.name, lake.sessions))


def replace_table(
    lake: Lake, name: str, df: DataFrame, files: int | None = None
) -> None:
    """Overwrite a silver table and register it in the catalog. `files` optionally sets the output file count."""
    table = lake.table("silver", name)
    table.overwrite(df, files)
    lake.catalog.record(CatalogEntry.of_table("silver", name, table, df))
