"""Upserts of session and account updates into silver."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from playlake.functions.clock import date_literal
from playlake.functions.text import concat_matching_labels, quote_identifier
from playlake.lake import Lake
from playlake.operators.calendar import collect_distinct_dates
from playlake.operators.dedup import deduplicate_by_max
from playlake.operators.joins import prefilter_by_keys, null_safe_semi_join
from playlake.runtime.scratch import materialize
from playlake.schemas import AUDIT, SESSION, SESSIONS, USERS
from playlake.silver.cleaning import (
    ARRIVAL_ORDER,
    clean_reports,
    clean_table,
    add_audit_columns,
)
from playlake.silver.writing import (
    prepare_replacement_sessions,
    replace_sessions,
    replace_table,
)


def upsert_sessions(lake: Lake, reports_df: DataFrame, run_date: date) -> DataFrame:
    """Upsert the latest report of each session into silver.

    Only partitions that gain or lose a row are rewritten, so a session whose date changes is removed from its old
    partition. Returns the `outcome` (`updated` or `inserted`) for each reported `session_id` that is not archived.
    """
    silver, join_keys = lake.sessions, [SESSIONS.key]
    latest_df = materialize(
        prepare_replacement_sessions(
            lake,
            deduplicate_by_max(
                clean_reports(reports_df), SESSIONS.key, ARRIVAL_ORDER
            ).select(*SESSION),
        )
    )
    existing_df = silver.read()
    candidates_df = prefilter_by_keys(
        existing_df.select(*join_keys, "watch_date"), latest_df, SESSIONS.key
    )
    matched_df = materialize(null_safe_semi_join(candidates_df, latest_df, join_keys))
    affected_df = latest_df.select(
        *join_keys, "watch_date", lit(False).alias("stored")
    ).unionByName(matched_df.withColumn("stored", lit(True)))
    replace_sessions(
        lake, collect_distinct_dates(affected_df), matched_df, latest_df, run_date
    )
    return affected_df.groupBy(*join_keys).agg(
        when(bool_or("stored"), "updated").otherwise("inserted").alias("outcome")
    )


def upsert_accounts(
    lake: Lake, extract_df: DataFrame, run_date: date, files: int | None = None
) -> None:
    """Upsert a full raw extract of the users table into silver, ignoring columns that are not in silver.

    New and changed accounts get `run_date` as their `ingestion_date`; the others keep theirs. Accounts missing
    from the source are soft-deleted by setting `is_removed`.
    """
    existing_df = lake.table("silver", USERS.name).read()
    columns = [
        name for name in existing_df.columns if name not in (*AUDIT, "is_removed")
    ]
    joined_df = join_old_and_new(
        existing_df,
        clean_table([extract_df], USERS),
        USERS.key,
        columns,
        keep=["ingestion_date"],
    )
    old, new = col("old"), col("new")
    ingestion_date = when(new.isNull() | (new == old), col("ingestion_date")).otherwise(
        date_literal(run_date)
    )
    merged_df = joined_df.select(
        coalesce(new, old).alias("row"),
        ingestion_date.alias("since"),
        new.isNull().alias("is_removed"),
    )
    audited_df = add_audit_columns(merged_df, run_date).withColumn(
        "ingestion_date", col("since")
    )
    replace_table(
        lake, USERS.name, audited_df.select("row.*", *AUDIT, "is_removed"), files
    )


def current_accounts(lake: Lake) -> DataFrame:
    """Return the silver users, excluding soft-deleted accounts."""
    users_df = lake.table("silver", USERS.name).read()
    return (
        users_df.filter(~col("is_removed")).drop("is_removed")
        if "is_removed" in users_df.columns
        else users_df
    )


def snapshot_changes(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Return the keys `added`, `removed` or `changed` between two cleaned snapshots, with the changed columns.

    Only columns present in both snapshots are compared. Rows with a null key are excluded.
    """
    columns = [name for name in before_df.columns if name in after_df.columns]
    joined_df = join_old_and_new(
        before_df.dropna(subset=[key]), after_df.dropna(subset=[key]), key, columns
    )
    old, new = col("old"), col("new")
    changed_columns = concat_matching_labels(
        {name: ~old[name].eqNullSafe(new[name]) for name in columns}
    )
    return joined_df.filter(~old.eqNullSafe(new)).select(
        coalesce(new[key], old[key]).alias(key),
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
            "changed_columns"
        ),
    )


def join_old_and_new(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    columns: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Perform a null-safe full outer join on `key`, returning the two sides as `old` and `new` structs.

    A struct is null if its side has no matching row. `keep` lists extra columns to pass through from `old_df`.
    """
    row_struct = struct(*map(quote_identifier, columns))
    left_df = old_df.select(col(key).alias("old_key"), row_struct.alias("old"), *keep)
    right_df = new_df.select(col(key).alias("new_key"), row_struct.alias("new"))
    return left_df.join(right_df, col("old_key").eqNullSafe(col("new_key")), "full")
