"""SCD Type 2 account history, built from full extracts that would otherwise overwrite each other."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, stack, when

from playlake.functions.clock import date_literal
from playlake.functions.text import quote_identifier
from playlake.lake import Lake
from playlake.operators.dedup import deduplicate_by_max
from playlake.schemas import USERS
from playlake.silver.cleaning import clean_rows, clean_table
from playlake.silver.merging import join_old_and_new
from playlake.silver.writing import replace_table
from playlake.sources.tables import Table

HISTORY_TABLE = "users_history"

_VALIDITY_COLUMNS = ("valid_from", "valid_until")


def account_history_table(lake: Lake) -> Table:
    """Return the silver account history table."""
    return lake.table("silver", HISTORY_TABLE)


def accounts_as_of(history_df: DataFrame, as_of_date: date) -> DataFrame:
    """Return a point-in-time snapshot of the accounts, excluding columns added after `as_of_date`."""
    later_columns = [
        field.name
        for field in history_df.schema
        if field.metadata.get("since", "") > as_of_date.isoformat()
    ]
    valid_from = col("valid_from")
    valid_until = col("valid_until")
    as_of = date_literal(as_of_date)
    return history_df.filter(
        (valid_from <= as_of) & (valid_until.isNull() | (valid_until > as_of))
    ).drop(*_VALIDITY_COLUMNS, *later_columns)


def account_versions(extracts_df: DataFrame) -> DataFrame:
    """Clean a union of raw user extracts and deduplicate it to one row per account and `extract_date`."""
    return deduplicate_by_max(
        clean_rows(extracts_df.dropna(subset=USERS.key), USERS),
        [USERS.key, "extract_date"],
    )


def record_accounts(lake: Lake, extract_df: DataFrame, run_date: date) -> Table:
    """Merge a raw users extract into the account history and return the history table. Idempotent.

    A version is valid from `valid_from` (inclusive) to `valid_until` (exclusive), which is null while it is current.
    Extracts must be applied in date order; a second extract for the same date replaces the first. Columns added by
    an extract are null in earlier versions, and columns missing from it are null in the new versions.
    """
    history_table = account_history_table(lake)
    effective_date = date_literal(run_date)
    accounts_df, null_date = clean_table([extract_df], USERS), lit(None).cast("date")
    if not history_table.exists():
        replace_table(
            lake,
            HISTORY_TABLE,
            accounts_df.withColumns(
                {"valid_from": effective_date, "valid_until": null_date}
            ),
        )
        return history_table

    history_df = history_table.read()
    if not history_df.filter(greatest(*_VALIDITY_COLUMNS) > effective_date).isEmpty():
        raise ValueError(f"the account history already reaches beyond {run_date}")
    column_metadata = {
        name: {"since": run_date.isoformat()} for name in accounts_df.columns
    }
    column_metadata |= {field.name: field.metadata for field in history_df.schema}
    accounts_df = (
        history_df.drop(*_VALIDITY_COLUMNS)
        .limit(0)
        .unionByName(accounts_df, allowMissingColumns=True)
    )
    history_df = accounts_df.limit(0).unionByName(history_df, allowMissingColumns=True)
    is_current = col("valid_until").isNull()
    joined_df = join_old_and_new(
        history_df.filter(is_current),
        accounts_df,
        USERS.key,
        accounts_df.columns,
        ["valid_from"],
    )
    has_changed = ~col("old").eqNullSafe(col("new"))
    old_version = (col("old"), col("valid_from"), when(has_changed, effective_date))
    new_version = (when(has_changed, col("new")), effective_date, null_date)
    versions_df = (
        joined_df.select(
            stack(lit(2), *old_version, *new_version).alias("row", *_VALIDITY_COLUMNS)
        )
        .filter(
            col("row").isNotNull() & ~col("valid_from").eqNullSafe(col("valid_until"))
        )
        .select("row.*", *_VALIDITY_COLUMNS)
    )
    updated_df = history_df.filter(~is_current).unionByName(versions_df)
    annotated_columns = [
        col(quote_identifier(name)).alias(name, metadata=column_metadata[name])
        for name in updated_df.columns
    ]
    replace_table(lake, HISTORY_TABLE, updated_df.select(*annotated_columns))
    return history_table
