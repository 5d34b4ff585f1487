"""Idempotent jobs that build the silver layer from bronze."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from playlake.functions.clock import date_literal
from playlake.lake import STREAM_TABLE, Lake
from playlake.operators.dedup import deduplicate_by_max, deduplicate_mostly_unique
from playlake.operators.joins import prefilter_by_keys, null_safe_semi_join
from playlake.runtime.parallel import run_concurrently
from playlake.runtime.scratch import scratch_scope
from playlake.schemas import (
    MOVIES,
    PLAY_REPORT,
    REPORTED_SESSION,
    SESSION,
    SESSIONS,
    USERS,
    Entity,
)
from playlake.silver.cleaning import (
    clean_sources,
    clean_table,
    require_columns,
    add_audit_columns,
    cast_column,
)
from playlake.silver.merging import upsert_accounts, upsert_sessions
from playlake.silver.writing import (
    prepare_replacement_sessions,
    append_sessions,
    get_existing_session_ids,
    register_sessions_table,
    replace_table,
)
from playlake.sources.arrivals import FileWatermark, arrivals_since
from playlake.sources.cursor import Cursor
from playlake.sources.database import WATCH_DAY
from playlake.sources.tables import Table, empty_dataframe

log = logging.getLogger(__name__)

FEEDS = {"batch": SESSIONS.name, "stream": STREAM_TABLE}
"""Bronze table name for each watch history feed."""


def read_watch_sources(lake: Lake) -> dict[str, DataFrame]:
    """Read the bronze `batch` and `stream` feeds. A missing directory yields no rows; an invalid one raises an error."""
    return {feed: _read_feed(lake, feed) for feed in FEEDS}


def _read_feed(lake: Lake, feed: str) -> DataFrame:
    table = lake.table("bronze", FEEDS[feed])
    if not table.exists():
        return empty_dataframe(
            lake.spark, REPORTED_SESSION if feed == "batch" else PLAY_REPORT
        )
    df = _read_batch_feed(table) if feed == "batch" else table.read(any_layout=True)
    require_columns(df, SESSION, f"the {feed} feed")
    return df


def _read_batch_feed(table: Table) -> DataFrame:
    df = table.read()
    # Other loaders may write partitions like `watch_date=2025-03-02 23:30:00`, which Spark infers as timestamps
    # in the session time zone.
    if ("watch_date", "timestamp") in df.dtypes and "watch_date" not in table.read(
        any_layout=True
    ).columns:
        return df.withColumn("watch_date", col("watch_date").cast("string"))
    return df


def rebuild_table(
    lake: Lake, entity: Entity, run_date: date, files: int | None = None
) -> None:
    """Overwrite silver movies or users with the cleaned bronze table. `files` optionally sets the output file count."""
    cleaned_df = clean_table([lake.table("bronze", entity.name).read()], entity)
    replace_table(lake, entity.name, add_audit_columns(cleaned_df, run_date), files)
    log.info("silver %s replaced", entity.name)


def add_new_sessions(lake: Lake, run_date: date, rescan: bool = False) -> None:
    """Clean both bronze watch history feeds and append the sessions not yet in silver. The first write wins.

    Sessions from previously processed bronze files are already in silver, so only new files are read. Use
    `rescan` to read all files if rows were deleted from silver outside of these jobs.
    """
    silver, cursor = lake.sessions, _taken_in(lake)
    watermarks = cursor.read() if silver.exists() and not rescan else {}
    tables = {
        feed: table
        for feed, name in FEEDS.items()
        if (table := lake.table("bronze", name)).exists()
    }

    def read_increment(feed: str) -> tuple[FileWatermark | None, DataFrame] | None:
        new_files = arrivals_since(tables[feed], watermarks.get(feed))
        return (
            (new_files.mark, new_files.among(_read_feed(lake, feed)))
            if new_files.anything
            else None
        )

    results = run_concurrently(
        lake.spark, *[partial(read_increment, feed) for feed in tables]
    )
    increments = {
        feed: increment
        for feed, increment in zip(tables, results, strict=True)
        if increment
    }
    sources = [df for _, df in increments.values()]
    if not sources or (not silver.exists() and all(df.isEmpty() for df in sources)):
        log.info("bronze holds no new watch history")
        return

    incoming_df = clean_sources(sources, SESSIONS)
    with scratch_scope(lake.spark):
        # In a rescan, bronze and silver contain nearly the same sessions.
        existing_ids_df = get_existing_session_ids(
            lake, incoming_df, mostly_offered=rescan
        )
        new_sessions_df = deduplicate_mostly_unique(
            incoming_df, SESSIONS.key, unless_in=existing_ids_df, mostly_barred=rescan
        )
        append_sessions(lake, new_sessions_df, run_date)
    cursor.save(
        **watermarks | {feed: watermark for feed, (watermark, _) in increments.items()}
    )
    log.info(
        "silver watch history is up to date with the %s feed", " and ".join(increments)
    )


def merge_new_reports(lake: Lake, run_date: date) -> None:
    """Upsert into silver the latest play report of each session reported since the previous merge."""
    stream = lake.table("bronze", STREAM_TABLE)
    cursor = lake.cursor("merged_reports")
    if (
        stream.exists()
        and (new_files := arrivals_since(stream, cursor.read().get("mark"))).anything
    ):
        reports_df = _read_feed(lake, "stream")
        if not new_files.whole:
            reported_ids_df = (
                new_files.among(reports_df).select(SESSIONS.key).distinct()
            )
            reports_df = null_safe_semi_join(
                prefilter_by_keys(reports_df, reported_ids_df, SESSIONS.key),
                reported_ids_df,
                [SESSIONS.key],
            )
        with scratch_scope(lake.spark):
            upsert_sessions(lake, reports_df, run_date)
        cursor.save(mark=new_files.mark)


def recompute_dates(lake: Lake, first: date, last: date, run_date: date) -> None:
    """Reprocess bronze and overwrite each date partition from `first` to `last` for which it has sessions.

    Other partitions are untouched, so a session whose date has changed can end up in both partitions or neither.
    The watermarks are therefore reset, so that the next `add_new_sessions` rescans all of bronze.
    """

    def is_in_range(df: DataFrame) -> Column:
        watch_date = cast_column(
            df, WATCH_DAY if WATCH_DAY in df.columns else "watch_date", "date"
        )
        return coalesce(
            watch_date.between(date_literal(first), date_literal(last)), lit(False)
        )

    sources = read_watch_sources(lake).values()
    in_range_df = clean_sources(
        [df.filter(is_in_range(df)) for df in sources], SESSIONS
    )
    # Deduplication may still select an out-of-range row, but the columns up to `watch_date` are enough to decide.
    out_of_range_df = clean_sources(
        [df.filter(~is_in_range(df)) for df in sources],
        SESSIONS,
        through=["watch_date"],
    )
    sessions_df = deduplicate_by_max(
        in_range_df.unionByName(out_of_range_df, allowMissingColumns=True), SESSIONS.key
    )
    _taken_in(lake).save()
    lake.sessions.replace_dates(
        add_audit_columns(
            prepare_replacement_sessions(
                lake, sessions_df.filter(is_in_range(sessions_df))
            ),
            run_date,
        )
    )


def build_silver(
    lake: Lake, run_date: date, files: int | None = None, rescan: bool = False
) -> None:
    """Overwrite silver movies and users, each in `files` files if given, and append the new sessions.

    Once users have been upserted, later runs also upsert them to retain soft-deleted accounts. `rescan` forces an
    overwrite instead.
    """

    def update_users() -> None:
        silver = lake.table("silver", USERS.name)
        if not rescan and silver.exists() and "is_removed" in silver.read().columns:
            upsert_accounts(
                lake, lake.table("bronze", USERS.name).read(), run_date, files
            )
        else:
            rebuild_table(lake, USERS, run_date, files)

    run_concurrently(
        lake.spark,
        lambda: add_new_sessions(lake, run_date, rescan),
        lambda: rebuild_table(lake, MOVIES, run_date, files),
        update_users,
    )
    register_sessions_table(lake)


def silver_summary(lake: Lake) -> DataFrame:
    """Return each table's bronze and silver row counts and the number of rows removed by cleaning."""
    tables = {
        entity.name: (
            [lake.table("bronze", entity.name).read()],
            lake.table("silver", entity.name).read(),
        )
        for entity in (MOVIES, USERS)
    }
    tables[SESSIONS.name] = (
        list(read_watch_sources(lake).values()),
        lake.sessions.read(),
    )
    counts = []
    for name, (bronze_dfs, silver_df) in tables.items():
        counts += [df.agg(lit(name), count("*"), lit(0)) for df in bronze_dfs]
        counts.append(silver_df.agg(lit(name), lit(0), count("*")))
    return (
        reduce(DataFrame.union, counts)
        .toDF("table_name", "bronze", "silver")
        .groupBy("table_name")
        .agg(F.sum("bronze").alias("bronze_rows"), F.sum("silver").alias("silver_rows"))
        .withColumn("rows_removed", col("bronze_rows") - col("silver_rows"))
    )


def _taken_in(lake: Lake) -> Cursor:
    """Return the cursor of per-feed watermarks. It is stored in the table directory so it is deleted with the table."""
    return Cursor(lake.spark, f"{lake.sessions.path}/_taken_in.json")
