"""Resync the lake with a source whose rows were inserted, updated or deleted behind the incremental cursor."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit

from playlake.bronze.incremental import OffsetLoad
from playlake.gold.jobs import build_gold, read_daily_marts
from playlake.lake import Lake
from playlake.operators.calendar import (
    Dates,
    collect_distinct_dates,
    date_filter,
    combine_by_date,
)
from playlake.operators.dedup import deduplicate_by_max
from playlake.operators.joins import prefilter_by_keys, null_safe_semi_join
from playlake.quality.reports import audit_load
from playlake.runtime.scratch import scratch_scope, materialize
from playlake.schemas import SESSION, SESSIONS
from playlake.silver.cleaning import clean_sources, add_audit_columns
from playlake.silver.jobs import read_watch_sources
from playlake.silver.merging import join_old_and_new
from playlake.silver.writing import prepare_replacement_sessions, replace_sessions
from playlake.sources.database import WATCH_DAY

log = logging.getLogger(__name__)


def resync(load: OffsetLoad, run_date: date) -> Dates:
    """Reload the watch days on which bronze differs from the source, correct silver, and republish the marts.

    Returns the reloaded days. They are checkpointed before any data changes and cleared only at the end, so a retry
    after a failure still corrects silver and gold, even if bronze already matches the source. Lakes loaded with
    keyset pagination have no offset and are rejected.
    """
    lake = load.lake
    checkpoint = load.lake.cursor("resync")
    log.info("comparing %d loaded rows with the source", load.offset())
    source_counts = load.source.census()
    audit_df = audit_load(load.source.history(source_counts), load.accounted_for())
    days = list(
        {
            *collect_distinct_dates(
                audit_df.filter(col("status") != "complete"), WATCH_DAY
            ),
            *checkpoint.read().get("days", []),
        }
    )
    if days:
        checkpoint.save(days=days)
        load.reload(days, source_counts)
        with scratch_scope(lake.spark):
            _correct_silver(
                lake, load.loaded().filter(date_filter(days, WATCH_DAY)), days, run_date
            )
        build_gold(lake)
        checkpoint.save()
    log.info("reloaded %d days", len(days))
    return days


def resync_report(load: OffsetLoad, reloaded: Dates) -> DataFrame:
    """Return the bronze row count and daily mart metrics for each watch day that has rows or was `reloaded`."""
    reloaded_date = explode(lit(list(reloaded)).cast("array<date>")).alias("watch_date")
    reloaded_flags = load.lake.spark.range(1, numPartitions=1).select(
        reloaded_date, lit(True).alias("reloaded")
    )
    bronze_counts = (
        load.loaded()
        .groupBy(col(WATCH_DAY).alias("watch_date"))
        .agg(count("*").alias("bronze_rows"))
    )
    report = combine_by_date(
        reloaded_flags, bronze_counts, *read_daily_marts(load.lake)
    ).withColumnRenamed("watch_date", WATCH_DAY)
    return report.fillna({"reloaded": False, "bronze_rows": 0, "sessions": 0, "dau": 0})


def _correct_silver(
    lake: Lake, reloaded: DataFrame, days: Dates, run_date: date
) -> None:
    """Rerun deduplication for sessions with a reloaded or silver row on `days`, keeping the maximum row of each.

    The selected row may fall on any date. Only date partitions with changed sessions are rewritten.
    """
    silver, key = lake.sessions, SESSIONS.key
    affected_ids = materialize(
        reloaded.select(key).union(silver.read_dates(days).select(key)).distinct()
    )
    # Union the feeds with silver so they share one key prefilter. Each side still scans only its own tables.
    source_df = clean_sources(
        list(read_watch_sources(lake).values()), SESSIONS
    ).withColumn("is_stored", lit(False))
    combined_df = source_df.unionByName(
        silver.read().select(*SESSION).withColumn("is_stored", lit(True))
    )
    candidates = prefilter_by_keys(combined_df, affected_ids, key)
    is_stored = col("is_stored")
    expected_df = prepare_replacement_sessions(
        lake,
        null_safe_semi_join(
            deduplicate_by_max(candidates.filter(~is_stored).select(*SESSION), key),
            affected_ids,
            [key],
        ),
    )
    existing_df = null_safe_semi_join(candidates.filter(is_stored), affected_ids, [key])
    changes = materialize(
        join_old_and_new(existing_df, expected_df, key, list(SESSION)).filter(
            ~col("old").eqNullSafe(col("new"))
        )
    )

    deletes, inserts = (
        changes.filter(col(side).isNotNull()).select(f"{side}.*")
        for side in ("old", "new")
    )
    replace_sessions(
        lake, collect_distinct_dates(deletes.union(inserts)), deletes, inserts, run_date
    )
