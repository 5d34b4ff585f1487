"""Streaming sessionization: group each user's plays into sittings separated by an inactivity gap.

Spark's session windows would have to drop late plays or keep every sitting in memory, and would send all plays
of a heavy user to one task. Instead, plays are logged in daily partitions and each batch recomputes only the
affected sittings. A late play can therefore extend a sitting or merge two, regardless of its delay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from playlake.functions.clock import (
    MICROS_PER_MINUTE,
    MINUTES_PER_DAY,
    period_index,
    add_minutes,
    utc_date,
)
from playlake.lake import Lake
from playlake.operators.calendar import collect_distinct_dates
from playlake.operators.joins import join_dimension
from playlake.runtime.parallel import run_concurrently
from playlake.runtime.scratch import materialize
from playlake.silver.cleaning import clean_reports
from playlake.sources.tables import DatePartitionedTable
from playlake.streaming.runner import in_batches

INACTIVITY_GAP_MINUTES = 30

SITTINGS_TABLE = "stream_viewing_sittings"

SITTING_SCHEMA = {
    "user_id": "bigint",
    "sitting_start": "timestamp",
    "sitting_end": "timestamp",
    "sessions": "bigint",
}

_PLAY_SCHEMA = {
    "user_id": "bigint",
    "session_id": "bigint",
    "start": "timestamp",
    "end": "timestamp",
}


def get_sittings_table(lake: Lake) -> DatePartitionedTable:
    """Return the gold sittings table, partitioned by end date."""
    return lake.dated_table(
        "gold", SITTINGS_TABLE, {**SITTING_SCHEMA, "end_date": "date"}, "end_date"
    )


def to_play_intervals(reports: DataFrame) -> DataFrame:
    """Convert reports to time intervals. Durations that are null, negative or over a day are treated as zero."""
    minutes = col("watch_duration_minutes")
    duration = when(minutes.between(0, MINUTES_PER_DAY), minutes).otherwise(0)
    valid_reports = clean_reports(reports).dropna(subset=["user_id", "started_at"])
    start = col("started_at")
    return valid_reports.select(
        "user_id",
        "session_id",
        start.alias("start"),
        add_minutes(start, duration).alias("end"),
    )


def build_sittings_writer(reports: DataFrame, lake: Lake) -> DataStreamWriter:
    """Build a writer that keeps the table from `get_sittings_table` up to date with all plays reported so far."""
    return in_batches(
        to_play_intervals(reports),
        lake,
        "sittings",
        lambda plays, _: upsert_sittings(lake, plays),
    )


def upsert_sittings(lake: Lake, plays: DataFrame) -> None:
    """Merge new plays into the sittings table. Idempotent: a play that is logged twice is counted once."""
    play_log = lake.dated_table(
        "state", "sitting_plays", {**_PLAY_SCHEMA, "day": "date"}, "day"
    )
    dated_plays = plays.distinct().withColumn("day", utc_date(col("start")))
    run_concurrently(
        lake.spark,
        lambda: play_log.append(dated_plays),
        lambda: _merge_plays(lake, plays, play_log),
    )


def _merge_plays(lake: Lake, plays: DataFrame, play_log: DatePartitionedTable) -> None:
    table = get_sittings_table(lake)
    max_span_cursor = lake.cursor("longest_sitting")
    midnights = max_span_cursor.read().get("midnights", 0)
    affected_sittings = materialize(_find_affected_sittings(plays, table, midnights))
    # Recomputing a stored sitting requires all its plays, so read every date partition that it spans.
    user_days = _explode_days(
        affected_sittings, col("sitting_start"), col("sitting_end")
    ).select("user_id", "day")
    logged_plays = join_dimension(
        play_log.read_dates(collect_distinct_dates(user_days, "day")),
        user_days.distinct(),
        ["user_id", "day"],
    )
    flagged_plays = plays.withColumn("is_new", lit(True)).unionByName(
        logged_plays.select(*_PLAY_SCHEMA, lit(False).alias("is_new"))
    )
    updated_sittings = materialize(_sessionize_new_plays(flagged_plays))
    if not (
        dates := collect_distinct_dates(
            updated_sittings.unionByName(affected_sittings), "end_date"
        )
    ):
        return

    max_span_days = updated_sittings.agg(
        F.max(datediff("end_date", utc_date(col("sitting_start"))))
    ).first()[0]
    max_span_cursor.save(midnights=max(midnights, max_span_days))
    if table.exists():
        table.rewrite(
            dates,
            _drop_superseded_sittings(
                table.read_dates(dates).unionByName(updated_sittings)
            ),
        )
    else:
        table.append(updated_sittings)
    lake.warehouse.register_dated(SITTINGS_TABLE, table, "live", dates)


def _explode_days(rows: DataFrame, start: Column, end: Column) -> DataFrame:
    return rows.withColumn("day", explode(sequence(utc_date(start), utc_date(end))))


def _find_affected_sittings(
    plays: DataFrame, table: DatePartitionedTable, midnights: int
) -> DataFrame:
    """Return stored sittings that share a user and day with a play interval padded by the inactivity gap.

    `midnights` is the most date boundaries any sitting has crossed, which limits how many later partitions are read.
    """
    padded_start = add_minutes(col("start"), -INACTIVITY_GAP_MINUTES)
    padded_end = add_minutes(col("end"), INACTIVITY_GAP_MINUTES)
    user_days = (
        _explode_days(plays, padded_start, padded_end)
        .select("user_id", "day")
        .distinct()
    )
    candidate_end_dates = explode(sequence("day", date_add("day", midnights))).alias(
        "day"
    )
    candidates = table.read_dates(
        collect_distinct_dates(
            user_days.select("day").distinct().select(candidate_end_dates), "day"
        )
    )
    candidates_by_day = _explode_days(
        candidates, col("sitting_start"), col("sitting_end")
    )
    return (
        candidates_by_day.join(user_days, ["user_id", "day"], "left_semi")
        .drop("day")
        .distinct()
    )


def _sessionize_new_plays(plays: DataFrame) -> DataFrame:
    """Group `plays` into sittings and return those with at least one play flagged `is_new`.

    Time is bucketed into slots as wide as the inactivity gap. Plays that start in the same slot belong to the same
    sitting, so they are pre-aggregated and the per-user window scans slots rather than plays. Each session is
    counted only in its first slot within a sitting.
    """
    interval_aggs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        bool_or("is_new").alias("is_new"),
    ]
    slots = (
        plays.groupBy(
            "user_id",
            "session_id",
            period_index(
                col("start"), INACTIVITY_GAP_MINUTES * MICROS_PER_MINUTE
            ).alias("slot"),
        )
        .agg(*interval_aggs)
        .withColumn(
            "slot_before",
            lag("slot").over(
                Window.partitionBy("user_id", "session_id").orderBy("slot")
            ),
        )
        .groupBy("user_id", "slot", "slot_before")
        .agg(*interval_aggs, count("session_id").alias("sessions"))
    )
    user_window = Window.partitionBy("user_id").orderBy("start")
    max_previous_end = F.max("end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = coalesce(
        col("start") <= add_minutes(max_previous_end, INACTIVITY_GAP_MINUTES),
        lit(False),
    )
    is_already_counted = col("slot_before") >= col("first_slot")
    return (
        slots.withColumn("opening_slot", when(~is_within_gap, col("slot")))
        .withColumn("first_slot", F.max("opening_slot").over(user_window))
        .groupBy("user_id", "first_slot")
        .agg(
            *interval_aggs,
            F.sum(when(is_already_counted, 0).otherwise(col("sessions"))).alias(
                "sessions"
            ),
        )
        .filter(col("is_new"))
        .select(
            "user_id",
            col("start").alias("sitting_start"),
            col("end").alias("sitting_end"),
            "sessions",
        )
        .withColumn("end_date", utc_date(col("sitting_end")))
    )


def _drop_superseded_sittings(sittings: DataFrame) -> DataFrame:
    """Drop sittings contained in another. Sittings only grow, so a contained one is a stale version."""
    user_window = Window.partitionBy("user_id").orderBy(
        "sitting_start", desc("sitting_end"), desc("sessions")
    )
    max_previous_end = F.max("sitting_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_covered = coalesce(col("sitting_end") <= max_previous_end, lit(False))
    return (
        sittings.withColumn("is_covered", is_covered)
        .filter(~col("is_covered"))
        .drop("is_covered")
    )
