"""Run the streaming jobs against an export. See `playlake.export`.

The export's messages are replayed in `num_chunks` chunks, in arrival order. The job is stopped after each chunk
and restarted from its checkpoint, and its final output table is returned.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playlake.export import FIRST_RUN_DATE, SECOND_RUN_DATE, Export
from playlake.functions.clock import from_utc_ntz
from playlake.gold.jobs import summarize_marts
from playlake.lake import MESSAGES_TABLE, STREAM_TABLE, Lake
from playlake.schemas import MOVIES, REPORTED_SESSION, SESSIONS
from playlake.silver.jobs import add_new_sessions, rebuild_table
from playlake.streaming import counts, engagement, landing, sessions, sittings
from playlake.streaming.runner import (
    run_available_now,
    read_messages,
    read_reports,
    replay,
)


def stream_land_messages(
    spark: SparkSession, export_dir: str, root: str | None = None, num_chunks: int = 2
) -> DataFrame:
    """Ingest the raw messages. Return one row per message, either `landed` with its fields or `rejected`."""
    export = Export(spark, export_dir)
    lake = export.lake(root)
    input_dir = lake.path("raw", MESSAGES_TABLE)
    replay(
        export.table(MESSAGES_TABLE),
        input_dir,
        num_chunks,
        lambda: run_available_now(landing.land_messages(read_messages(lake), lake)),
    )
    started_at = from_utc_ntz(col("started_at")).alias("started_at")
    reports = landing.landed_reports(lake).read()
    rejects = landing.rejected_messages(lake).read()
    landed_df = reports.select(
        "message_id", lit("landed").alias("status"), started_at, *REPORTED_SESSION
    )
    return landed_df.unionByName(
        rejects.select("message_id", lit("rejected").alias("status")),
        allowMissingColumns=True,
    )


def stream_clean(
    spark: SparkSession, export_dir: str, root: str | None = None, num_chunks: int = 2
) -> DataFrame:
    """Clean every play report and write it to a silver table exactly once."""
    export = Export(spark, export_dir)
    lake = export.lake(root)
    _replay(
        export,
        lake,
        num_chunks,
        lambda reports: run_available_now(
            sessions.clean_continuously(reports, lake, FIRST_RUN_DATE)
        ),
    )
    return sessions.cleaned_reports(lake).read()


def stream_dedup(
    spark: SparkSession, export_dir: str, root: str | None = None, num_chunks: int = 2
) -> DataFrame:
    """Deduplicate on-time reports by session and date, with a lookback of about one week."""
    export = Export(spark, export_dir)
    lake = export.lake(root)
    _replay(
        export,
        lake,
        num_chunks,
        lambda reports: run_available_now(*sessions.drop_repeats(reports, lake)),
    )
    return sessions.timely_sessions(lake).read()


def stream_append_new_sessions(
    spark: SparkSession, export_dir: str, root: str | None = None, num_chunks: int = 2
) -> DataFrame:
    """Append the first report of each session missing from the database feed to silver. Return the silver table."""
    export = Export(spark, export_dir)
    lake = export.lake(root, SESSIONS.name)
    add_new_sessions(lake, FIRST_RUN_DATE)
    _replay(
        export,
        lake,
        num_chunks,
        lambda reports: run_available_now(
            sessions.append_new_sessions(reports, lake, SECOND_RUN_DATE)
        ),
    )
    return lake.sessions.read()


def stream_gold_marts(
    spark: SparkSession, export_dir: str, root: str | None = None, num_chunks: int = 2
) -> DataFrame:
    """Stream into an empty silver table and refresh all marts after each batch. Return the mart summary."""
    export = Export(spark, export_dir)
    lake = export.lake(root, MOVIES.name)
    rebuild_table(lake, MOVIES, FIRST_RUN_DATE)
    _replay(
        export,
        lake,
        num_chunks,
        lambda reports: run_available_now(
            sessions.publish_continuously(reports, lake, FIRST_RUN_DATE)
        ),
    )
    return summarize_marts(lake)


def stream_user_engagement(
    spark: SparkSession, export_dir: str, root: str | None = None, num_chunks: int = 2
) -> DataFrame:
    """Build the engagement mart from the stream, correcting it whenever a session's maximum report changes."""
    export = Export(spark, export_dir)
    lake = export.lake(root)
    _replay(
        export,
        lake,
        num_chunks,
        lambda reports: run_available_now(engagement.track_engagement(reports, lake)),
    )
    return engagement.live_engagement(lake)


def stream_daily_active_users(
    spark: SparkSession, export_dir: str, root: str | None = None, num_chunks: int = 2
) -> DataFrame:
    """Compute exact daily user and session counts from the stream."""
    export = Export(spark, export_dir)
    lake = export.lake(root)
    _replay(
        export,
        lake,
        num_chunks,
        lambda reports: run_available_now(counts.count_daily_users(reports, lake)),
    )
    return counts.DAILY_USERS.read(lake)


def stream_genre_hourly(
    spark: SparkSession, export_dir: str, root: str | None = None, num_chunks: int = 2
) -> DataFrame:
    """Count sessions by start hour and genre, using genres from the silver catalogue."""
    export = Export(spark, export_dir)
    lake = export.lake(root)
    titles = export.titles("movie_id", "genre_primary")
    _replay(
        export,
        lake,
        num_chunks,
        lambda reports: run_available_now(
            counts.count_genre_hours(reports, titles, lake)
        ),
    )
    return counts.GENRE_HOURS.read(lake)


def stream_trending_titles(
    spark: SparkSession, export_dir: str, root: str | None = None, num_chunks: int = 2
) -> DataFrame:
    """Rank the top five titles by viewer count over a 24-hour window that slides every six hours."""
    export = Export(spark, export_dir)
    lake = export.lake(root)
    _replay(
        export,
        lake,
        num_chunks,
        lambda reports: run_available_now(counts.rank_trending(reports, lake)),
    )
    return counts.TRENDING.read(lake)


def stream_viewing_sittings(
    spark: SparkSession, export_dir: str, root: str | None = None, num_chunks: int = 2
) -> DataFrame:
    """Sessionize each user's plays into sittings, split at gaps over 30 minutes, to measure binge watching."""
    export = Export(spark, export_dir)
    lake = export.lake(root)
    _replay(
        export,
        lake,
        num_chunks,
        lambda reports: run_available_now(
            sittings.build_sittings_writer(reports, lake)
        ),
    )
    return sittings.get_sittings_table(lake).read().select(*sittings.SITTING_SCHEMA)


def _replay(
    export: Export, lake: Lake, num_chunks: int, run_job: Callable[[DataFrame], None]
) -> None:
    replay(
        export.table(STREAM_TABLE),
        lake.path("bronze", STREAM_TABLE),
        num_chunks,
        lambda: run_job(read_reports(lake)),
    )
