"""Queries that build gold tables from an export's silver rows, write them and read them back. See `playlake.export`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.export import FIRST_RUN_DATE, SECOND_RUN_DATE, Export
from playlake.gold import marts, wide
from playlake.gold.jobs import build_gold, summarize_marts
from playlake.gold.refresh import ENGAGEMENT_COLUMNS, refresh_daily, refresh_engagement
from playlake.lake import STREAM_TABLE
from playlake.operators.calendar import date_filter
from playlake.operators.dedup import deduplicate_by_max
from playlake.operators.joins import prefilter_by_keys
from playlake.runtime.parallel import run_concurrently
from playlake.schemas import MOVIES, SESSIONS
from playlake.silver.cleaning import clean_rows, clean_sources
from playlake.silver.jobs import add_new_sessions, rebuild_table

_USER_ACTIVITY_COLUMNS = ("user_id", "watch_date", "watch_duration_minutes")


def user_engagement(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish and return each user's session count, total and average minutes and last watch date."""
    export = Export(spark, folder)
    mart = marts.user_engagement(
        marts.aggregate_by_user(export.sessions(*_USER_ACTIVITY_COLUMNS))
    )
    return _publish_and_read(export, root, "user_engagement", mart)


def top_movies(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish and return every watched title with its minutes and views, sorted by minutes descending."""
    export = Export(spark, folder)
    mart = marts.top_movies(
        _compute_title_totals(export), export.titles("movie_id", "title")
    )
    return _publish_and_read(export, root, "top_movies", mart)


def genre_popularity(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish and return views and watch minutes per primary genre, sorted by minutes descending."""
    export = Export(spark, folder)
    mart = marts.genre_popularity(
        _compute_title_totals(export), export.titles("movie_id", "genre_primary")
    )
    return _publish_and_read(export, root, "genre_popularity", mart)


def daily_active_users(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish and return distinct users and watch minutes per day, sorted by date."""
    export = Export(spark, folder)
    mart = marts.daily_active_users(
        marts.aggregate_by_day(export.sessions(*_USER_ACTIVITY_COLUMNS))
    )
    return _publish_and_read(export, root, "daily_active_users", mart)


def peak_hours(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish and return sessions and watch minutes per day, sorted by date."""
    export = Export(spark, folder)
    mart = marts.peak_hours(
        marts.aggregate_by_day(export.sessions(*_USER_ACTIVITY_COLUMNS))
    )
    return _publish_and_read(export, root, "peak_hours", mart)


def country_insights(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish and return sessions and watch minutes per viewing country, sorted by minutes descending."""
    export = Export(spark, folder)
    mart = marts.country_insights(
        export.sessions("location_country", "watch_duration_minutes")
    )
    return _publish_and_read(export, root, "country_insights", mart)


def ratings_vs_popularity(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish and return every title with its rating and views, most viewed first. Unwatched titles show one view."""
    export = Export(spark, folder)
    mart = marts.ratings_vs_popularity(
        _compute_title_totals(export), export.titles("movie_id", "title", "imdb_rating")
    )
    return _publish_and_read(export, root, "ratings_vs_popularity", mart)


def ratings_vs_popularity_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Return every title with its rating and views, most viewed first. Unwatched titles show zero views."""
    export = Export(spark, folder)
    mart = marts.ratings_vs_true_views(
        _compute_title_totals(export), export.titles("movie_id", "title", "imdb_rating")
    )
    return marts.sort_mart("ratings_vs_popularity", mart)


def completion_rate(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish and return the average progress percentage for each title."""
    export = Export(spark, folder)
    return _publish_and_read(
        export,
        root,
        "completion_rate",
        marts.completion_rate(_compute_title_totals(export)),
    )


def gold_job(
    spark: SparkSession, folder: str, root: str | None = None, runs: int = 2
) -> DataFrame:
    """Write the silver tables, publish all marts from them `runs` times, and summarise the published tables."""
    lake = Export(spark, folder).lake(root, MOVIES.name, SESSIONS.name, STREAM_TABLE)
    run_concurrently(
        spark,
        lambda: add_new_sessions(lake, FIRST_RUN_DATE),
        lambda: rebuild_table(lake, MOVIES, FIRST_RUN_DATE),
    )
    for _ in range(runs):
        build_gold(lake)
    return summarize_marts(lake)


def incremental_gold_job(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Publish all marts from the database feed, then update them incrementally with new sessions from the stream."""
    export = Export(spark, folder)
    lake = export.lake(root, MOVIES.name, SESSIONS.name)
    run_concurrently(
        spark,
        lambda: add_new_sessions(lake, FIRST_RUN_DATE),
        lambda: rebuild_table(lake, MOVIES, FIRST_RUN_DATE),
    )
    build_gold(lake)
    add_new_sessions(export.mount(lake, STREAM_TABLE), SECOND_RUN_DATE)
    build_gold(lake)
    return summarize_marts(lake)


def refresh_user_engagement(
    spark: SparkSession, folder: str, root: str | None = None, runs: int = 2
) -> DataFrame:
    """Build the engagement mart from the database feed, merge in the stream-only sessions, and return the mart.

    The stream batch is submitted `runs` times but applied only once, because the refresh is idempotent.
    """
    export = Export(spark, folder)
    lake = export.lake(root)
    columns = (SESSIONS.key, *_USER_ACTIVITY_COLUMNS)
    refresh_engagement(lake, export.batch_sessions(*columns), batch=1)
    stream_events = clean_rows(export.table(STREAM_TABLE), SESSIONS, through=columns)
    existing = prefilter_by_keys(
        export.table(SESSIONS.name), stream_events, SESSIONS.key
    )
    for _ in range(runs):
        mart = refresh_engagement(
            lake,
            deduplicate_by_max(stream_events, SESSIONS.key, unless_in=existing),
            batch=2,
        )
    return mart.read().select(*ENGAGEMENT_COLUMNS, "new_sessions")


def refresh_daily_marts(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Build the daily marts from the database feed, load the stream's sessions, and refresh only the affected dates.

    Returns both marts joined on `watch_date`, with `refreshed` set to true for those dates.
    """
    lake = Export(spark, folder).lake_with_batch_sessions(root)
    refresh_daily(lake, FIRST_RUN_DATE)
    add_new_sessions(lake, SECOND_RUN_DATE)
    refreshed_dates = refresh_daily(lake, SECOND_RUN_DATE)
    daily_users = lake.warehouse.read("daily_active_users")
    daily_sessions = lake.warehouse.read("peak_hours")
    joined = daily_users.join(
        daily_sessions, daily_users.watch_date.eqNullSafe(daily_sessions.watch_date)
    )
    daily_metrics = joined.select(
        daily_users.watch_date, "dau", "sessions", daily_sessions.total_watch_minutes
    )
    return daily_metrics.withColumn("refreshed", date_filter(refreshed_dates))


def session_details(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write and return the sessions enriched with title and account attributes."""
    export = Export(spark, folder)
    details = wide.session_details(
        export.sessions(*wide.SESSION_FACT_COLUMNS),
        export.titles("movie_id", *wide.TITLE_ATTRIBUTES),
        export.accounts("user_id", "age", "country", "subscription_plan"),
        keys_from=clean_sources(
            export.feeds, SESSIONS, through=["user_id", "movie_id"]
        ),
    )
    return wide.write_partitioned_by_date(
        export.lake(root), "session_details", details
    ).read()


def daily_title_country_rollup(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write and return the additive rollup by day, title and country."""
    export = Export(spark, folder)
    sessions = export.sessions(
        "movie_id",
        "watch_date",
        "watch_duration_minutes",
        "progress_percentage",
        "location_country",
    )
    rollup = wide.daily_title_country_rollup(sessions)
    return wide.write_partitioned_by_date(
        export.lake(root), "daily_title_country_rollup", rollup
    ).read()


def _compute_title_totals(export: Export) -> DataFrame:
    return marts.aggregate_by_title(
        export.sessions("movie_id", "watch_duration_minutes", "progress_percentage")
    )


def _publish_and_read(
    export: Export, root: str | None, name: str, mart: DataFrame
) -> DataFrame:
    warehouse = export.lake(root).warehouse
    warehouse.publish(name, mart)
    return marts.sort_mart(name, warehouse.read(name))
