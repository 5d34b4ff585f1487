"""Entry points that run the reports on an export's silver data. See `playlake.export`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playlake.analytics import audience, load, sketches, subscriptions, titles
from playlake.export import FIRST_RUN_DATE, Export
from playlake.lake import MONTHLY_USERS_TABLE
from playlake.schemas import SESSIONS
from playlake.silver.cleaning import clean_sources
from playlake.silver.history import account_versions


def top_movies_n(spark: SparkSession, export_dir: str, n: int = 10) -> DataFrame:
    """Return the top `n` titles by watch minutes."""
    export = Export(spark, export_dir)
    sessions = export.sessions("movie_id", "watch_duration_minutes")
    return titles.get_top_titles(sessions, export.titles("movie_id", "title"), n)


def top_movies_per_country(
    spark: SparkSession, export_dir: str, n: int = 10
) -> DataFrame:
    """Return the top `n` titles by watch minutes in each viewing country."""
    export = Export(spark, export_dir)
    sessions = export.sessions("movie_id", "watch_duration_minutes", "location_country")
    return titles.get_top_titles_per_country(
        sessions, export.titles("movie_id", "title"), n
    )


def genre_monthly_trend(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return monthly views, view share and month-over-month growth for each genre."""
    export = Export(spark, export_dir)
    return titles.compute_genre_trend(
        export.sessions("movie_id", "watch_date"),
        export.titles("movie_id", "genre_primary"),
    )


def rating_popularity_correlation(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the correlation between title ratings and views for each genre."""
    export = Export(spark, export_dir)
    catalogue = export.titles("movie_id", "genre_primary", "imdb_rating")
    return titles.compute_rating_correlation(export.sessions("movie_id"), catalogue)


def title_launch_curve(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return daily views and first-time viewers for each title's first four weeks."""
    export = Export(spark, export_dir)
    sessions = export.sessions("user_id", "movie_id", "watch_date")
    return titles.compute_launch_curves(
        sessions, export.titles("movie_id", "added_to_platform")
    )


def completion_percentiles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return exact watch progress quartiles for each title, showing where viewers drop off."""
    return titles.compute_progress_quartiles(
        Export(spark, export_dir).sessions("movie_id", "progress_percentage")
    )


def co_viewed_titles(spark: SparkSession, export_dir: str) -> DataFrame:
    """For each title, return the five titles with the highest audience overlap."""
    return titles.find_co_viewed_titles(
        Export(spark, export_dir).sessions("user_id", "movie_id")
    )


def title_rank(spark: SparkSession, export_dir: str) -> DataFrame:
    """Score titles by PageRank over viewers' title-to-title transitions."""
    return titles.compute_title_pagerank(
        Export(spark, export_dir).sessions(
            "session_id", "user_id", "movie_id", "watch_date"
        )
    )


def engagement_by_plan(spark: SparkSession, export_dir: str) -> DataFrame:
    """Aggregate accounts, spend and viewing activity by subscription plan and home country."""
    export = Export(spark, export_dir)
    accounts = export.accounts(
        "user_id", "country", "subscription_plan", "monthly_spend"
    )
    return subscriptions.compute_plan_engagement(
        export.sessions("user_id", "watch_duration_minutes"), accounts
    )


def plan_migrations(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return counts and spend for accounts that joined, left, stayed or switched plans between the two extracts."""
    export = Export(spark, export_dir)
    columns = ("user_id", "subscription_plan", "is_active", "monthly_spend")
    return subscriptions.compute_plan_migrations(
        export.accounts(*columns), export.later().accounts(*columns)
    )


def title_revenue_attribution(
    spark: SparkSession,
    export_dir: str,
    start_date: date = date(2024, 11, 1),
    end_date: date = date(2025, 2, 28),
) -> DataFrame:
    """Attribute each account's monthly spend to its watched titles, as paid or doubtful spend per month and title."""
    export = Export(spark, export_dir)
    sessions = export.sessions(
        "user_id", "movie_id", "watch_date", "watch_duration_minutes"
    )
    accounts = export.accounts("user_id", "is_active", "monthly_spend")
    return subscriptions.attribute_spend(sessions, accounts, start_date, end_date)


def session_plan_as_of(spark: SparkSession, export_dir: str) -> DataFrame:
    """Join each session to its account's plan, spend and status from the latest monthly extract as of its date."""
    export = Export(spark, export_dir)
    return subscriptions.join_plans_as_of(
        export.sessions(*subscriptions.PLAY_COLUMNS),
        account_versions(export.table(MONTHLY_USERS_TABLE)),
        keys_from=clean_sources(export.feeds, SESSIONS, through=["user_id"]),
    )


def viewer_lifecycle(
    spark: SparkSession, export_dir: str, run_date: date = FIRST_RUN_DATE
) -> DataFrame:
    """Count new, retained and returned viewers per week, plus churned viewers for complete weeks."""
    return audience.compute_weekly_lifecycle(
        Export(spark, export_dir).sessions("user_id", "watch_date"), run_date
    )


def continue_watching(
    spark: SparkSession, export_dir: str, run_date: date = FIRST_RUN_DATE, n: int = 10
) -> DataFrame:
    """Return each user's most recent unfinished titles and their resume positions."""
    export = Export(spark, export_dir)
    sessions = export.sessions(
        "session_id", "user_id", "movie_id", "watch_date", "progress_percentage"
    )
    return audience.find_unfinished_titles(
        sessions, export.titles("movie_id", "title"), run_date, n
    )


def rolling_active_users(
    spark: SparkSession,
    export_dir: str,
    start_date: date = date(2024, 11, 1),
    end_date: date = date(2025, 2, 28),
) -> DataFrame:
    """Return exact daily, weekly and monthly active users for each day in the date range."""
    return audience.compute_rolling_active_users(
        Export(spark, export_dir).sessions("user_id", "watch_date"),
        start_date,
        end_date,
    )


def retention_cohorts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return monthly viewing retention for each subscription-month cohort."""
    export = Export(spark, export_dir)
    accounts = export.accounts("user_id", "subscription_start_date")
    return subscriptions.compute_cohort_retention(
        export.sessions("user_id", "watch_date"), accounts
    )


def watch_streaks(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each user's longest streak of consecutive viewing days."""
    return audience.compute_streaks(
        Export(spark, export_dir).sessions("user_id", "watch_date")
    )


def lapsed_subscribers(
    spark: SparkSession, export_dir: str, run_date: date = FIRST_RUN_DATE
) -> DataFrame:
    """Return active subscribers with no sessions in the 30 days before `run_date`."""
    export = Export(spark, export_dir)
    accounts = export.accounts(
        "user_id", "subscription_plan", "is_active", "monthly_spend"
    )
    return subscriptions.find_lapsed_accounts(
        export.sessions("user_id", "watch_date"), accounts, run_date
    )


def user_favourite_genre(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each user's most viewed genre and its share of their views."""
    export = Export(spark, export_dir)
    sessions = export.sessions("session_id", "user_id", "movie_id")
    return audience.compute_favourite_genres(
        sessions, export.titles("movie_id", "genre_primary")
    )


def linked_accounts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Group accounts by shared emails and phone numbers to find duplicate sign-ups and households."""
    return audience.link_accounts(
        Export(spark, export_dir).accounts("user_id", "email", "phone")
    )


def peak_hours_hourly(spark: SparkSession, export_dir: str) -> DataFrame:
    """Aggregate sessions and minutes by hour of day from the stream feed, the only feed with time-of-day data."""
    return load.compute_hourly_load(
        Export(spark, export_dir).stream_sessions(
            "watch_duration_minutes", "started_at"
        )
    )


def peak_concurrent_sessions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return peak concurrent sessions per day, for capacity planning."""
    return load.compute_peak_concurrency(
        Export(spark, export_dir).stream_sessions(
            "watch_duration_minutes", "started_at"
        )
    )


def device_quality_cube(spark: SparkSession, export_dir: str) -> DataFrame:
    """Aggregate sessions, viewers, minutes and downloads by device and video quality, with subtotals and a total."""
    columns = (
        "user_id",
        "device_type",
        "watch_duration_minutes",
        "quality",
        "is_download",
    )
    return load.build_device_quality_cube(Export(spark, export_dir).sessions(*columns))


def daily_volume_anomalies(
    spark: SparkSession,
    export_dir: str,
    start_date: date = date(2024, 11, 29),
    end_date: date = date(2025, 2, 28),
) -> DataFrame:
    """Return daily session counts for the date range, flagging deviations from the same weekday in prior weeks."""
    return load.detect_volume_anomalies(
        Export(spark, export_dir).sessions("watch_date"), start_date, end_date
    )


def approx_daily_active_users(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimate distinct viewers per day."""
    return sketches.estimate_daily_active_users(
        Export(spark, export_dir).sessions(
            "user_id", "watch_date", "watch_duration_minutes"
        )
    )


def approx_monthly_reach(
    spark: SparkSession, export_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write an HLL sketch of viewers per day and country, then merge the sketches to estimate monthly reach."""
    export = Export(spark, export_dir)
    sketch_table = export.lake(lake_root).table("gold", "daily_viewer_sketches")
    sketch_table.overwrite(
        sketches.build_viewer_sketches(
            export.sessions("user_id", "watch_date", "location_country")
        )
    )
    return sketches.estimate_monthly_reach(sketch_table.read())


def approx_watch_quantiles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of session duration per device type."""
    return sketches.estimate_duration_quantiles(
        Export(spark, export_dir).sessions("device_type", "watch_duration_minutes")
    )


def approx_heavy_titles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return titles that account for at least 1% of all sessions, with estimated views."""
    return sketches.find_heavy_hitter_titles(
        Export(spark, export_dir).sessions("movie_id")
    )
