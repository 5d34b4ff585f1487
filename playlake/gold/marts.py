"""Mart transformations: aggregate silver rows into totals, then derive the marts from those totals.

Sessions are aggregated by title before the catalogue join, so both sides have one row per title and
popular titles cause no skew. Four marts share that aggregation, and the two daily marts share
another. Marts are built unsorted because row order is not preserved in storage; see
`sort_mart`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    try_divide,
)


def total_watch_minutes() -> Column:
    """Return the sum of non-null session durations, an aggregate used by most marts."""
    return F.sum("watch_duration_minutes").alias("total_watch_minutes")


def progress_aggregates() -> list[Column]:
    """Return the sum and count used to compute average progress. Unlike the average, they are additive."""
    return [
        F.sum("progress_percentage").alias("progress_sum"),
        count("progress_percentage").alias("progress_count"),
    ]


def aggregate_by_user(sessions: DataFrame) -> DataFrame:
    """Aggregate session counts, watch minutes and last watch date by `user_id`, including null and unknown ids."""
    return sessions.groupBy("user_id").agg(
        count("*").alias("sessions"),
        total_watch_minutes(),
        count("watch_duration_minutes").alias("timed_sessions"),
        F.max("watch_date").alias("last_watch_date"),
    )


def aggregate_by_title(sessions: DataFrame) -> DataFrame:
    """Aggregate views, watch minutes and progress by `movie_id`, including null and unknown ids."""
    return sessions.groupBy("movie_id").agg(
        count("*").alias("total_views"), total_watch_minutes(), *progress_aggregates()
    )


def aggregate_by_day(sessions: DataFrame) -> DataFrame:
    """Aggregate distinct users, session counts and watch minutes by `watch_date`."""
    return sessions.groupBy("watch_date").agg(
        count_distinct("user_id").alias("dau"),
        count("*").alias("sessions"),
        total_watch_minutes(),
    )


def country_insights(sessions: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate sessions and watch minutes by viewing country and `extra_keys`. The mart itself uses no extra keys."""
    by_country = sessions.groupBy(col("location_country").alias("country"), *extra_keys)
    return by_country.agg(count("*").alias("sessions"), total_watch_minutes())


def user_engagement(per_user: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each user's session count, total and average minutes and last watch date, plus any `extra_columns`."""
    avg_minutes = try_divide("total_watch_minutes", "timed_sessions").alias(
        "avg_session_minutes"
    )
    return per_user.select(
        "user_id",
        "sessions",
        "total_watch_minutes",
        avg_minutes,
        "last_watch_date",
        *extra_columns,
    )


def top_movies(per_title: DataFrame, titles: DataFrame) -> DataFrame:
    """Return watch minutes and views for every catalogue title that was watched."""
    return per_title.join(titles, "movie_id").select(
        "movie_id", "title", "total_watch_minutes", "total_views"
    )


def genre_popularity(per_title: DataFrame, titles: DataFrame) -> DataFrame:
    """Aggregate views and watch minutes by primary genre."""
    by_genre = per_title.join(titles, "movie_id").groupBy(
        col("genre_primary").alias("genre")
    )
    return by_genre.agg(
        F.sum("total_views").alias("views"),
        F.sum("total_watch_minutes").alias("total_watch_minutes"),
    )


def ratings_vs_popularity(per_title: DataFrame, titles: DataFrame) -> DataFrame:
    """Return every catalogue title with its IMDb rating, views and watch minutes.

    An unwatched title shows one view and null minutes, which is what the consumers of this mart expect.
    `ratings_vs_true_views` shows zeros instead.
    """
    return _join_title_ratings(per_title, titles).fillna({"total_views": 1})


def ratings_vs_true_views(per_title: DataFrame, titles: DataFrame) -> DataFrame:
    """Return every catalogue title with its IMDb rating, views and watch minutes, filling null totals with 0."""
    return _join_title_ratings(per_title, titles).fillna(
        {"total_views": 0, "total_watch_minutes": 0}
    )


def _join_title_ratings(per_title: DataFrame, titles: DataFrame) -> DataFrame:
    joined = titles.join(per_title, "movie_id", "left")
    return joined.select(
        "movie_id", "title", "imdb_rating", "total_views", "total_watch_minutes"
    )


def completion_rate(per_title: DataFrame) -> DataFrame:
    """Return the average progress percentage (0 to 100) for each title."""
    return per_title.select(
        "movie_id",
        try_divide("progress_sum", "progress_count").alias("avg_completion_rate"),
    )


def daily_active_users(per_day: DataFrame) -> DataFrame:
    """Return distinct users and watch minutes per day."""
    return per_day.select("watch_date", "dau", "total_watch_minutes")


def peak_hours(per_day: DataFrame) -> DataFrame:
    """Return sessions and watch minutes per day, not per hour, because the batch source has no time of day."""
    return per_day.select("watch_date", "sessions", "total_watch_minutes")


def sort_mart(name: str, mart: DataFrame) -> DataFrame:
    """Sort the named mart in the order its consumers expect, if it has one."""
    match name:
        case "top_movies" | "genre_popularity" | "country_insights":
            return mart.orderBy(desc_nulls_last("total_watch_minutes"))
        case "daily_active_users" | "peak_hours":
            return mart.orderBy(asc_nulls_first("watch_date"))
        case "ratings_vs_popularity":
            return mart.orderBy(desc("total_views"))
    return mart
