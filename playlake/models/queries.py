"""Entry points that train and apply the models on an export's silver tables. See `playlake.export`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playlake.export import Export
from playlake.lake import SHARING_REVIEWS_TABLE
from playlake.models.churn import predict_churn_risk
from playlake.models.forecast import forecast_sessions
from playlake.models.ratings import compute_adjusted_ratings, predict_ratings
from playlake.models.recommendations import recommend
from playlake.models.segments import segment_by_taste
from playlake.models.sharing import predict_sharing_probability, score_account_sharing

# Default training cut-off: models are trained on sessions before this date.
CUT_OFF = date(2025, 2, 1)


def adjusted_title_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return title ratings adjusted for user bias and small sample sizes."""
    return compute_adjusted_ratings(
        Export(spark, folder).sessions("user_id", "movie_id", "user_rating")
    )


def recommend_titles(
    spark: SparkSession, folder: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Recommend the top ten unwatched titles for each user."""
    export = Export(spark, folder)
    sessions = export.sessions("user_id", "movie_id", "watch_date")
    return recommend(sessions, export.titles("movie_id", "genre_primary"), cut_off)


def predict_user_rating(
    spark: SparkSession, folder: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Return the predicted and actual rating for each rated session on or after the cut-off."""
    export = Export(spark, folder)
    return predict_ratings(
        export.sessions(),
        export.titles("movie_id", "genre_primary", "imdb_rating"),
        cut_off,
    )


def predict_churn(
    spark: SparkSession, folder: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Predict the probability that each recently active user has no sessions in the four weeks from the cut-off."""
    return predict_churn_risk(
        Export(spark, folder).sessions("user_id", "watch_date"), cut_off
    )


def viewer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into at most eight segments by genre preference."""
    export = Export(spark, folder)
    sessions = export.sessions("session_id", "user_id", "movie_id")
    return segment_by_taste(sessions, export.titles("movie_id", "genre_primary"))


def forecast_daily_sessions(
    spark: SparkSession, folder: str, start: date = date(2025, 2, 15)
) -> DataFrame:
    """Return a 14-day forecast of daily sessions per country, alongside the actual counts."""
    return forecast_sessions(
        Export(spark, folder).sessions("watch_date", "location_country"), start
    )


def detect_shared_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Score accounts for sharing outside the household, and include the signals behind each score."""
    export = Export(spark, folder)
    return score_account_sharing(
        export.sessions("user_id", "watch_date", "device_type", "location_country"),
        export.stream_sessions(
            "user_id", "watch_duration_minutes", "location_country", "started_at"
        ),
        export.accounts("user_id", "country", "subscription_plan"),
    )


def predict_account_sharing(
    spark: SparkSession, folder: str, cut_off: date = date(2025, 3, 21)
) -> DataFrame:
    """Predict the probability that a manual review finds each account shared, training on pre-cut-off reviews."""
    return predict_sharing_probability(
        detect_shared_accounts(spark, folder),
        Export(spark, folder).table(SHARING_REVIEWS_TABLE),
        cut_off,
    )
