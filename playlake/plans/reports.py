"""Report and model jobs that read from an existing lake and publish their results to gold."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from playlake.analytics import audience, load, sketches, subscriptions, titles
from playlake.analytics.subscriptions import PLAY_COLUMNS
from playlake.gold import marts
from playlake.lake import MONTHLY_USERS_TABLE, SHARING_REVIEWS_TABLE, STREAM_TABLE, Lake
from playlake.models.churn import predict_churn_risk
from playlake.models.forecast import forecast_sessions
from playlake.models.ratings import compute_adjusted_ratings, predict_ratings
from playlake.models.recommendations import recommend
from playlake.models.segments import segment_by_taste
from playlake.models.sharing import predict_sharing_probability, score_account_sharing
from playlake.quality import reports as quality
from playlake.runtime.scratch import scratch_scope
from playlake.schemas import AUDIT, MOVIES, SESSIONS, USERS
from playlake.silver.cleaning import clean_table
from playlake.silver.history import (
    account_versions,
    accounts_as_of,
    account_history_table,
)
from playlake.silver.jobs import read_watch_sources
from playlake.silver.merging import current_accounts, snapshot_changes
from playlake.sources.database import WATCH_DAY


@dataclass(frozen=True)
class ReportInputs:
    """Input tables for reports. Periods end the day before `run_date`, and models train on all data before `run_date`."""

    lake: Lake
    run_date: date
    period_days: int = 90

    @property
    def sessions(self) -> DataFrame:
        """The silver watch history table."""
        return self.lake.sessions.read()

    @property
    def titles(self) -> DataFrame:
        """The silver movies table."""
        return self.lake.table("silver", MOVIES.name).read()

    @property
    def accounts(self) -> DataFrame:
        """The silver users table, excluding rows soft-deleted by a merge."""
        return current_accounts(self.lake)

    @property
    def accounts_then_and_now(self) -> tuple[DataFrame, DataFrame]:
        """Account snapshots as of the period start and the run date, read from the account history."""
        history = account_history_table(self.lake).read()
        return accounts_as_of(history, self.period[0]), accounts_as_of(
            history, self.run_date
        )

    @property
    def monthly_accounts(self) -> DataFrame:
        """The version of each account in each monthly bronze extract."""
        return account_versions(self.lake.table("bronze", MONTHLY_USERS_TABLE).read())

    @property
    def silver(self) -> dict[str, DataFrame]:
        """The silver tables keyed by name, without their audit columns."""
        tables = {
            MOVIES.name: self.titles,
            USERS.name: self.accounts,
            SESSIONS.name: self.sessions,
        }
        return {name: df.drop(*AUDIT) for name, df in tables.items()}

    @property
    def bronze(self) -> dict[str, DataFrame]:
        """The bronze tables keyed by name, with source columns only."""
        feeds = read_watch_sources(self.lake)
        extracts = {
            entity.name: self.lake.table("bronze", entity.name).read()
            for entity in (MOVIES, USERS)
        }
        return {
            **extracts,
            SESSIONS.name: feeds["batch"].drop("run", WATCH_DAY),
            STREAM_TABLE: feeds["stream"],
        }

    @property
    def play_reports(self) -> DataFrame:
        """Raw play reports from the bronze stream table."""
        return read_watch_sources(self.lake)["stream"]

    @property
    def batch_sessions(self) -> DataFrame:
        """Cleaned sessions from the database feed only."""
        return clean_table([read_watch_sources(self.lake)["batch"]], SESSIONS)

    @property
    def stream_sessions(self) -> DataFrame:
        """Cleaned sessions from the stream feed only, including `started_at`, which silver drops."""
        return clean_table(
            [self.play_reports], SESSIONS, extra={"started_at": "timestamp"}
        )

    @property
    def period(self) -> tuple[date, date]:
        """The inclusive start and end dates for reports that have a row for every day."""
        return self.run_date - timedelta(
            days=self.period_days
        ), self.run_date - timedelta(days=1)


REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "cast_failure_report": lambda inputs: quality.count_cast_failures(inputs.bronze),
    "duplicate_key_report": lambda inputs: quality.find_duplicate_keys(inputs.bronze),
    "silver_column_profile": lambda inputs: quality.profile_columns(inputs.silver),
    "users_snapshot_changes": lambda inputs: snapshot_changes(
        *inputs.accounts_then_and_now, USERS.key
    ),
    "orphan_references": lambda inputs: quality.find_orphan_keys(
        inputs.sessions, inputs.titles, inputs.accounts
    ),
    "batch_stream_reconciliation": lambda inputs: quality.reconcile_feeds(
        inputs.batch_sessions, inputs.stream_sessions
    ),
    "arrival_delay_report": lambda inputs: quality.summarize_arrival_delays(
        inputs.play_reports
    ),
    "ratings_vs_popularity_fixed": lambda inputs: marts.ratings_vs_true_views(
        marts.aggregate_by_title(inputs.sessions), inputs.titles
    ),
    "top_movies_n": lambda inputs: titles.get_top_titles(
        inputs.sessions, inputs.titles
    ),
    "top_movies_per_country": lambda inputs: titles.get_top_titles_per_country(
        inputs.sessions, inputs.titles
    ),
    "genre_monthly_trend": lambda inputs: titles.compute_genre_trend(
        inputs.sessions, inputs.titles
    ),
    "rating_popularity_correlation": lambda inputs: titles.compute_rating_correlation(
        inputs.sessions, inputs.titles
    ),
    "title_launch_curve": lambda inputs: titles.compute_launch_curves(
        inputs.sessions, inputs.titles
    ),
    "completion_percentiles": lambda inputs: titles.compute_progress_quartiles(
        inputs.sessions
    ),
    "co_viewed_titles": lambda inputs: titles.find_co_viewed_titles(inputs.sessions),
    "title_rank": lambda inputs: titles.compute_title_pagerank(inputs.sessions),
    "engagement_by_plan": lambda inputs: subscriptions.compute_plan_engagement(
        inputs.sessions, inputs.accounts
    ),
    "plan_migrations": lambda inputs: subscriptions.compute_plan_migrations(
        *inputs.accounts_then_and_now
    ),
    "title_revenue_attribution": lambda inputs: subscriptions.attribute_spend(
        inputs.sessions, inputs.accounts, *inputs.period
    ),
    "session_plan_as_of": lambda inputs: subscriptions.join_plans_as_of(
        inputs.sessions.select(*PLAY_COLUMNS), inputs.monthly_accounts
    ),
    "viewer_lifecycle": lambda inputs: audience.compute_weekly_lifecycle(
        inputs.sessions, inputs.run_date
    ),
    "continue_watching": lambda inputs: audience.find_unfinished_titles(
        inputs.sessions, inputs.titles, inputs.run_date
    ),
    "rolling_active_users": lambda inputs: audience.compute_rolling_active_users(
        inputs.sessions, *inputs.period
    ),
    "retention_cohorts": lambda inputs: subscriptions.compute_cohort_retention(
        inputs.sessions, inputs.accounts
    ),
    "watch_streaks": lambda inputs: audience.compute_streaks(inputs.sessions),
    "lapsed_subscribers": lambda inputs: subscriptions.find_lapsed_accounts(
        inputs.sessions, inputs.accounts, inputs.run_date
    ),
    "user_favourite_genre": lambda inputs: audience.compute_favourite_genres(
        inputs.sessions, inputs.titles
    ),
    "linked_accounts": lambda inputs: audience.link_accounts(inputs.accounts),
    "peak_hours_hourly": lambda inputs: load.compute_hourly_load(
        inputs.stream_sessions
    ),
    "peak_concurrent_sessions": lambda inputs: load.compute_peak_concurrency(
        inputs.stream_sessions
    ),
    "device_quality_cube": lambda inputs: load.build_device_quality_cube(
        inputs.sessions
    ),
    "daily_volume_anomalies": lambda inputs: load.detect_volume_anomalies(
        inputs.sessions, *inputs.period
    ),
    "approx_daily_active_users": lambda inputs: sketches.estimate_daily_active_users(
        inputs.sessions
    ),
    "daily_viewer_sketches": lambda inputs: sketches.build_viewer_sketches(
        inputs.sessions
    ),
    "approx_monthly_reach": lambda inputs: sketches.estimate_monthly_reach(
        inputs.lake.table("gold", "daily_viewer_sketches").read()
    ),
    "approx_watch_quantiles": lambda inputs: sketches.estimate_duration_quantiles(
        inputs.sessions
    ),
    "approx_heavy_titles": lambda inputs: sketches.find_heavy_hitter_titles(
        inputs.sessions
    ),
    "adjusted_title_ratings": lambda inputs: compute_adjusted_ratings(inputs.sessions),
    "recommend_titles": lambda inputs: recommend(
        inputs.sessions, inputs.titles, inputs.run_date
    ),
    "predict_user_rating": lambda inputs: predict_ratings(
        inputs.sessions, inputs.titles, inputs.run_date
    ),
    "predict_churn": lambda inputs: predict_churn_risk(
        inputs.sessions, inputs.run_date
    ),
    "viewer_segments": lambda inputs: segment_by_taste(inputs.sessions, inputs.titles),
    "forecast_daily_sessions": lambda inputs: forecast_sessions(
        inputs.sessions, inputs.run_date
    ),
    "detect_shared_accounts": lambda inputs: score_account_sharing(
        inputs.sessions, inputs.stream_sessions, inputs.accounts
    ),
    "predict_account_sharing": lambda inputs: predict_sharing_probability(
        REPORTS["detect_shared_accounts"](inputs),
        inputs.lake.table("bronze", SHARING_REVIEWS_TABLE).read(),
        inputs.run_date,
    ),
}


def publish_report(name: str, inputs: ReportInputs) -> None:
    """Compute the named report from `REPORTS` and overwrite the gold table of the same name."""
    with scratch_scope(inputs.lake.spark):
        inputs.lake.warehouse.publish(name, REPORTS[name](inputs))
