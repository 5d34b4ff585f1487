"""Test reports on small datasets against hand-calculated results."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, date, datetime

import pytest

from playlake.analytics import audience, load, subscriptions, titles
from playlake.quality.reports import profile_columns
from tests.helpers import to_multiset

PLAY_SCHEMA = "user_id bigint, watch_date date"


def feb(day):
    return date(2025, 2, day)


def test_weekly_lifecycle_counts_churn_only_for_complete_weeks_and_ignores_future_dates(
    spark,
):
    plays = [
        (1, feb(10)),
        (1, feb(17)),
        (2, feb(16)),
        (2, feb(25)),
        (3, feb(18)),
        (3, date(2031, 1, 1)),
    ]
    sessions = spark.createDataFrame([*plays, (None, feb(10))], PLAY_SCHEMA)
    complete_weeks = [(feb(10), 2, 2, 0, 0, 0), (feb(17), 2, 1, 1, 0, 1)]
    for run_date, churned in [(date(2025, 3, 1), None), (date(2025, 3, 3), 2)]:
        assert to_multiset(
            audience.compute_weekly_lifecycle(sessions, run_date)
        ) == Counter([*complete_weeks, (feb(24), 1, 0, 0, 1, churned)])


def test_outlier_inactive_and_misdated_spend_is_reported_as_doubtful(spark):
    accounts = spark.createDataFrame(
        [
            (1, True, 12.0),
            (2, True, 9000.0),
            (3, False, 8.0),
            (4, None, 4.0),
            (5, True, -3.0),
        ],
        "user_id bigint, is_active boolean, monthly_spend double",
    )
    plays = [
        (1, feb(1), 10, 30),
        (1, date(1970, 1, 2), 10, 8),
        *((user, feb(2), 20, 10) for user in range(1, 6)),
    ]
    sessions = spark.createDataFrame(
        plays, f"{PLAY_SCHEMA}, movie_id bigint, watch_duration_minutes int"
    )
    assert to_multiset(
        subscriptions.attribute_spend(sessions, accounts, feb(2), feb(28))
    ) == Counter(
        [
            (feb(1), 10, 1, 30, 9.0, 0.0),
            (feb(1), 20, 1, 10, 3.0, 9012.0),
            (date(1970, 1, 1), 10, 0, 0, 0.0, 12.0),
        ]
    )


def test_as_of_join_uses_latest_version_on_or_before_watch_date(spark, either_join):
    versions = spark.createDataFrame(
        [(1, feb(1), "Basic", 5.0, True), (1, feb(10), None, 9.0, False)],
        "user_id bigint, extract_date date, subscription_plan string, monthly_spend double, is_active boolean",
    )
    unmatched_plays = [(1, date(2025, 1, 31)), (1, None), (2, feb(9)), (None, feb(9))]
    sessions = spark.createDataFrame(
        [(1, feb(9)), (1, feb(10)), *unmatched_plays], PLAY_SCHEMA
    )
    assert to_multiset(subscriptions.join_plans_as_of(sessions, versions)) == Counter(
        [
            (1, feb(9), feb(1), "Basic", 5.0, True),
            (1, feb(10), feb(10), None, 9.0, False),
        ]
        + [(*play, None, None, None, None) for play in unmatched_plays]
    )


def test_plan_migrations_classify_joined_left_stayed_and_switched_accounts(spark):
    schema = "user_id bigint, subscription_plan string, is_active boolean, monthly_spend double"
    before = [
        (1, "Basic", True, 5.0),
        (2, "Basic", True, 5.0),
        (3, "Plus", True, 9.0),
        (4, "Plus", False, 9.0),
    ]
    after = [
        (1, " BASIC", True, 6.0),
        (2, "Plus", True, 9.0),
        (3, "Plus", False, 9.0),
        (4, "Plus", True, 8.0),
    ]
    assert to_multiset(
        subscriptions.compute_plan_migrations(
            *(spark.createDataFrame(rows, schema) for rows in (before, after))
        )
    ) == {
        ("stayed", "basic", "basic", 1, 5.0, 6.0): 1,
        ("switched", "basic", "plus", 1, 5.0, 9.0): 1,
        ("left", "plus", None, 1, 9.0, None): 1,
        ("joined", None, "plus", 1, None, 8.0): 1,
    }


def test_retention_is_monthly_active_share_of_cohort(spark):
    signups = [(1, date(2024, 12, 31)), (2, date(2024, 12, 1)), (3, feb(20)), (4, None)]
    accounts = spark.createDataFrame(
        signups, "user_id bigint, subscription_start_date date"
    )
    plays = [
        (1, date(2024, 12, 5)),
        (1, feb(1)),
        (1, feb(2)),
        (2, feb(3)),
        (3, date(2025, 1, 9)),
        (4, feb(1)),
    ]
    assert to_multiset(
        subscriptions.compute_cohort_retention(
            spark.createDataFrame(plays, PLAY_SCHEMA), accounts
        )
    ) == Counter([(date(2024, 12, 1), 0, 2, 1, 0.5), (date(2024, 12, 1), 2, 2, 2, 1.0)])


def test_rolling_active_users_counts_distinct_users_per_window(spark):
    plays = [
        (1, feb(1)),
        (1, feb(1)),
        (1, feb(7)),
        (2, feb(1)),
        (3, date(2025, 1, 9)),
        (None, feb(8)),
    ]
    assert to_multiset(
        audience.compute_rolling_active_users(
            spark.createDataFrame(plays, PLAY_SCHEMA), feb(7), feb(8)
        )
    ) == Counter([(feb(7), 1, 2, 3, 1 / 3), (feb(8), 0, 1, 2, 0.0)])


def test_peak_concurrency_splits_at_midnight_and_treats_adjacent_sessions_as_disjoint(
    spark,
):
    def make_timestamp(day, hour, minute):
        return datetime(2025, 2, day, hour, minute, tzinfo=UTC)

    plays = [
        (make_timestamp(1, 23, 0), 30),
        (make_timestamp(1, 23, 30), 60),
        (make_timestamp(2, 0, 10), 5),
        (make_timestamp(2, 0, 12), 9999),
        (None, 5),
    ]
    sessions = spark.createDataFrame(
        plays, "started_at timestamp, watch_duration_minutes int"
    )
    assert to_multiset(load.compute_peak_concurrency(sessions)) == Counter(
        [(feb(1), 1, 23 * 60), (feb(2), 2, 10)]
    )


def test_longest_streak_ties_break_by_earliest_start(spark):
    plays = [(1, feb(day)) for day in (1, 3, 4, 4, 6, 7)] + [
        (2, feb(28)),
        (2, date(2025, 3, 1)),
        (2, None),
    ]
    assert to_multiset(
        audience.compute_streaks(spark.createDataFrame(plays, PLAY_SCHEMA))
    ) == Counter(
        [(1, 5, 3, 2, feb(3), feb(4)), (2, 2, 1, 2, feb(28), date(2025, 3, 1))]
    )


def test_unfinished_titles_require_partial_progress_in_latest_session(spark):
    progress_rows = [
        (1, 1, 40.0),
        (1, 2, 95.0),
        (2, 1, 99.0),
        (2, 3, 30.0),
        (3, 4, 2.0),
        (4, 5, 90.0),
        (4, 9, 100.0),
    ]
    plays = [
        (1, feb(day), session_id, movie, progress)
        for session_id, (movie, day, progress) in enumerate(progress_rows)
    ]
    sessions = spark.createDataFrame(
        plays,
        f"{PLAY_SCHEMA}, session_id bigint, movie_id bigint, progress_percentage float",
    )
    catalogue = spark.range(5).selectExpr(
        "id AS movie_id", "concat('Part ', id) AS title"
    )
    assert to_multiset(
        audience.find_unfinished_titles(sessions, catalogue, feb(9))
    ) == Counter([(1, 1, 4, "Part 4", feb(5), 90.0), (1, 2, 2, "Part 2", feb(3), 30.0)])


def test_rating_correlation_includes_unwatched_titles_and_requires_nonzero_variance(
    spark,
):
    title_rows = [
        (1, "Drama", 1.0),
        (2, "Drama", 2.0),
        (3, "Drama", 3.0),
        (4, "Drama", None),
        (5, "News", 7.0),
    ]
    catalogue = spark.createDataFrame(
        title_rows, "movie_id bigint, genre_primary string, imdb_rating float"
    )
    sessions = spark.createDataFrame([(2,), *[(3,)] * 5, (4,), (5,)], "movie_id bigint")
    drama, news = sorted(
        titles.compute_rating_correlation(sessions, catalogue).collect()
    )
    # Deviations from the mean are (-1, 0, 1) for ratings and (-2, -1, 3) for session counts.
    assert (drama, news) == (
        ("Drama", 3, pytest.approx(5 / (2 * 14) ** 0.5), 1.0),
        ("News", 1, None, None),
    )


def test_column_profile_excludes_nulls_from_most_frequent_value(spark):
    df = spark.createDataFrame(
        [(1, None), (1, None), (2, None), (None, feb(1))], PLAY_SCHEMA
    )
    assert to_multiset(profile_columns({"plays": df})) == Counter(
        [("plays", "user_id", 4, 1, 2, 0.5), ("plays", "watch_date", 4, 3, 1, 0.25)]
    )
