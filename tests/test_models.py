"""Test that models beat simple baselines on held-out data, avoid data leakage, and handle edge-case rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from playlake.export import Export
from playlake.lake import STREAM_TABLE
from playlake.models import queries, recommendations
from playlake.models.churn import predict_churn_risk
from playlake.models.forecast import forecast_sessions
from playlake.models.queries import CUT_OFF
from playlake.models.ratings import predict_ratings
from playlake.models.segments import segment_by_taste
from playlake.sql import expand_fragments
from tests.awkward import write_export
from tests.compare import connect
from tests.helpers import collect_as_map


def query_to_pandas(export_dir, sql):
    return connect(export_dir).sql(expand_fragments(sql)).df()


def compute_auc(scores, labels):
    return (
        np.sign(np.subtract.outer(scores[labels].values, scores[~labels].values)).mean()
        + 1
    ) / 2


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(7)
    genres = {movie: rng.choice(["a", "b", "c", None]) for movie in range(30)}
    ages = {
        (rng.randrange(25), rng.randrange(30)): rng.choice([1, 5, 40, 20_000])
        for _ in range(200)
    }
    ages |= {(25, movie): 3 for movie in range(30)} | {
        (26, movie): 9 for movie in range(27)
    }
    plays = [
        (user, movie, CUT_OFF - timedelta(days=age))
        for (user, movie), age in ages.items()
    ]
    ignored_plays = [
        (None, 1, date(2025, 1, 1)),
        (1, 99, date(2025, 1, 1)),
        (27, 1, None),
        *[(28, 29, CUT_OFF)] * 50,
    ]

    popularity = Counter()
    watched_by_user = defaultdict(set)
    expected = {}
    for (user, movie), age in ages.items():
        popularity[movie] += (
            math.floor(1e6 * 0.5 ** (age / recommendations.HALF_LIFE_DAYS)) + 1
        )
        watched_by_user[user].add(movie)
    genre_popularity = Counter()
    for movie, genre in genres.items():
        genre_popularity[genre] += popularity[movie]
    for user, watched in watched_by_user.items():
        genre_counts, prior = (
            Counter(filter(None, map(genres.get, watched))),
            recommendations.CATALOGUE_WEIGHT,
        )
        affinity = {
            genre: genre_counts[genre] / total + prior / popularity.total()
            for genre, total in genre_popularity.items()
        }
        candidates = set(genres) - watched
        scores = {
            movie: affinity[genres[movie]]
            * popularity[movie]
            / (genre_counts.total() + prior)
            for movie in candidates
        }
        for rank, movie in enumerate(
            sorted(scores, key=lambda movie: (-scores[movie], movie))[:5], start=1
        ):
            expected[user, rank] = (movie, pytest.approx(scores[movie]))

    sessions = spark.createDataFrame(
        plays + ignored_plays, "user_id bigint, movie_id bigint, watch_date date"
    )
    titles = spark.createDataFrame(
        list(genres.items()), "movie_id bigint, genre_primary string"
    )
    assert {
        row[:2]: row[2:]
        for row in recommendations.recommend(sessions, titles, CUT_OFF, 5).collect()
    } == expected


def test_sharing_model_beats_baseline_auc_and_is_calibrated_on_holdout(spark, samples):
    predictions = queries.predict_account_sharing(spark, f"{samples}/sf0.1").toPandas()
    holdout = predictions[
        predictions.known_verdict.isna() & predictions.later_verdict.notna()
    ]
    is_shared = holdout.later_verdict.astype(bool)
    assert (
        compute_auc(holdout.sharing_chance, is_shared)
        > compute_auc(holdout.sharing_score, is_shared)
        > 0.7
    )
    assert holdout.sharing_chance.mean() == pytest.approx(is_shared.mean(), abs=0.03)


def test_holdout_sessions_do_not_leak_into_training(spark, samples):
    export = Export(spark, f"{samples}/sf0.001")
    sessions = export.sessions()
    titles = export.titles()
    is_holdout = col("watch_date") >= CUT_OFF
    downsampled_df = sessions.where(~is_holdout | (col("user_id") % 2 == 0))
    rating = col("user_rating")
    inverted_ratings_df = sessions.withColumn(
        "user_rating", when(is_holdout, 6 - rating).otherwise(rating)
    )

    def collect_churn(df):
        return collect_as_map(
            predict_churn_risk(df, CUT_OFF), "user_id", "churn_probability"
        )

    def collect_forecast(df):
        return {
            row[:2]: row.forecast_sessions
            for row in forecast_sessions(df, CUT_OFF).collect()
        }

    def collect_ratings(df):
        return collect_as_map(
            predict_ratings(df, titles, CUT_OFF), "session_id", "predicted_rating"
        )

    for predict, modified_df in [
        (collect_churn, downsampled_df),
        (collect_forecast, downsampled_df),
        (collect_ratings, inverted_ratings_df),
    ]:
        assert predict(modified_df) == predict(sessions)


def test_sharing_detection_flags_two_households_but_not_family_or_traveller(
    spark, tmp_path
):
    family, traveller, shared = 1, 2, 3
    events = []
    for day in range(28):
        traveller_country = "Spain" if 10 <= day < 20 else " NORWAY\t"
        plays = [
            (family, "Norway"),
            (family, "norway\xa0"),
            (traveller, traveller_country),
            (shared, "Norway"),
            (shared, "Spain"),
        ]
        for user, country in [*plays, (None, "Chile"), (99, "Chile")]:
            start = datetime(2025, 2, 1, 20) + timedelta(days=day)
            base_fields = {
                "session_id": len(events),
                "user_id": user,
                "location_country": country,
            }
            events += [
                {
                    **base_fields,
                    "watch_date": str(start),
                    "started_at": start,
                    "watch_duration_minutes": 60.0,
                }
            ] * 2
    export_dir = write_export(
        tmp_path,
        users=[{"user_id": user} for user in (None, 1, 2, 3, 4)],
        **{STREAM_TABLE: events},
    )

    scored = queries.detect_shared_accounts(spark, export_dir).collect()
    assert {
        row.user_id: (
            row.likely_shared,
            row.parallel_minutes,
            row.cross_country_minutes,
        )
        for row in scored
    } == {
        family: (False, 28 * 60, 0),
        traveller: (False, 0, 0),
        shared: (True, 28 * 60, 28 * 60),
    }


def test_session_overlaps_have_second_precision_across_midnight(spark, tmp_path):
    def make_session_pair(user, overlap, second_country):
        first_start = datetime(2025, 2, 1, 23, 1)
        starts = {
            "Norway ": first_start,
            second_country: first_start + timedelta(minutes=60) - overlap,
        }
        base_fields = {"user_id": user, "watch_duration_minutes": 60.0}
        return [
            {**base_fields, "location_country": country, "started_at": start}
            for country, start in starts.items()
        ]

    three_minutes = timedelta(minutes=3)
    one_second = timedelta(seconds=1)
    events = [
        *make_session_pair(1, three_minutes, "Spain"),
        *make_session_pair(2, one_second, "Spain"),
        *make_session_pair(3, 0 * one_second, "Spain"),
    ]
    events = [
        {**row, "session_id": n}
        for n, row in enumerate([*events, *make_session_pair(4, three_minutes, None)])
    ]
    export_dir = write_export(
        tmp_path,
        users=[{"user_id": user} for user in range(5)],
        **{STREAM_TABLE: events},
    )
    scored = {
        row.user_id: row
        for row in queries.detect_shared_accounts(spark, export_dir).collect()
    }
    overlaps = {
        user: (row.parallel_minutes, row.cross_country_minutes)
        for user, row in scored.items()
    }
    assert overlaps == {1: (3, 3), 2: (1 / 60, 1 / 60), 3: (0, 0), 4: (3, 0)}
    assert scored[1].sharing_score > 0.5 and 0 < scored[2].sharing_score < 0.02


def test_segmentation_separates_viewers_who_differ_only_in_rare_genres(spark):
    plays = [(user, genre) for user in range(10) for genre in range(40)] + [
        (10, 40),
        (11, 41),
    ]
    sessions = spark.createDataFrame(
        plays, "user_id bigint, movie_id bigint"
    ).withColumn("session_id", lit(0))
    titles = spark.range(42).selectExpr("id AS movie_id", "string(id) AS genre_primary")
    assignments = segment_by_taste(sessions, titles).collect()
    assert len({row.segment for row in assignments}) == 3
    assert max(row.distance for row in assignments) < 1e-6


def test_forecast_uses_older_history_and_ignores_outlier_dates(spark):
    def collect_forecast(plays_by_age):
        rows = [
            (CUT_OFF - timedelta(days=age), "Norway")
            for age, count in plays_by_age.items()
            for _ in range(count)
        ]
        forecast_df = forecast_sessions(
            spark.createDataFrame(rows, ["watch_date", "location_country"]),
            CUT_OFF,
            days=7,
        )
        return [row.forecast_sessions for row in forecast_df.orderBy("day").collect()]

    recent_history = dict.fromkeys(range(1, 57), 20)
    assert collect_forecast(recent_history | {20_000: 50}) == [20] * 7
    assert (
        collect_forecast(
            recent_history | {age: 20 if age % 7 else 30 for age in range(57, 106)}
        )[0]
        > 20.3
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.recommend_titles,
        queries.predict_user_rating,
        queries.predict_churn,
        queries.viewer_segments,
        queries.forecast_daily_sessions,
        queries.detect_shared_accounts,
        queries.predict_account_sharing,
    ],
)
def test_models_handle_edge_case_and_empty_input(
    spark, awkward_export, empty_export, query
):
    float_columns = query(spark, awkward_export).toPandas().select_dtypes("float64")
    assert not float_columns.empty
    assert np.isfinite(float_columns.values).all() and (float_columns.values >= 0).all()
    assert query(spark, empty_export).count() == 0
