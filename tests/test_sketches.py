"""Tests that sketch estimates stay within their error bounds."""

from __future__ import annotations

import pytest

from playlake.analytics import queries, sketches
from playlake.sql import expand_fragments
from tests.compare import connect
from tests.helpers import collect_as_map


@pytest.fixture(scope="module", params=["sample", "awkward"])
def export(request, samples, awkward_export):
    return f"{samples}/sf0.1" if request.param == "sample" else awkward_export


@pytest.fixture(scope="module")
def exact(export):
    connection = connect(export)
    connection.execute(expand_fragments("CREATE TABLE plays AS FROM @sessions()"))
    return lambda sql: connection.sql(sql).fetchall()


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_dau_is_zero_when_all_user_ids_are_null(spark):
    sessions_df = spark.sql(
        "SELECT current_date() AS watch_date, bigint(NULL) AS user_id, 1 AS watch_duration_minutes"
    )
    assert sketches.estimate_daily_active_users(sessions_df).first().approx_dau == 0


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    movie_id_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 4 = 2 THEN -3 ELSE id END AS movie_id"
    heavy_hitters = collect_as_map(
        sketches.find_heavy_hitter_titles(
            spark.range(1_000_000).selectExpr(movie_id_expr)
        ),
        "movie_id",
        "approx_views",
    )
    assert heavy_hitters == pytest.approx({-1: 10_000, -3: 250_000}, abs=1000)
