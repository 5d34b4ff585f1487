"""Tests for building, publishing and incrementally refreshing the gold marts."""

from __future__ import annotations

from collections import Counter

import pytest

from playlake.gold import marts, queries
from playlake.gold.jobs import MARTS, build_gold
from playlake.gold.refresh import ENGAGEMENT_COLUMNS, refresh_daily, refresh_engagement
from playlake.gold.totals import compute_totals
from playlake.lake import STREAM_TABLE
from playlake.silver.jobs import add_new_sessions, build_silver
from playlake.silver.merging import upsert_sessions
from playlake.sources.arrivals import arrivals_since
from playlake.sources.cursor import Cursor
from tests.helpers import (
    DAY_1,
    DAY_2,
    DAY_3,
    SimulatedCrash,
    to_multiset,
    collect_as_map,
    land_source_file,
    get_physical_plan,
    make_raw_df,
    count_rows_read,
    corrupt_data_files,
    stop,
)


def make_play(session_id, user_id, movie_id, watch_date, minutes):
    ids = {"session_id": session_id, "user_id": user_id, "movie_id": movie_id}
    return {
        **ids,
        "watch_date": watch_date and str(watch_date),
        "watch_duration_minutes": minutes,
    }


@pytest.fixture
def filled(lake):
    land_source_file(
        lake,
        "movies",
        [
            {"movie_id": 1, "title": "Seen"},
            {"movie_id": 2, "title": "Unseen"},
            {"title": "No id"},
        ],
    )
    land_source_file(lake, "users", [{"user_id": 1}])
    land_source_file(
        lake,
        "watch_history",
        [
            make_play(1, 1, 1, DAY_1, "20"),
            make_play(2, 1, 9, DAY_2, "70"),
            make_play(3, 2, None, DAY_1, "45"),
        ],
    )
    build_silver(lake, DAY_1)
    return lake


def test_marts_are_external_tables_and_reflect_silver_updates(spark, filled):
    build_gold(filled)
    table_types = {
        table.name: table.tableType
        for table in spark.catalog.listTables(filled.database)
    }
    assert {
        name for name, table_type in table_types.items() if table_type == "EXTERNAL"
    } == set(MARTS)
    assert (
        spark.sql(
            "SELECT * FROM watch_history JOIN users USING (user_id) JOIN movies USING (movie_id)"
        ).count()
        == 1
    )
    engagement_sql = f"SELECT * FROM {filled.database}.user_engagement"
    assert collect_as_map(
        spark.sql(engagement_sql), "user_id", "total_watch_minutes"
    ) == {1: 90, 2: 45}

    land_source_file(filled, STREAM_TABLE, [make_play(4, 2, 1, DAY_2, 5.9)])
    add_new_sessions(filled, DAY_2)
    build_gold(filled)
    assert collect_as_map(
        spark.sql(engagement_sql), "user_id", "total_watch_minutes"
    ) == {1: 90, 2: 50}


def read_marts(lake):
    return {name: to_multiset(lake.warehouse.read(name)) for name in MARTS}


def rebuild_and_read_marts(lake):
    build_gold(lake, rebuild=True)
    return read_marts(lake)


def test_incremental_refresh_matches_full_rebuild_after_crash(
    filled, monkeypatch, caplog
):
    build_gold(filled)
    late_rows = [
        make_play(4, 1, 1, DAY_1, 5.0),
        make_play(5, None, None, None, None),
        make_play(6, 3, 2, DAY_1, None),
    ]
    land_source_file(
        filled,
        STREAM_TABLE,
        [{**row, "progress_percentage": 12.5 * row["session_id"]} for row in late_rows],
    )
    add_new_sessions(filled, DAY_2)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Cursor, "save", stop)
        build_gold(filled)

    caplog.set_level("INFO", "playlake")
    build_gold(filled)
    land_source_file(
        filled,
        STREAM_TABLE,
        [{**make_play(7, None, 1, None, -3.0), "progress_percentage": 25.0}],
    )
    land_source_file(filled, "movies", [{"movie_id": 9, "title": "Known late"}])
    build_silver(filled, DAY_2)
    build_gold(filled)
    assert caplog.text.count("advanced by the new sessions") == 2
    assert (
        collect_as_map(
            filled.warehouse.read("completion_rate"), "movie_id", "avg_completion_rate"
        )[1]
        == 37.5
    )
    assert read_marts(filled) == rebuild_and_read_marts(filled)


def test_republishing_marts_does_not_read_unchanged_partitions(filled):
    build_gold(filled)
    land_source_file(filled, STREAM_TABLE, [make_play(4, 2, 1, DAY_2, 5.0)])
    add_new_sessions(filled, DAY_2)
    corrupt_data_files(f"{filled.sessions.path}/watch_date={DAY_1}")
    build_gold(filled)
    corrupt_data_files(filled.sessions.path)
    build_gold(filled)
    assert collect_as_map(
        filled.warehouse.read("user_engagement"), "user_id", "total_watch_minutes"
    ) == {1: 90, 2: 50}


def test_marts_reflect_upsert_of_existing_session(spark, filled):
    build_gold(filled)
    upsert_sessions(
        filled,
        make_raw_df(spark, STREAM_TABLE, [make_play(2, 2, 1, DAY_1, 1.0)]),
        DAY_2,
    )
    build_gold(filled)
    assert collect_as_map(
        filled.warehouse.read("user_engagement"), "user_id", "total_watch_minutes"
    ) == {1: 20, 2: 46}
    assert collect_as_map(
        filled.warehouse.read("peak_hours"), "watch_date", "sessions"
    ) == {DAY_1: 3}


def test_daily_and_country_marts_recompute_only_rewritten_partitions(spark, filled):
    bulk_rows = [
        {**make_play(session_id, 1, 1, DAY_1, "1"), "location_country": "Chile"}
        for session_id in range(10, 2010)
    ]
    edge_case_rows = [
        make_play(None, None, None, None, None),
        {**make_play(4, 3, 1, DAY_3, "9"), "location_country": "Peru"},
    ]
    build_gold(filled)
    land_source_file(
        filled, "watch_history", bulk_rows + edge_case_rows + edge_case_rows
    )
    add_new_sessions(filled, DAY_2)
    build_gold(filled)

    silver = filled.sessions
    silver.rewrite(
        [str(DAY_2), str(DAY_3)], silver.read_dates([str(DAY_3)]).replace(9, None)
    )
    assert count_rows_read(spark, lambda: build_gold(filled)) < 2.5 * len(bulk_rows)
    expected_by_country = [("Chile", 2000, 2000), ("Peru", 1, None), (None, 3, 65)]
    assert to_multiset(filled.warehouse.read("country_insights")) == Counter(
        expected_by_country
    )
    expected_by_day = [(DAY_1, 2, 2065), (DAY_3, 1, None), (None, 0, None)]
    assert to_multiset(filled.warehouse.read("daily_active_users")) == Counter(
        expected_by_day
    )


def test_undated_totals_are_incremented_but_never_partially_recomputed(filled):
    silver = filled.sessions
    tiers = filled.tiers("totals")
    undated_totals = compute_totals(silver.read())._replace(
        per_country=marts.country_insights(silver.read())
    )
    tiers.replace(undated_totals._asdict(), mark=arrivals_since(silver, None).mark)
    land_source_file(filled, STREAM_TABLE, [make_play(4, 2, 1, DAY_2, 5.0)])
    add_new_sessions(filled, DAY_2)
    build_gold(filled)
    assert to_multiset(filled.warehouse.read("country_insights")) == {(None, 4, 140): 1}

    silver.rewrite([str(DAY_2)], silver.read_dates([]))
    build_gold(filled)
    assert to_multiset(filled.warehouse.read("country_insights")) == {(None, 2, 65): 1}


def test_unwatched_titles_count_one_popularity_view_but_zero_true_views(filled):
    per_title = marts.aggregate_by_title(filled.sessions.read())
    titles = filled.table("silver", "movies").read()
    columns = ("title", "total_views", "total_watch_minutes")
    assert to_multiset(
        marts.ratings_vs_popularity(per_title, titles), *columns
    ) == Counter([("Seen", 1, 20), ("Unseen", 1, None), ("No id", 1, None)])
    assert to_multiset(
        marts.ratings_vs_true_views(per_title, titles), *columns
    ) == Counter([("Seen", 1, 20), ("Unseen", 0, 0), ("No id", 0, 0)])


def test_mart_scan_prunes_unused_columns(filled):
    plan = get_physical_plan(
        marts.user_engagement(marts.aggregate_by_user(filled.sessions.read()))
    )
    assert "ReadSchema: struct<user_id:bigint,watch_duration_minutes:int>" in plan


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (queries.top_movies, "total_watch_minutes", True),
        (queries.genre_popularity, "total_watch_minutes", True),
        (queries.country_insights, "total_watch_minutes", True),
        (queries.ratings_vs_popularity, "total_views", True),
        (queries.ratings_vs_popularity_fixed, "total_views", True),
        (queries.daily_active_users, "watch_date", False),
        (queries.peak_hours, "watch_date", False),
    ],
)
def test_mart_queries_return_sorted_rows(
    spark, awkward_export, query, column, descending
):
    values = [row[column] for row in query(spark, awkward_export).collect()]
    assert values == sorted(
        values, key=lambda value: (value is not None, value), reverse=descending
    )


def test_engagement_refresh_is_idempotent_per_batch(filled):
    land_source_file(
        filled,
        STREAM_TABLE,
        [
            make_play(4, 1, 1, None, None),
            make_play(5, None, 1, DAY_2, None),
            make_play(6, 2, 1, DAY_2, 5.0),
        ],
    )
    add_new_sessions(filled, DAY_2)
    sessions = filled.sessions.read()
    refresh_engagement(filled, sessions.filter("session_id <= 3"), batch=1)
    for _ in range(2):
        mart = refresh_engagement(filled, sessions.filter("session_id > 3"), batch=2)
    assert to_multiset(mart.read(), *ENGAGEMENT_COLUMNS) == to_multiset(
        marts.user_engagement(marts.aggregate_by_user(sessions))
    )


def test_daily_marts_refresh_only_partitions_with_new_sessions(filled):
    assert set(refresh_daily(filled, DAY_2)) == {str(DAY_1), str(DAY_2)}
    land_source_file(
        filled,
        STREAM_TABLE,
        [make_play(4, 1, 1, DAY_1, 5.0), make_play(5, 3, 1, None, None)],
    )
    add_new_sessions(filled, DAY_2)
    assert set(refresh_daily(filled, DAY_2)) == {str(DAY_1), None}
    per_day = marts.aggregate_by_day(filled.sessions.read())
    assert to_multiset(filled.warehouse.read("daily_active_users")) == to_multiset(
        marts.daily_active_users(per_day)
    )
    assert to_multiset(filled.warehouse.read("peak_hours")) == to_multiset(
        marts.peak_hours(per_day)
    )
