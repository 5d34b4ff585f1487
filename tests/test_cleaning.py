"""Tests for bronze-to-silver cleaning. All names and addresses are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from playlake.export import Export
from playlake.schemas import MOVIES, SESSION, SESSIONS, USERS
from playlake.silver.cleaning import (
    align_sources,
    clean_rows,
    clean_table,
    add_audit_columns,
)
from tests.helpers import (
    DAY_1,
    to_multiset,
    collect_as_map,
    get_physical_plan,
    make_raw_df,
)


def test_user_columns_are_cast_and_normalized(spark):
    user = {
        "user_id": 1,
        "name": " Ann ",
        "email": " ANN@Example.com ",
        "age": "25",
        "city": " île  MARONDE-sud ",
    }
    cleaned_df = clean_rows(
        make_raw_df(
            spark,
            "users",
            [{**user, "country": "", "state_province": "  ", "phone": ""}],
        ),
        USERS,
    )
    assert to_multiset(
        cleaned_df, "name", "email", "age", "city", "country", "state_province", "phone"
    ) == {(" Ann ", "ann@example.com", 25, "Île  Maronde-sud", None, "", None): 1}


def test_movie_cleaning_trims_only_spaces_and_preserves_case(spark):
    movies = make_raw_df(
        spark,
        "movies",
        [
            {
                "movie_id": 1,
                "title": " the END\t ",
                "rating": "\xa0PG",
                "synopsis": " as is ",
            }
        ],
    )
    assert to_multiset(clean_rows(movies, MOVIES), "title", "rating", "synopsis") == {
        ("the END\t", "\xa0PG", " as is "): 1
    }


def test_deduplication_keeps_max_cleaned_row_intact_and_groups_null_keys(spark):
    plays = [
        {"session_id": 1, "watch_duration_minutes": "9", "quality": "4K"},
        {"session_id": 1, "watch_duration_minutes": "10"},
        {"session_id": None, "user_id": None, "watch_duration_minutes": "99"},
        {"session_id": None, "user_id": -1, "quality": " HD "},
    ]
    for input_rows in (plays, plays[::-1]):
        sessions = clean_table(
            [make_raw_df(spark, "watch_history", input_rows)], SESSIONS
        )
        actual = to_multiset(
            sessions, "session_id", "watch_duration_minutes", "quality"
        )
        assert actual == {(1, 10, None): 1, (None, None, "Hd"): 1}


def test_open_schemas_keep_unknown_columns_and_closed_schemas_drop_them(spark):
    select_exprs = ("*", "'' AS `odd.name`", "map('k', 1) AS tags")
    users = clean_table(
        [make_raw_df(spark, "users", [{"user_id": 1}] * 2).selectExpr(*select_exprs)],
        USERS,
    )
    assert users.columns[-2:] == ["odd.name", "tags"]
    assert [row[-2:] for row in users.collect()] == [(None, {"k": 1})]
    assert clean_table(
        [make_raw_df(spark, "watch_history", []).selectExpr(*select_exprs)], SESSIONS
    ).columns == list(SESSION)


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="users lacks the columns age, city"):
        clean_rows(make_raw_df(spark, "users", []).drop("age", "city"), USERS)
    with pytest.raises(ValueError, match="stream lacks the columns quality"):
        align_sources(
            {"stream": make_raw_df(spark, "watch_history_stream", []).drop("quality")}
        )


def test_deduplicates_across_sources_with_different_id_types(spark):
    batch_df = make_raw_df(
        spark, "watch_history", [{"session_id": 2**40, "watch_date": "2025-1-1"}]
    )
    stream_df = make_raw_df(
        spark, "watch_history_stream", [{"session_id": 2**40, "watch_date": "2025-1-2"}]
    )
    string_id_df = stream_df.withColumn(
        "session_id", stream_df.session_id.cast("string")
    )
    assert collect_as_map(
        clean_table([batch_df, string_id_df], SESSIONS), "session_id", "watch_date"
    ) == {2**40: date(2025, 1, 2)}


def test_projection_prunes_columns_and_returns_same_rows(spark, awkward_export):
    export = Export(spark, awkward_export)
    columns = ("session_id", "user_id", "watch_date")
    expected = Counter(
        tuple(row[name] for name in columns) for row in export.sessions().collect()
    )
    assert to_multiset(export.sessions(*columns)) == expected
    assert "device_type" not in get_physical_plan(export.sessions(*columns))


def test_audit_columns_use_run_date_or_default_to_today(spark):
    assert to_multiset(add_audit_columns(spark.range(1), DAY_1)) == {
        (0, DAY_1, "bronze"): 1
    }
    assert (
        abs(
            (
                add_audit_columns(spark.range(1), None).first().ingestion_date
                - date.today()
            ).days
        )
        <= 1
    )
