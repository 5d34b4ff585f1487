"""Tests for silver jobs: reruns, missing and corrupt inputs, merges and table maintenance."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, lit, when, xxhash64

from playlake.lake import STREAM_TABLE
from playlake.plans.reports import REPORTS, ReportInputs
from playlake.schemas import USERS
from playlake.silver import jobs
from playlake.silver.history import accounts_as_of, record_accounts
from playlake.silver.jobs import (
    add_new_sessions,
    build_silver,
    merge_new_reports,
    rebuild_table,
    recompute_dates,
)
from playlake.silver.maintenance import (
    compact,
    detach_users,
    files_per_date,
    remove_duplicate_sessions,
)
from playlake.silver.merging import upsert_accounts, upsert_sessions
from playlake.sources.arrivals import NewFiles
from playlake.sources.cursor import Cursor
from playlake.streaming.runner import run_available_now, read_reports
from playlake.streaming.sessions import append_new_sessions
from tests.helpers import (
    DAY_1,
    DAY_2,
    DAY_3,
    SimulatedCrash,
    to_multiset,
    collect_as_map,
    get_file_mtimes,
    land_source_file,
    make_raw_df,
    corrupt_data_files,
    stop,
)


def make_play(session_id, watch_date, **extra_fields):
    return {
        "session_id": session_id,
        "watch_date": watch_date and str(watch_date),
        **extra_fields,
    }


def test_first_write_wins_and_rerun_is_noop(lake, either_join):
    land_source_file(
        lake, "watch_history", [make_play(1, DAY_1), make_play(None, DAY_1)]
    )
    add_new_sessions(lake, DAY_1)
    land_source_file(
        lake,
        STREAM_TABLE,
        [
            make_play(1, DAY_2),
            make_play(None, DAY_2),
            make_play(0, None),
            make_play(0, DAY_2),
        ],
    )
    add_new_sessions(lake, DAY_2)
    assert to_multiset(
        lake.sessions.read(), "session_id", "watch_date", "ingestion_date"
    ) == Counter([(1, DAY_1, DAY_1), (None, DAY_1, DAY_1), (0, DAY_2, DAY_2)])
    mtimes_before = get_file_mtimes(lake.root)
    add_new_sessions(lake, DAY_3)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_existing_sessions_in_new_files_are_not_appended(lake, either_join):
    land_source_file(
        lake, "watch_history", [make_play(1, DAY_1), make_play(None, DAY_1)]
    )
    add_new_sessions(lake, DAY_1)
    files_before = lake.sessions.read().inputFiles()
    land_source_file(
        lake, "watch_history", [make_play(1, DAY_2), make_play(None, DAY_2)]
    )
    add_new_sessions(lake, DAY_2)
    assert lake.sessions.read().inputFiles() == files_before


def test_crash_between_append_and_cursor_save_creates_no_duplicates(lake, monkeypatch):
    land_source_file(
        lake, "watch_history", [make_play(1, DAY_1), make_play(None, None)]
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Cursor, "save", stop)
        add_new_sessions(lake, DAY_1)
    land_source_file(lake, "watch_history", [make_play(2, DAY_1)])
    add_new_sessions(lake, DAY_2)
    assert collect_as_map(lake.sessions.read(), "session_id", "ingestion_date") == {
        1: DAY_1,
        None: DAY_1,
        2: DAY_2,
    }


def test_processed_bronze_files_are_reread_only_on_rescan(lake):
    land_source_file(lake, "watch_history", [make_play(1, DAY_1), make_play(2, DAY_2)])
    add_new_sessions(lake, DAY_1)
    lake.sessions.rewrite([str(DAY_1)], lake.sessions.read().limit(0))
    land_source_file(lake, "watch_history", [make_play(3, DAY_2)])
    add_new_sessions(lake, DAY_2)
    assert collect_as_map(lake.sessions.read(), "session_id", "ingestion_date") == {
        2: DAY_1,
        3: DAY_2,
    }
    add_new_sessions(lake, DAY_3, rescan=True)
    assert collect_as_map(lake.sessions.read(), "session_id", "ingestion_date") == {
        1: DAY_3,
        2: DAY_1,
        3: DAY_2,
    }


def test_build_silver_without_watch_history_writes_only_movies_and_users(lake):
    land_source_file(lake, "movies", [{"movie_id": 1}])
    land_source_file(lake, "users", [{"user_id": 1}])
    land_source_file(lake, STREAM_TABLE, [])
    build_silver(lake, DAY_1)
    assert sorted(path.name for path in Path(lake.layer("silver")).iterdir()) == [
        "movies",
        "users",
    ]


def test_reads_bronze_partitioned_by_raw_date_string(spark, lake):
    raw_df = make_raw_df(
        spark,
        "watch_history",
        [make_play(1, DAY_1), make_play(2, "2025-03-02 23:30:00"), make_play(3, None)],
    )
    raw_df.write.partitionBy("watch_date").parquet(lake.path("bronze", "watch_history"))
    add_new_sessions(lake, DAY_1)
    assert collect_as_map(lake.sessions.read(), "session_id", "watch_date") == {
        1: DAY_1,
        2: DAY_2,
        3: None,
    }


def test_missing_source_column_fails_job(spark, lake):
    land_source_file(lake, "watch_history", [make_play(1, DAY_1)])
    make_raw_df(spark, STREAM_TABLE, [make_play(2, DAY_1)]).drop(
        "quality"
    ).write.parquet(lake.path("bronze", STREAM_TABLE))
    with pytest.raises(ValueError, match="lacks the columns quality"):
        add_new_sessions(lake, DAY_1)
    assert not lake.sessions.exists()


@pytest.mark.parametrize(
    "folder", [f"bronze/{STREAM_TABLE}", f"silver/watch_history/watch_date={DAY_1}"]
)
def test_corrupt_source_or_target_file_fails_job(lake, configure, folder):
    configure("spark.sql.files.ignoreCorruptFiles", "true")
    land_source_file(lake, "watch_history", [make_play(1, DAY_1)])
    Path(lake.root, folder).mkdir(parents=True)
    # Simulate a corrupt Parquet file.
    Path(lake.root, folder, "broken.parquet").write_text("this is not a parquet file")
    mtimes_before = get_file_mtimes(lake.root)
    with pytest.raises(Py4JJavaError, match="broken.parquet"):
        add_new_sessions(lake, DAY_1)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_recompute_preserves_partitions_outside_date_range(lake):
    land_source_file(lake, "watch_history", [make_play(1, DAY_1), make_play(2, DAY_2)])
    add_new_sessions(lake, DAY_1)
    day_1_mtimes = get_file_mtimes(f"{lake.sessions.path}/watch_date={DAY_1}")
    land_source_file(lake, STREAM_TABLE, [make_play(3, DAY_1), make_play(4, DAY_2)])
    recompute_dates(lake, DAY_2, DAY_3, DAY_3)
    assert collect_as_map(lake.sessions.read(), "session_id", "ingestion_date") == {
        1: DAY_1,
        2: DAY_3,
        4: DAY_3,
    }
    assert get_file_mtimes(f"{lake.sessions.path}/watch_date={DAY_1}") == day_1_mtimes


def test_session_moved_out_of_recomputed_range_is_restored_on_next_run(lake):
    land_source_file(lake, "watch_history", [make_play(1, DAY_1), make_play(2, DAY_1)])
    add_new_sessions(lake, DAY_1)
    land_source_file(lake, STREAM_TABLE, [make_play(1, DAY_3, quality="hd")])
    add_new_sessions(lake, DAY_2)
    recompute_dates(lake, DAY_1, DAY_1, DAY_2)
    assert collect_as_map(lake.sessions.read(), "session_id", "watch_date") == {
        2: DAY_1
    }
    add_new_sessions(lake, DAY_3)
    assert collect_as_map(lake.sessions.read(), "session_id", "quality") == {
        1: "Hd",
        2: None,
    }


def test_upsert_moves_session_even_if_old_partition_becomes_empty(spark, lake):
    land_source_file(
        lake,
        "watch_history",
        [make_play(1, DAY_1, user_id=5), make_play(None, None), make_play(2, DAY_3)],
    )
    add_new_sessions(lake, DAY_1)
    reports = [
        make_play(1, DAY_3, message_id=1),
        make_play(1, DAY_2, message_id=2),
        make_play(None, DAY_2),
        make_play(3, DAY_2),
    ]
    outcomes_df = upsert_sessions(
        lake, make_raw_df(spark, STREAM_TABLE, reports), DAY_2
    )
    assert collect_as_map(outcomes_df, "session_id", "outcome") == {
        1: "updated",
        None: "updated",
        3: "inserted",
    }
    upsert_sessions(lake, make_raw_df(spark, STREAM_TABLE, reports), DAY_2)
    assert to_multiset(
        lake.sessions.read(), "session_id", "watch_date", "user_id"
    ) == Counter(
        [(1, DAY_2, None), (None, DAY_2, None), (2, DAY_3, None), (3, DAY_2, None)]
    )


def test_upsert_updates_ingestion_date_only_for_changed_accounts(spark, lake):
    land_source_file(
        lake,
        "users",
        [
            {"user_id": 1, "city": "oslo"},
            {"user_id": 2, "age": "30"},
            {"user_id": None},
        ],
    )
    rebuild_table(lake, USERS, DAY_1)
    next_snapshot = [{"user_id": 1, "city": " OSLO "}, {"user_id": 2}]

    def upsert_and_collect(rows, run_date):
        upsert_accounts(lake, make_raw_df(spark, "users_next", rows), run_date)
        return to_multiset(
            lake.table("silver", "users").read(),
            "user_id",
            "ingestion_date",
            "is_removed",
        )

    expected = Counter([(1, DAY_1, False), (2, DAY_2, False), (None, DAY_1, True)])
    assert upsert_and_collect(next_snapshot, DAY_2) == expected
    assert upsert_and_collect(next_snapshot, DAY_3) == expected
    assert (
        upsert_and_collect([*next_snapshot, {"user_id": None}], DAY_3)[
            None, DAY_1, False
        ]
        == 1
    )


def test_account_history_closes_and_opens_scd2_versions(spark, lake):
    def record_snapshot(ages_by_user, run_date):
        snapshot_df = make_raw_df(
            spark,
            "users",
            [{"user_id": user_id, "age": age} for user_id, age in ages_by_user.items()],
        )
        return to_multiset(
            record_accounts(lake, snapshot_df, run_date).read(),
            "user_id",
            "age",
            "valid_from",
            "valid_until",
        )

    record_snapshot({1: "20", 2: "30"}, DAY_1)
    record_snapshot({1: "99"}, DAY_2)
    record_snapshot({1: "21"}, DAY_2)
    assert record_snapshot({1: "21", 2: "30"}, DAY_3) == Counter(
        [
            (1, 20, DAY_1, DAY_2),
            (1, 21, DAY_2, None),
            (2, 30, DAY_1, DAY_2),
            (2, 30, DAY_3, None),
        ]
    )
    with pytest.raises(ValueError, match="already reaches beyond"):
        record_snapshot({}, DAY_2)


def test_compaction_meets_target_file_size_and_skips_compacted_partitions(spark, lake):
    table = lake.dated_table(
        "silver", "plays", {"id": "bigint", "noise": "bigint", "watch_date": "date"}
    )
    watch_date = when(col("id") == 0, DAY_1).when(col("id") > 20, DAY_2)
    df = spark.range(20_000).select(
        "id", xxhash64("id").alias("noise"), watch_date.alias("watch_date")
    )
    for batch_index in range(5):
        table.append(df.filter(col("id") % 5 == batch_index))

    assert set(compact(table, target_bytes=100_000)) == {str(DAY_2), None}
    file_counts = collect_as_map(files_per_date(table), "watch_date", "files")
    assert (file_counts[DAY_1], file_counts[None], file_counts[DAY_2]) == (1, 1, 3)
    assert compact(table) == [str(DAY_2)]
    assert compact(table) == []
    assert to_multiset(table.read()) == to_multiset(df)


def test_deduplication_keeps_first_ingested_row_and_rewrites_only_affected_partitions(
    lake,
):
    land_source_file(
        lake,
        "watch_history",
        [make_play(1, DAY_2), make_play(None, None), make_play(2, DAY_3)],
    )
    add_new_sessions(lake, DAY_1)
    expected = to_multiset(lake.sessions.read())
    duplicates_df = lake.sessions.read_dates([str(DAY_2), None])
    later_duplicates_df = duplicates_df.withColumns(
        {"watch_date": lit(DAY_1), "ingestion_date": lit(DAY_2)}
    )
    lake.sessions.append(duplicates_df.union(later_duplicates_df))

    assert set(remove_duplicate_sessions(lake.sessions)) == {
        str(DAY_1),
        str(DAY_2),
        None,
    }
    assert to_multiset(lake.sessions.read()) == expected
    assert remove_duplicate_sessions(lake.sessions) == []


def test_closed_account_user_id_stays_null_after_later_writes(spark, lake):
    land_source_file(
        lake,
        "watch_history",
        [
            make_play(1, DAY_1, user_id=5),
            make_play(2, DAY_1, user_id=6),
            make_play(3, DAY_2),
        ],
    )
    add_new_sessions(lake, DAY_1)
    assert detach_users(
        lake, make_raw_df(spark, "users", [{"user_id": 5}, {"user_id": 5}, {}])
    ) == [str(DAY_1)]
    recompute_dates(lake, DAY_1, DAY_2, DAY_2)
    land_source_file(lake, "watch_history", [make_play(4, DAY_2, user_id=5)])
    add_new_sessions(lake, DAY_2)
    upsert_sessions(
        lake, make_raw_df(spark, STREAM_TABLE, [make_play(3, DAY_3, user_id=5)]), DAY_2
    )
    land_source_file(lake, STREAM_TABLE, [make_play(5, DAY_3, user_id=5)])
    run_available_now(append_new_sessions(read_reports(lake), lake))
    assert collect_as_map(lake.sessions.read(), "session_id", "user_id") == {
        1: None,
        2: 6,
        3: None,
        4: None,
        5: None,
    }


def test_rerun_without_new_data_reads_no_watch_history_files(lake):
    land_source_file(lake, "watch_history", [make_play(1, DAY_1)])
    land_source_file(lake, STREAM_TABLE, [make_play(2, DAY_2)])
    add_new_sessions(lake, DAY_1)
    corrupt_data_files(lake.root)
    add_new_sessions(lake, DAY_2)


def test_source_without_watermark_is_read_in_full(lake, monkeypatch):
    monkeypatch.setattr(
        jobs, "arrivals_since", lambda table, watermark: NewFiles(None, None)
    )
    for session_id in (1, 2):
        land_source_file(lake, "watch_history", [make_play(session_id, DAY_1)])
        add_new_sessions(lake, DAY_1)
    assert to_multiset(lake.sessions.read(), "session_id") == {(1,): 1, (2,): 1}


def test_merge_processes_only_newly_reported_sessions_using_all_their_reports(lake):
    land_source_file(
        lake,
        STREAM_TABLE,
        [
            make_play(1, DAY_1, message_id=5, user_id=5),
            make_play(2, DAY_2, message_id=6),
        ],
    )
    merge_new_reports(lake, DAY_1)
    day_2_mtimes = get_file_mtimes(f"{lake.sessions.path}/watch_date={DAY_2}")
    land_source_file(
        lake,
        STREAM_TABLE,
        [
            make_play(1, DAY_1, message_id=4, user_id=4),
            make_play(3, DAY_3, message_id=7, user_id=7),
        ],
    )
    merge_new_reports(lake, DAY_2)
    assert collect_as_map(lake.sessions.read(), "session_id", "user_id") == {
        1: 5,
        2: None,
        3: 7,
    }
    assert get_file_mtimes(f"{lake.sessions.path}/watch_date={DAY_2}") == day_2_mtimes


def test_soft_deleted_accounts_persist_across_runs_and_are_excluded_from_subscribers(
    spark, lake
):
    land_source_file(lake, "movies", [])
    land_source_file(
        lake,
        "users",
        [{"user_id": 1, "is_active": "yes"}, {"user_id": 2, "is_active": "yes"}],
    )
    build_silver(lake, DAY_1)
    bronze_users = lake.table("bronze", "users")
    bronze_users.overwrite(bronze_users.read().filter("user_id = 1"))
    upsert_accounts(lake, bronze_users.read(), DAY_2)
    build_silver(lake, DAY_3)
    assert collect_as_map(
        lake.table("silver", "users").read(), "user_id", "is_removed"
    ) == {1: False, 2: True}
    assert to_multiset(
        REPORTS["lapsed_subscribers"](ReportInputs(lake, DAY_3)), "user_id"
    ) == {(1,): 1}


def test_account_history_evolves_schema_and_tracks_changes_to_new_column(spark, lake):
    record_accounts(
        lake, make_raw_df(spark, "users", [{"user_id": 1}, {"user_id": 2}]), DAY_1
    )
    for language, run_date in (("en", DAY_2), ("fr", DAY_3)):
        snapshot_df = make_raw_df(
            spark,
            "users_next",
            [{"user_id": 1, "preferred_language": language}, {"user_id": 2}],
        )
        history = record_accounts(lake, snapshot_df, run_date)
    assert to_multiset(
        history.read(), "user_id", "preferred_language", "valid_from", "valid_until"
    ) == Counter(
        [
            (1, None, DAY_1, DAY_2),
            (1, "en", DAY_2, DAY_3),
            (1, "fr", DAY_3, None),
            (2, None, DAY_1, None),
        ]
    )
    columns_before, columns_after = (
        accounts_as_of(history.read(), day).columns for day in (DAY_1, DAY_2)
    )
    assert columns_after == [*columns_before, "preferred_language"]
