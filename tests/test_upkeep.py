"""Tests for the archive and resync jobs, which modify multiple layers, with a focus on partial failures."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from playlake.bronze.incremental import OffsetLoad
from playlake.gold.jobs import MARTS, build_gold
from playlake.gold.refresh import refresh_daily
from playlake.lake import STREAM_TABLE
from playlake.plans import resync as resyncing
from playlake.plans.archive import archive_sessions, copy_to_archive
from playlake.plans.modes import RunMode, run
from playlake.plans.resync import resync
from playlake.silver.jobs import add_new_sessions, recompute_dates
from playlake.silver.merging import upsert_sessions
from playlake.sources.database import ParquetSource
from playlake.sources.tables import DatePartitionedTable
from tests.awkward import write_export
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
    count_rows_read,
    corrupt_data_files,
    stop,
)

DAY_4, DAY_5 = date(2025, 3, 4), date(2025, 3, 5)


def make_plays(*rows):
    return [
        {"session_id": session_id, "user_id": user_id, "watch_date": day and str(day)}
        for session_id, user_id, day in rows
    ]


def read_marts(lake):
    return {name: to_multiset(lake.warehouse.read(name)) for name in MARTS}


@pytest.fixture
def lake(lake):
    land_source_file(lake, "movies", [{"movie_id": 1}])
    land_source_file(lake, "users", [])
    return lake


def test_archived_sessions_are_excluded_from_silver_but_included_in_marts(spark, lake):
    land_source_file(
        lake,
        "watch_history",
        make_plays((1, 7, DAY_1), (None, 7, DAY_1), (2, 7, DAY_2), (3, 8, None)),
    )
    run(RunMode.KAFKA_STREAM, lake, DAY_3)
    expected_sessions = to_multiset(lake.sessions.read())
    expected_marts = read_marts(lake)
    day_2_mtimes = get_file_mtimes(f"{lake.sessions.path}/watch_date={DAY_2}")

    copy_to_archive(lake, DAY_2)
    with pytest.raises(RuntimeError, match="stopped halfway"):
        build_gold(lake)
    assert archive_sessions(lake, DAY_2) == [str(DAY_1)]
    mtimes_before_rerun = get_file_mtimes(lake.root)
    assert (
        archive_sessions(lake, DAY_2) == []
        and get_file_mtimes(lake.root) == mtimes_before_rerun
    )

    add_new_sessions(lake, DAY_4, rescan=True)
    recompute_dates(lake, DAY_1, DAY_1, DAY_4)
    upsert_sessions(
        lake,
        make_raw_df(spark, STREAM_TABLE, make_plays((1, 9, DAY_3), (None, 9, DAY_3))),
        DAY_4,
    )
    assert to_multiset(lake.archive.read(), "session_id") == {(1,): 1, (None,): 1}
    assert (
        to_multiset(lake.sessions.read()) + to_multiset(lake.archive.read())
        == expected_sessions
    )
    assert get_file_mtimes(f"{lake.sessions.path}/watch_date={DAY_2}") == day_2_mtimes
    corrupt_data_files(lake.archive.path)
    build_gold(lake)
    assert read_marts(lake) == expected_marts


def test_late_session_for_archived_date_does_not_double_count_user(lake):
    land_source_file(lake, "watch_history", make_plays((1, 7, DAY_1)))
    add_new_sessions(lake, DAY_2)
    archive_sessions(lake, DAY_2)
    land_source_file(lake, "watch_history", make_plays((2, 7, DAY_1), (3, 8, DAY_1)))
    for _ in range(2):
        run(RunMode.KAFKA_STREAM, lake, DAY_3)
        assert collect_as_map(
            lake.warehouse.read("daily_active_users"), "watch_date", "dau"
        ) == {DAY_1: 2}
        assert collect_as_map(
            lake.warehouse.read("user_engagement"), "user_id", "sessions"
        ) == {7: 2, 8: 1}
        refresh_daily(lake, DAY_3)
        assert collect_as_map(
            lake.warehouse.read("peak_hours"), "watch_date", "sessions"
        ) == {DAY_1: 3}
        archive_sessions(lake, DAY_2)


@pytest.mark.parametrize(
    "failing_step",
    [
        ("playlake.bronze.incremental.empty_folders",),
        (DatePartitionedTable, "_replace_dates"),
        (resyncing, "build_gold"),
    ],
    ids=["bronze", "silver", "gold"],
)
def test_resync_reconciles_all_layers_when_retried_after_crash(
    spark, lake, tmp_path, monkeypatch, failing_step
):
    unchanged_rows = [(1, 1, DAY_1), (2, 1, DAY_2)]
    initial_plays = make_plays(
        *unchanged_rows, (2, 1, DAY_3), (3, 1, DAY_4), (None, 1, None)
    )
    current_plays = make_plays(
        *unchanged_rows, (3, 2, DAY_4), (None, 1, None), (None, 1, None), (4, 2, DAY_5)
    )
    run(
        RunMode.INCREMENTAL,
        lake,
        DAY_1,
        ParquetSource(
            spark, write_export(tmp_path / "earlier", watch_history=initial_plays)
        ),
    )
    day_1_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(lake.root).items()
        if f"={DAY_1}/" in path
    }

    loader = OffsetLoad(
        source=ParquetSource(
            spark, write_export(tmp_path / "now", watch_history=current_plays)
        ),
        lake=lake,
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(*failing_step, stop)
        resync(loader, DAY_2)
    assert set(resync(loader, DAY_2)) == {str(DAY_3), str(DAY_4), str(DAY_5), None}

    assert to_multiset(loader.loaded().drop("watch_day", "run")) == to_multiset(
        make_raw_df(spark, "watch_history", current_plays)
    )
    assert loader.offset() == len(current_plays)
    assert to_multiset(
        lake.sessions.read(), "session_id", "user_id", "watch_date"
    ) == Counter([*unchanged_rows, (3, 2, DAY_4), (None, 1, None), (4, 2, DAY_5)])
    assert collect_as_map(
        lake.warehouse.read("user_engagement"), "user_id", "last_watch_date"
    ) == {1: DAY_2, 2: DAY_5}
    mtimes_before_rerun = get_file_mtimes(lake.root)
    assert day_1_mtimes and day_1_mtimes.items() <= mtimes_before_rerun.items()
    assert (resync(loader, DAY_3), loader.run(), get_file_mtimes(lake.root)) == (
        [],
        0,
        mtimes_before_rerun,
    )


def test_resync_reuses_one_filter_for_both_sources_and_silver(
    spark, lake, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    bulk_rows = [(session_id, 1, DAY_1) for session_id in range(10, 2010)]
    initial_plays = make_plays(
        *bulk_rows, (1, 5, DAY_1), (None, 5, DAY_1), (2, 5, DAY_1), (3, 1, DAY_2)
    )
    current_plays = make_plays(
        *bulk_rows, (None, 2, DAY_1), (None, 2, DAY_1), (3, 1, DAY_2)
    )
    land_source_file(lake, STREAM_TABLE, make_plays((1, 4, DAY_3), (None, 3, None)))
    run(
        RunMode.INCREMENTAL,
        lake,
        DAY_1,
        ParquetSource(
            spark, write_export(tmp_path / "earlier", watch_history=initial_plays)
        ),
    )

    loader = OffsetLoad(
        source=ParquetSource(
            spark, write_export(tmp_path / "now", watch_history=current_plays)
        ),
        lake=lake,
    )
    # Each additional filter would require two more scans of the IDs.
    assert count_rows_read(spark, lambda: resync(loader, DAY_2)) < 20.5 * len(bulk_rows)
    assert to_multiset(
        lake.sessions.read(), "session_id", "user_id", "watch_date"
    ) == Counter([*bulk_rows, (1, 4, DAY_3), (None, 3, None), (3, 1, DAY_2)])
