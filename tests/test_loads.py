"""Tests for bronze loads from Parquet exports and JDBC sources.

The JDBC source is the embedded Derby database bundled with Spark. It runs in memory in the test JVM and opens no ports.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, spark_partition_id

from playlake.bronze.full_load import full_load
from playlake.bronze.incremental import (
    UNLIMITED_PAGE_SIZE,
    KeysetLoad,
    OffsetLoad,
    SourceChangedError,
)
from playlake.bronze.lookback import load_with_lookback
from playlake.quality.reports import audit_load
from playlake.sources.cursor import Cursor
from playlake.sources.database import (
    JdbcSource,
    ParquetSource,
    Position,
    with_watch_day,
)
from playlake.sources.dialects import day_sql_for
from tests.awkward import BLANKS, DATES, RAW_SCHEMAS, write_export
from tests.helpers import (
    DAY_1,
    DAY_2,
    to_multiset,
    collect_as_map,
    get_file_mtimes,
    get_physical_plan,
    make_raw_df,
    corrupt_data_files,
)

# (session_id, watch_date) pairs in pagination order.
HISTORY = [
    (7, "2025-01-01"),
    (2, "2025-01-02"),
    (3, "2025-01-02"),
    (3, "2025-01-02"),
    (3, "2025-01-02"),
    (None, "2025-01-02"),
    (2**40, "2025-01-03"),
    (5, "2025-03-02"),
    (1, ""),
    (None, None),
]
USERS = [
    {"user_id": 1, "name": " Ann ", "age": ""},
    {"user_id": 1, "name": "Bo"},
    {"user_id": None},
]
MOVIES = [{"movie_id": 2**40, "synopsis": "two\nlines"}] * 2


def make_plays(pairs):
    return [
        {"session_id": session_id, "watch_date": watch_date}
        for session_id, watch_date in pairs
    ]


def loaded(load):
    return to_multiset(load.loaded(), "session_id", "watch_date")


def make_derby_source(spark, log_dir, tables):
    java = spark._jvm.java
    java.lang.System.setProperty("derby.stream.error.file", str(log_dir / "derby.log"))
    url = f"jdbc:derby:memory:{uuid4().hex}"
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    for name, rows in tables.items():
        schema = RAW_SCHEMAS[name]
        columns_ddl = ", ".join(
            f"{column} {dtype.replace('string', 'varchar(99)')}"
            for column, dtype in schema.items()
        )
        connection.createStatement().execute(
            f"CREATE TABLE service.{name} ({columns_ddl})"
        )
        insert = connection.prepareStatement(
            f"INSERT INTO service.{name} VALUES ({', '.join('?' * len(schema))})"
        )
        for row in rows:
            for param_idx, column in enumerate(schema, start=1):
                insert.setString(
                    param_idx, None if row.get(column) is None else str(row[column])
                )
            insert.execute()
    connection.close()
    qualified_names = {name: f"service.{name}" for name in tables}
    return JdbcSource(
        spark,
        url,
        tables=qualified_names,
        day_sql="CAST(NULLIF(watch_date, '') AS DATE)",
    )


@pytest.fixture(params=["parquet", "jdbc"])
def source_of(request, spark, tmp_path):
    def make_source(**tables):
        if request.param == "jdbc":
            return make_derby_source(spark, tmp_path, tables)
        return ParquetSource(spark, write_export(tmp_path / uuid4().hex, **tables))

    return make_source


def test_full_load_copies_all_rows_unchanged_and_is_idempotent(spark, lake, source_of):
    source = source_of(users=USERS, movies=MOVIES)
    full_load(source, lake)
    full_load(source, lake, slices=3)
    for layer, name, rows in [
        ("bronze", "users", USERS),
        ("raw", "movies", MOVIES),
        ("bronze", "movies", MOVIES),
    ]:
        stored_df = lake.table(layer, name).read()
        assert (dict(stored_df.dtypes), to_multiset(stored_df)) == (
            RAW_SCHEMAS[name],
            to_multiset(make_raw_df(spark, name, rows)),
        )
    assert not lake.table("bronze", "watch_history").exists()


def test_full_load_fails_on_unreadable_source_and_preserves_existing_data(
    spark, lake, tmp_path
):
    export_dir = write_export(tmp_path, users=USERS, movies=MOVIES)
    full_load(ParquetSource(spark, export_dir), lake)
    with pytest.raises(AnalysisException):
        full_load(ParquetSource(spark, export_dir, {"users": "gone"}), lake)
    assert lake.table("bronze", "users").read().count() == len(USERS)


def test_read_partitions_are_balanced_with_skewed_ids(source_of):
    user_ids = [None, *range(79), 2**62]
    partitioned_df = source_of(
        users=[{"user_id": user_id} for user_id in user_ids]
    ).table("users", "user_id", slices=4)
    assert to_multiset(partitioned_df, "user_id") == Counter(
        (user_id,) for user_id in user_ids
    )
    assert (
        max(
            count
            for _, count in partitioned_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        <= 25
    )


def test_offset_load_paginates_in_order_and_recovers_from_crash_before_cursor_save(
    lake, source_of
):
    load = OffsetLoad(
        source=source_of(watch_history=make_plays(HISTORY[::-1])),
        lake=lake,
        page_size=4,
    )
    assert load.offset() == 0
    load.run()
    assert (loaded(load), load.offset()) == (Counter(HISTORY[:4]), 4)
    load.write_page()
    assert (loaded(load), load.offset()) == (Counter(HISTORY[:8]), 4)
    assert load.run(pages=None) == 2
    assert (loaded(load), load.offset()) == (Counter(HISTORY), 10)

    mtimes_before = get_file_mtimes(lake.root)
    assert load.run() == 0
    assert get_file_mtimes(lake.root) == mtimes_before


def test_unlimited_page_size_loads_remaining_rows_in_one_page(lake, source_of):
    source = source_of(watch_history=make_plays(HISTORY))
    OffsetLoad(source=source, lake=lake, page_size=3).run()
    unlimited_load = OffsetLoad(source=source, lake=lake, page_size=UNLIMITED_PAGE_SIZE)
    assert unlimited_load.run(pages=None) == 1
    assert (loaded(unlimited_load), unlimited_load.offset()) == (
        Counter(HISTORY),
        len(HISTORY),
    )


def test_jdbc_read_respects_connection_limit(spark, tmp_path):
    source = replace(
        make_derby_source(
            spark, tmp_path, {"users": [{"user_id": user_id} for user_id in range(40)]}
        ),
        connections=2,
    )
    partition_counts = (
        source.table("users", "user_id", slices=8)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (len(partition_counts), sum(count for _, count in partition_counts)) == (
        2,
        40,
    )


def test_first_page_overwrites_existing_bronze_data(lake, source_of):
    OffsetLoad(
        source=source_of(watch_history=make_plays(HISTORY)), lake=lake, page_size=5
    ).run(pages=2)
    load = OffsetLoad(
        source=source_of(watch_history=make_plays(HISTORY[:1])), lake=lake
    )
    load.cursor.save()
    load.run()
    assert loaded(load) == Counter(HISTORY[:1])


def test_offset_load_resumes_after_backfill(lake, source_of):
    OffsetLoad(
        source=source_of(watch_history=make_plays(HISTORY[:6])), lake=lake
    ).backfill(slices=3)
    load = OffsetLoad(source=source_of(watch_history=make_plays(HISTORY)), lake=lake)
    assert load.offset() == 6
    load.run()
    assert loaded(load) == Counter(HISTORY)


def test_late_rows_sorting_before_offset_are_loaded_exactly_once(lake, source_of):
    history = [(1, "2025-01-01"), (2, "2031-01-01"), (3, None)]
    OffsetLoad(
        source=source_of(watch_history=make_plays(history)), lake=lake
    ).backfill()
    for late_rows in (
        [(4, "2025-01-02"), (5, "2025-01-03")],
        [(1, "2025-01-01"), (0, None)],
    ):
        history += late_rows
        mtimes_before = get_file_mtimes(lake.layer("bronze"))
        load = OffsetLoad(
            source=source_of(watch_history=make_plays(history)), lake=lake
        )
        assert load.run(pages=None) == 1
        assert (loaded(load), load.offset()) == (Counter(history), len(history))
        assert mtimes_before.items() <= get_file_mtimes(lake.layer("bronze")).items()

    with pytest.raises(SourceChangedError, match="resync"):
        OffsetLoad(
            source=source_of(watch_history=make_plays(history[1:])), lake=lake
        ).run()


def test_offset_load_resumes_after_insert_into_partially_loaded_day(lake, source_of):
    OffsetLoad(
        source=source_of(watch_history=make_plays(HISTORY)), lake=lake, page_size=3
    ).run()
    updated_history = [*HISTORY, (1, "2025-01-02")]
    load = OffsetLoad(
        source=source_of(watch_history=make_plays(updated_history)),
        lake=lake,
        page_size=3,
    )
    load.write_page()
    load.run(pages=None)
    assert (loaded(load), load.offset()) == (
        Counter(updated_history),
        len(updated_history),
    )


def test_keyset_load_resumes_after_backfill(lake, source_of):
    OffsetLoad(
        source=source_of(watch_history=make_plays(HISTORY)), lake=lake
    ).backfill()
    updated_history = [
        *HISTORY,
        (8, "2025-01-03"),
        (9, "2025-02-01"),
        (4, "2025-03-02"),
        (6, None),
    ]
    source = source_of(watch_history=make_plays(updated_history))
    for run_date in (DAY_1, DAY_2):
        load = KeysetLoad(source=source, lake=lake, run_date=run_date)
        load.run(pages=None)
    assert to_multiset(load.accounted_for(), "session_id", "watch_date") == Counter(
        updated_history
    )


@pytest.mark.parametrize(
    "kind", [OffsetLoad, partial(KeysetLoad, run_date=DAY_2)], ids=["offset", "keyset"]
)
def test_catch_up_load_counts_and_reads_source_only_once(
    spark, lake, tmp_path, monkeypatch, kind
):
    source = ParquetSource(
        spark, write_export(tmp_path, watch_history=make_plays(HISTORY))
    )
    load = kind(source=source, lake=lake, page_size=2)
    original_save = Cursor.save

    def save_and_corrupt_source(cursor, **values):
        original_save(cursor, **values)
        if cursor == load.cursor:
            corrupt_data_files(source.folder)

    monkeypatch.setattr(Cursor, "save", save_and_corrupt_source)
    assert load.run(pages=None) > 3
    assert to_multiset(load.accounted_for(), "session_id", "watch_date") == Counter(
        HISTORY
    )


def test_jdbc_history_read_uses_multiple_connections_despite_date_skew(spark, tmp_path):
    history = [
        (session_id, "2025-01-01" if session_id % 8 else "") for session_id in range(80)
    ]
    source = replace(
        make_derby_source(spark, tmp_path, {"watch_history": make_plays(history)}),
        connections=4,
    )
    for df in (source.history(), source.dated_table("watch_history", "session_id")):
        assert to_multiset(df, "session_id", "watch_date") == Counter(history)
        assert (
            max(
                count for _, count in df.groupBy(spark_partition_id()).count().collect()
            )
            <= 42
        )
    assert "*GreaterThan(WATCH_DAY" in get_physical_plan(
        df.filter(col("watch_day") > DAY_1)
    )
    assert source.history({}).count() == 0


def test_postgresql_date_expression_matches_spark_date_parsing(spark):
    """Run the expression in in-process DuckDB, which shares the PostgreSQL dialect and also raises on invalid dates."""
    date_strings = [
        *DATES,
        *BLANKS,
        "n/a",
        "2024-02-29",
        "2025-02-29",
        "2025-13",
        "2025-1-0",
        "2025-1-99",
        "2025-1-5 a\nb",
    ]
    table = pa.table({"watch_date": date_strings})
    day_sql = day_sql_for("jdbc:postgresql://db.example/app")
    expected = to_multiset(with_watch_day(spark.createDataFrame(table)))
    assert (
        Counter(duckdb.from_arrow(table).project(f"watch_date, {day_sql}").fetchall())
        == expected
    )


def test_keyset_load_keeps_tied_keys_in_one_page_and_defers_future_rows(
    lake, source_of
):
    source = source_of(watch_history=make_plays(HISTORY))
    load = KeysetLoad(source=source, lake=lake, page_size=3, run_date=DAY_1)
    load.run()
    assert (loaded(load), load.position()) == (
        Counter(HISTORY[:5]),
        Position(date(2025, 1, 2), 3),
    )
    load.write_page()
    load.run(pages=None)
    assert loaded(load) == Counter([*HISTORY[:5], HISTORY[6]])

    mtimes_before = get_file_mtimes(lake.root)
    assert load.run() == 0
    assert get_file_mtimes(lake.root) == mtimes_before

    KeysetLoad(source=source, lake=lake, run_date=DAY_2).run()
    rejects = to_multiset(
        lake.table("rejects", "watch_history").read(), "session_id", "watch_date"
    )
    assert rejects == Counter([HISTORY[5], *HISTORY[8:]])
    assert loaded(load) + rejects == Counter(HISTORY)
    with pytest.raises(ValueError, match="another kind of load"):
        OffsetLoad(source=source, lake=lake).run()


def test_audit_detects_source_changes_on_already_loaded_dates(lake, source_of):
    initial_history = [
        (1, "2025-01-01"),
        (2, "2025-01-02"),
        (3, "2025-01-03"),
        (4, None),
    ]
    load = OffsetLoad(
        source=source_of(watch_history=make_plays(initial_history)), lake=lake
    )
    load.run()
    changed_source = source_of(
        watch_history=make_plays(
            [(1, "2025-01-01"), (8, "2025-01-01"), (9, "2025-01-02"), (4, None)]
        )
    )
    assert collect_as_map(
        audit_load(changed_source.history(), load.loaded()), "watch_day", "status"
    ) == {
        date(2025, 1, 1): "behind",
        date(2025, 1, 2): "different",
        date(2025, 1, 3): "ahead",
        None: "complete",
    }


def test_jdbc_source_repr_omits_credentials(spark):
    # Dummy credentials for this test.
    source = JdbcSource(
        spark,
        "jdbc:postgresql://db.example/app?password=sesame",
        {"password": "sesame"},
    )
    assert "sesame" not in repr(source)


def test_lookback_loads_rows_within_window_exactly_once(spark, lake):
    def make_event(message_id, watch_date, received_day):
        return {
            "message_id": message_id,
            "watch_date": watch_date,
            "received_at": datetime(2025, 2, received_day),
        }

    rows = [
        make_event(1, "junk", 1),
        make_event(2, "2025-02-09", 9),
        make_event(3, "2025-02-08", 10),
        make_event(4, "2025-02-07", 11),
    ]
    events_df = make_raw_df(spark, "watch_history_stream", rows * 2)
    load_with_lookback(events_df, lake, date(2025, 2, 10), lookback_days=2)
    for _ in range(2):
        lake.cursor("watch_reports").save(last_run="2025-02-10")
        bronze = load_with_lookback(events_df, lake, date(2025, 2, 12), lookback_days=2)
    load_dates = collect_as_map(bronze.read(), "message_id", "loaded_on")
    assert load_dates == {
        1: date(2025, 2, 10),
        2: date(2025, 2, 10),
        3: date(2025, 2, 12),
    }
