"""Tests for streaming jobs: restarts, batch replays, and out-of-order and late data. All payloads are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from playlake.gold.refresh import ENGAGEMENT_COLUMNS
from playlake.lake import MESSAGES_TABLE, STREAM_TABLE
from playlake.sources.cursor import Cursor
from playlake.streaming import (
    counts,
    engagement,
    landing,
    queries,
    runner,
    sessions,
    sittings,
)
from playlake.streaming.runner import run_available_now, read_messages, read_reports
from tests.compare import connect, to_arrow
from tests.helpers import (
    DAY_1,
    DAY_2,
    to_multiset,
    collect_as_map,
    get_file_mtimes,
    land_source_file,
    make_raw_df,
    corrupt_data_files,
)

NOON = datetime(2025, 3, 1, 12)


@pytest.fixture
def every_batch_twice(monkeypatch):
    """Replay each micro-batch, as Spark does after a failure between the write and its commit."""

    def foreach_batch_with_replay(stream_df, lake, name, process_batch):
        return runner.in_batches(
            stream_df,
            lake,
            name,
            lambda batch_df, batch_id: [
                process_batch(batch_df, batch_id) for _ in range(2)
            ],
        )

    # The patched attribute must match the name under which each module imports runner.in_batches.
    for module in (counts, engagement, landing, sessions, sittings):
        monkeypatch.setattr(module, "in_batches", foreach_batch_with_replay)


def test_payload_must_be_single_well_formed_json_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "ping",
        "[]",
        '"{}"',
        "[{}]",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    payloads_df = spark.createDataFrame(
        [(text,) for text in valid + invalid], "text string"
    )
    result_df = payloads_df.withColumn("valid", landing.is_json_object(col("text")))
    assert collect_as_map(result_df, "text", "valid") == {
        text: text in valid for text in valid + invalid
    }


def test_redelivered_messages_are_deduplicated_regardless_of_delay(
    lake, every_batch_twice
):
    payload = '{"user_id": "5", "movie_id": 6, "started_at": "2025-3-1"}'
    valid_message = {"message_id": 1, "received_at": NOON, "payload": payload}
    malformed_message = {
        "message_id": 2,
        "received_at": NOON,
        "payload": '{"user_id": 5',
    }
    future_message = {
        "message_id": 3,
        "received_at": NOON + timedelta(days=400),
        "payload": "{}",
    }
    for batch in (
        [future_message],
        [valid_message, valid_message, malformed_message],
        [malformed_message, valid_message],
    ):
        land_source_file(lake, MESSAGES_TABLE, batch, layer="raw")
        run_available_now(landing.land_messages(read_messages(lake), lake))
    assert to_multiset(
        landing.landed_reports(lake).read(),
        "message_id",
        "user_id",
        "movie_id",
        "started_at",
    ) == Counter([(1, None, 6, datetime(2025, 3, 1)), (3, None, None, None)])
    assert collect_as_map(
        landing.rejected_messages(lake).read(), "message_id", "payload"
    ) == {2: malformed_message["payload"]}


def test_converts_kafka_records_to_messages(spark):
    kafka_df = spark.range(2).selectExpr(
        "int(id) AS partition",
        "7L AS offset",
        "TIMESTAMP '2025-03-01 12:00:00Z' AS timestamp",
        "X'7B7D' AS value",
    )
    assert to_multiset(landing.from_kafka(kafka_df)) == Counter(
        [(7, NOON, "{}"), (2**48 + 7, NOON, "{}")]
    )


def test_deduplication_lookback_is_limited_to_one_week(lake, every_batch_twice):
    def ingest_batch(*reports):
        rows = [
            {
                "session_id": session_id,
                "watch_date": watch_date,
                "received_at": received_at,
            }
            for session_id, watch_date, received_at in reports
        ]
        land_source_file(lake, STREAM_TABLE, rows)
        run_available_now(*sessions.drop_repeats(read_reports(lake), lake))

    week_later = datetime(2025, 3, 8, 23, 59)
    deduplicated_table = sessions.timely_sessions(lake)
    ingest_batch(
        (1, "2025-03-01", NOON), (9, "2031-01-01", NOON), (2, "2025-03-08", week_later)
    )
    ingest_batch(
        (1, "2025-03-01", week_later),
        (3, "2025-03-01", week_later),
        (8, "2025-02-28", week_later),
    )
    assert to_multiset(deduplicated_table.read(), "session_id") == Counter(
        [(1,), (2,), (3,)]
    )
    assert deduplicated_table.read_range(DAY_1, DAY_2).count() == 2
    assert to_multiset(
        lake.table("rejects", "untimely_reports").read(), "session_id"
    ) == Counter([(8,), (9,)])

    corrupt_data_files(deduplicated_table.path)
    ingest_batch(
        (4, "2025-03-20", datetime(2025, 3, 20)),
        (1, "2025-03-01", datetime(2025, 3, 20)),
    )
    assert to_multiset(deduplicated_table.read_dates(["2025-03-20"]), "session_id") == {
        (4,): 1
    }


def test_batch_with_1970_event_time_does_not_read_or_write_other_partitions(
    spark, lake
):
    movies_df = spark.createDataFrame(
        [(1, "Drama")], "movie_id bigint, genre_primary string"
    )
    jobs = [
        counts.count_daily_users,
        counts.rank_trending,
        sittings.build_sittings_writer,
    ]

    def ingest_batch(received_at, *start_times):
        common_fields = {
            "user_id": 1,
            "movie_id": 1,
            "watch_date": str(received_at),
            "received_at": received_at,
        }
        land_source_file(
            lake,
            STREAM_TABLE,
            [
                {**common_fields, "session_id": start.year, "started_at": start}
                for start in start_times
            ],
        )
        reports_df = read_reports(lake)
        run_available_now(
            counts.count_genre_hours(reports_df, movies_df, lake),
            *[job(reports_df, lake) for job in jobs],
        )

    ingest_batch(NOON, NOON)
    mtimes_before = {
        path: mtime
        for path, mtime in get_file_mtimes(lake.root).items()
        if path.endswith(".parquet")
    }
    corrupt_data_files(lake.root)
    next_batch_time = NOON + timedelta(days=9)
    ingest_batch(next_batch_time, next_batch_time, datetime(1970, 1, 1, 12))
    assert mtimes_before.items() <= get_file_mtimes(lake.root).items()

    def count_batch_rows(table_name, date_column):
        return (
            lake.warehouse.read(table_name)
            .filter(col(date_column).isin(date(1970, 1, 1), next_batch_time.date()))
            .count()
        )

    assert (
        count_batch_rows(counts.DAILY_USERS.name, "watch_date"),
        count_batch_rows(counts.TRENDING.name, "day"),
    ) == (1, 3)
    assert (
        count_batch_rows(counts.GENRE_HOURS.name, "day")
        == count_batch_rows(sittings.SITTINGS_TABLE, "end_date")
        == 2
    )


def test_engagement_batch_writes_only_incremental_changes(lake):
    def ingest_batch(user_ids):
        land_source_file(
            lake,
            STREAM_TABLE,
            [{"session_id": user_id, "user_id": user_id} for user_id in user_ids],
        )
        run_available_now(engagement.track_engagement(read_reports(lake), lake))

    for user_ids in (range(50), range(50, 100), [100]):
        ingest_batch(user_ids)
    tier_paths = lake.tiers(engagement.ENGAGEMENT_VIEW).folders("balances")
    row_counts = [lake.spark.read.parquet(path).count() for path in tier_paths]
    assert (row_counts, lake.warehouse.read(engagement.ENGAGEMENT_VIEW).count()) == (
        [1, 100],
        101,
    )


def test_first_report_per_session_is_appended_exactly_once(lake, every_batch_twice):
    def make_report(message_id, session_id):
        return {
            "message_id": message_id,
            "received_at": NOON,
            "session_id": session_id,
            "user_id": message_id,
        }

    for batch in (
        [make_report(2, 1), make_report(1, 1), make_report(3, None)],
        [make_report(4, 1), make_report(5, None), make_report(6, 2)],
    ):
        land_source_file(lake, STREAM_TABLE, batch)
        run_available_now(sessions.append_new_sessions(read_reports(lake), lake))
    assert collect_as_map(lake.sessions.read(), "session_id", "user_id") == {
        1: 1,
        None: 3,
        2: 6,
    }


def test_session_is_reassigned_to_new_user_after_batch_retry(lake, monkeypatch):
    def make_report(session_id, user_id, watch_date, minutes):
        return {
            "session_id": session_id,
            "user_id": user_id,
            "watch_date": str(watch_date),
            "watch_duration_minutes": minutes,
        }

    def fail_save(cursor, **values):
        raise OSError("made to fail")

    land_source_file(
        lake,
        STREAM_TABLE,
        [
            make_report(1, 1, DAY_2, 10.0),
            make_report(2, 1, DAY_1, None),
            make_report(3, None, DAY_1, 7.0),
        ],
    )
    run_available_now(engagement.track_engagement(read_reports(lake), lake))
    land_source_file(
        lake,
        STREAM_TABLE,
        [make_report(1, 2, DAY_1, 4.0), make_report(3, 2, DAY_1, 2.0)],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patch.setattr(Cursor, "save", fail_save)
        runner.run_at_interval(
            engagement.track_engagement(read_reports(lake), lake), every="1 second"
        )
    run_available_now(engagement.track_engagement(read_reports(lake), lake))
    assert to_multiset(
        lake.warehouse.read(engagement.ENGAGEMENT_VIEW), *ENGAGEMENT_COLUMNS
    ) == Counter([(1, 1, None, None, DAY_1), (2, 2, 6, 3.0, DAY_1)])


def test_late_arriving_play_merges_multi_day_sittings(spark, lake):
    def to_timestamp(offset_minutes):
        return NOON + timedelta(minutes=offset_minutes)

    def upsert_and_collect(*plays):
        rows = [
            {
                "user_id": 1,
                "session_id": session_id,
                "started_at": to_timestamp(start_minute),
                "watch_duration_minutes": duration,
            }
            for session_id, start_minute, duration in plays
        ]
        sittings.upsert_sittings(
            lake, sittings.to_play_intervals(make_raw_df(spark, STREAM_TABLE, rows))
        )
        stored_rows = to_arrow(sittings.get_sittings_table(lake).read()).to_pylist()
        return sorted(
            (row["sitting_start"], row["sitting_end"], row["sessions"])
            for row in stored_rows
        )

    initial_sittings = upsert_and_collect(
        (1, 0, 1440.0), (2, 1470, 1440.0), (1, 2980, 1440.0), (None, 4451, 9999.0)
    )
    assert initial_sittings == [
        (to_timestamp(0), to_timestamp(2910), 2),
        (to_timestamp(2980), to_timestamp(4420), 1),
        (to_timestamp(4451), to_timestamp(4451), 0),
    ]
    assert upsert_and_collect((3, 2940, 10.9)) == [
        (to_timestamp(0), to_timestamp(4420), 3),
        (to_timestamp(4451), to_timestamp(4451), 0),
    ]
