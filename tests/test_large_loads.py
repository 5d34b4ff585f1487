"""Tests for correctness and shuffle volume of silver loads and repairs on tables too large to broadcast."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from playlake.lake import STREAM_TABLE
from playlake.operators import dedup, joins
from playlake.operators.dedup import deduplicate_by_min
from playlake.operators.joins import prefilter_by_keys, split_by_keys
from playlake.plans.archive import archive_sessions
from playlake.schemas import to_ddl
from playlake.silver.jobs import add_new_sessions
from playlake.silver.maintenance import remove_duplicate_sessions, repair_and_report
from playlake.silver.merging import upsert_sessions
from playlake.silver.writing import replace_sessions
from playlake.sources import tables
from playlake.sources.tables import DatePartitionedTable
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
    count_rows_shuffled,
    stop,
)

NUM_ROWS = 4000
USERS = dict.fromkeys([None, *range(NUM_ROWS)], 1)


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(dedup, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(tables, "SMALL_WRITE_BYTES", 0)


def make_plays(session_ids, user_id, watch_date):
    return [
        {"session_id": session_id, "user_id": user_id, "watch_date": str(watch_date)}
        for session_id in session_ids
    ]


@pytest.fixture
def filled(lake):
    land_source_file(lake, "watch_history", make_plays(USERS, 1, DAY_1))
    add_new_sessions(lake, DAY_1)
    return lake


@pytest.mark.parametrize(
    "words", [1, 4, joins.MOST_FILTER_WORDS], ids=["overfull", "tight", "roomy"]
)
def test_split_by_keys_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "MOST_FILTER_WORDS", words)
    df = spark.range(NUM_ROWS).selectExpr("nullif(id div 2, 7) AS key")
    keys_df = df.filter("key IS NULL OR key % 40 = 0")
    candidates, unmatched = map(to_multiset, split_by_keys(df, keys_df, "key"))
    assert (
        candidates + unmatched == to_multiset(df) and to_multiset(keys_df) <= candidates
    )


def test_prefilter_is_selective_when_keys_span_full_range(spark):
    df = spark.range(NUM_ROWS)
    keys_df = spark.range(0, NUM_ROWS, 20)
    candidates = to_multiset(prefilter_by_keys(df, keys_df, "id"))
    assert to_multiset(keys_df) <= candidates and candidates.total() < NUM_ROWS / 10


def test_load_keeps_existing_sessions_and_inserts_max_row_per_new_session(filled):
    land_source_file(
        filled,
        "watch_history",
        make_plays([None, 5, -1, -2], 3, DAY_2) + make_plays([-1, -3, -3], 2, DAY_3),
    )
    add_new_sessions(filled, DAY_2)
    assert collect_as_map(filled.sessions.read(), "session_id", "user_id") == USERS | {
        -1: 3,
        -2: 3,
        -3: 2,
    }


def test_rescan_reads_only_ids_when_no_sessions_are_missing(spark, filled):
    land_source_file(filled, "watch_history", make_plays([-1], 2, DAY_3))
    add_new_sessions(filled, DAY_2)
    archive_sessions(filled, DAY_2)
    mtimes_before = get_file_mtimes(f"{filled.sessions.path}/watch_date={DAY_3}")
    # One scan to find the range of incoming ids, then one each of the incoming and existing ids.
    assert (
        count_rows_read(spark, lambda: add_new_sessions(filled, DAY_3, rescan=True))
        < 3.5 * NUM_ROWS
    )
    assert collect_as_map(filled.sessions.read(), "session_id", "user_id") == {-1: 2}
    assert (
        get_file_mtimes(f"{filled.sessions.path}/watch_date={DAY_3}") == mtimes_before
    )


@pytest.mark.parametrize(
    "staying, limit",
    [
        ("session_id != 5", "-1"),
        ("session_id != 5", "1k"),
        ("session_id IS NULL OR session_id = 6", "-1"),
    ],
    ids=["few missing", "few missing, broadcast", "most missing"],
)
def test_rescan_inserts_max_row_for_missing_sessions_only(
    filled, configure, staying, limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    silver = filled.sessions
    silver.rewrite([str(DAY_1)], silver.read().filter(staying))
    existing = collect_as_map(silver.read(), "session_id", "user_id")
    land_source_file(
        filled,
        STREAM_TABLE,
        make_plays([None, None, 5, 6, -1, -1], 3, DAY_2)
        + make_plays([5, -1], 2, "no date"),
    )
    add_new_sessions(filled, DAY_2, rescan=True)
    assert (
        collect_as_map(silver.read(), "session_id", "user_id")
        == USERS | dict.fromkeys([None, 5, 6, -1], 3) | existing
    )


def test_interrupted_session_replacement_recovers_without_full_shuffle(
    spark, filled, monkeypatch
):
    silver = filled.sessions
    stale_df = silver.read().filter("session_id IS NULL OR session_id = 5")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(DatePartitionedTable, "_replace_dates", stop)
        replace_sessions(
            filled,
            [str(DAY_1)],
            stale_df,
            stale_df.withColumn("user_id", col("user_id") + 1),
            DAY_2,
        )
    assert count_rows_shuffled(spark, silver.finish_rewrite) < NUM_ROWS / 10
    assert collect_as_map(
        spark.read.parquet(silver.path), "session_id", "user_id"
    ) == USERS | {None: 2, 5: 2}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_deduplicating_a_rerun_shuffles_only_ids(spark, filled):
    silver = filled.sessions
    expected = to_multiset(filled.sessions.read())
    silver.append(
        silver.read().withColumn("ingestion_date", lit(DAY_2)), clustered=True
    )
    assert (
        count_rows_shuffled(spark, lambda: remove_duplicate_sessions(silver))
        < 2.1 * NUM_ROWS
    )
    assert to_multiset(silver.read()) == expected


def test_repair_counts_table_once_and_skips_rerun_files(spark, filled):
    silver = filled.sessions
    expected = to_multiset(filled.sessions.read())
    first_load_df = silver.read()
    for day in (DAY_2, DAY_3):
        silver.append(
            first_load_df.withColumn("ingestion_date", lit(day)), clustered=True
        )
    # Two scans of all three loads, plus five scans of the retained sessions.
    assert (
        count_rows_read(spark, lambda: repair_and_report(silver))
        < (2 * 3 + 5.5) * NUM_ROWS
    )
    assert to_multiset(silver.read()) == expected


def test_repair_reports_on_empty_duplicated_and_clean_tables(spark, lake):
    schema = {
        "session_id": "bigint",
        "watch_duration_minutes": "int",
        "watch_date": "date",
        "ingestion_date": "date",
    }
    silver = lake.dated_table("silver", "plays", schema)
    assert not to_multiset(repair_and_report(silver))

    retained_rows = [
        (None, None, None, None),
        (1, 5, DAY_1, DAY_1),
        (2, 7, DAY_1, DAY_2),
    ]
    duplicate_rows = [
        (None, 3, None, DAY_1),
        (1, 5, DAY_1, DAY_1),
        (1, 6, DAY_1, DAY_2),
        (2, None, DAY_2, DAY_3),
    ]
    silver.append(spark.createDataFrame(retained_rows + duplicate_rows, to_ddl(schema)))
    expected_report = [
        (None, 2, 1, 3, None),
        (DAY_1, 4, 2, 23, 12),
        (DAY_2, 1, 0, None, None),
    ]
    assert to_multiset(repair_and_report(silver)) == Counter(expected_report)
    assert to_multiset(repair_and_report(silver)) == Counter(
        [(None, 1, 1, None, None), (DAY_1, 2, 2, 12, 12)]
    )
    assert to_multiset(silver.read()) == Counter(retained_rows)


def test_deduplication_handles_ties_nulls_and_partially_duplicated_loads(spark, lake):
    rng = random.Random(1)
    days = [None, DAY_1, DAY_2, DAY_3]
    rows = [
        (
            rng.randrange(90) or None,
            rng.randrange(3),
            rng.choice(days),
            rng.choice(days[:3]),
        )
        for _ in range(300)
    ]
    rows += [(-1, 1, DAY_1, DAY_3), (-2, 1, DAY_1, DAY_3), (1, 1, DAY_2, DAY_3)]
    input_df = spark.createDataFrame(
        rows, "session_id bigint, user_id bigint, watch_date date, ingestion_date date"
    )
    silver = lake.dated_table("silver", "plays", dict(input_df.dtypes))
    silver.append(input_df)
    assert Counter(remove_duplicate_sessions(silver)) == Counter(
        day and str(day) for day in days
    )
    assert to_multiset(silver.read()) == to_multiset(
        deduplicate_by_min(input_df, "session_id", by=["ingestion_date"])
    )


def test_upsert_does_not_shuffle_unchanged_sessions(spark, filled):
    updates_df = make_raw_df(
        spark, STREAM_TABLE, make_plays([None, 0, NUM_ROWS], 2, DAY_2)
    )
    outcomes = {}
    assert (
        count_rows_shuffled(
            spark,
            lambda: outcomes.update(
                upsert_sessions(filled, updates_df, DAY_2).collect()
            ),
        )
        < NUM_ROWS / 4
    )
    assert outcomes == {None: "updated", 0: "updated", NUM_ROWS: "inserted"}
    assert collect_as_map(
        filled.sessions.read(), "session_id", "user_id"
    ) == USERS | dict.fromkeys(outcomes, 2)
