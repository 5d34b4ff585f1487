"""Bronze loads run against an export instead of the source database. See `playlake.export`."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from playlake.bronze.full_load import full_load, load_movies, load_users
from playlake.bronze.incremental import PAGE_SIZE, KeysetLoad, OffsetLoad
from playlake.bronze.lookback import LOOKBACK_DAYS, load_with_lookback
from playlake.export import FIRST_RUN_DATE, Export
from playlake.functions.clock import date_literal
from playlake.lake import STREAM_TABLE
from playlake.schemas import MOVIES, SESSION, USERS, Entity
from playlake.sources.database import WATCH_DAY, with_watch_day

WEEKLY_RUN_DATES = (
    date(2025, 2, 8),
    date(2025, 2, 15),
    date(2025, 2, 22),
    date(2025, 3, 1),
)


def full_load_users(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load users and return the bronze table, which contains every source row unchanged."""
    export = Export(spark, folder)
    lake = export.lake(root)
    load_users(export, lake)
    return lake.table("bronze", USERS.name).read()


def full_load_movies(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load movies through the raw zone and return the bronze table, which contains every source row unchanged."""
    export = Export(spark, folder)
    lake = export.lake(root)
    load_movies(export, lake)
    return lake.table("bronze", MOVIES.name).read()


def full_load_job(
    spark: SparkSession, folder: str, root: str | None = None, runs: int = 2
) -> DataFrame:
    """Run the full load `runs` times, and return row and key counts for each output table."""
    export = Export(spark, folder)
    lake = export.lake(root)
    for _ in range(runs):
        full_load(export, lake)

    def profile_table(layer: str, entity: Entity) -> DataFrame:
        return (
            lake.table(layer, entity.name)
            .read()
            .agg(
                lit(f"{layer}_{entity.name}").alias("folder"),
                F.count("*").alias("row_count"),
                count_distinct(entity.key).alias("distinct_keys"),
                count_if(col(entity.key).isNull()).alias("null_keys"),
            )
        )

    return reduce(
        DataFrame.unionByName,
        [
            profile_table("bronze", USERS),
            profile_table("raw", MOVIES),
            profile_table("bronze", MOVIES),
        ],
    )


def incremental_load_pages(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    runs: int = 3,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Load `runs` pages, one per run, and return bronze with the `run` that loaded each row."""
    export = Export(spark, folder)
    load = OffsetLoad(source=export, lake=export.lake(root), page_size=page_size)
    load.run(pages=runs)
    return load.loaded().select(*SESSION, "run")


def incremental_load_restart(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Load the full history by offset, simulating a failure between writing the second page and saving its offset.

    Returns bronze, which still contains every source row exactly once. The default page size is a third of the source.
    """
    export = Export(spark, folder)
    lake = export.lake(root)
    load = OffsetLoad(
        source=export,
        lake=lake,
        page_size=page_size or _default_page_size(export.history()),
    )
    load.run()
    load.write_page()
    load.run(pages=None)
    return load.loaded().select(*SESSION)


def backfill_watch_history(
    spark: SparkSession, folder: str, root: str | None = None, slices: int = 4
) -> DataFrame:
    """Backfill the history in parallel slices, and return daily bronze row and session counts with the saved offset."""
    export = Export(spark, folder)
    lake = export.lake(root)
    load = OffsetLoad(source=export, lake=lake)
    load.backfill(slices)
    return (
        load.loaded()
        .groupBy(WATCH_DAY)
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("session_id").alias("distinct_sessions"),
        )
        .withColumn("saved_offset", lit(load.offset()).cast("bigint"))
    )


def incremental_load_keyset(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    run_date: date = FIRST_RUN_DATE,
    page_size: int | None = None,
) -> DataFrame:
    """Run the keyset load through `run_date` and return bronze. The default page size is a third of the eligible rows."""
    export = Export(spark, folder)
    lake = export.lake(root)
    eligible_df = export.history().filter(
        (col(WATCH_DAY) <= date_literal(run_date)) & col("session_id").isNotNull()
    )
    load = KeysetLoad(
        source=export,
        lake=lake,
        page_size=page_size or _default_page_size(eligible_df),
        run_date=run_date,
    )
    load.run(pages=None)
    return load.loaded().select(*SESSION)


def incremental_load_lookback(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    run_dates: Sequence[date] = WEEKLY_RUN_DATES,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Run the lookback load for each date, and return every message with its load date (null if never loaded)."""
    export = Export(spark, folder)
    lake = export.lake(root)
    reports_df = export.table(STREAM_TABLE)
    for run_date in run_dates:
        bronze = load_with_lookback(reports_df, lake, run_date, lookback_days)
    messages_df = (
        with_watch_day(reports_df)
        .select("message_id", "session_id", WATCH_DAY)
        .distinct()
    )
    return messages_df.join(
        bronze.read().select("message_id", "loaded_on"), "message_id", "left"
    )


def _default_page_size(df: DataFrame) -> int:
    """Return a page size that gives three pages, or more if there are too few rows to split evenly."""
    count = df.count()
    return max(1, min(math.ceil(count / 3), (count - 1) // 2))
