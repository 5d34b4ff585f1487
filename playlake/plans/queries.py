"""End-to-end jobs that span multiple layers and run against an export. See `playlake.export`."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playlake.bronze.incremental import UNLIMITED_PAGE_SIZE
from playlake.export import FIRST_RUN_DATE, SECOND_RUN_DATE, Export
from playlake.gold.jobs import build_gold, summarize_marts
from playlake.lake import STREAM_TABLE
from playlake.plans.archive import archive_sessions, copy_to_archive, retention_report
from playlake.plans.modes import RunMode, run
from playlake.quality.reports import table_inventory
from playlake.runtime.parallel import run_concurrently
from playlake.runtime.scratch import scratch_path
from playlake.schemas import MOVIES, SESSIONS, USERS
from playlake.silver.jobs import add_new_sessions, rebuild_table
from playlake.sources.catalog import Catalog
from playlake.streaming.counts import count_daily_users
from playlake.streaming.runner import run_available_now, read_reports


def run_mode_full(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load users and movies into a lake seeded with only the stream feed, then build silver and gold."""
    export = Export(spark, folder)
    lake = export.lake(root, STREAM_TABLE)
    run(RunMode.FULL, lake, FIRST_RUN_DATE, export)
    return summarize_marts(lake)


def run_mode_incremental(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    page_size: int = UNLIMITED_PAGE_SIZE,
) -> DataFrame:
    """Load all watch history in pages into a lake seeded with users and movies, then build silver and gold."""
    export = Export(spark, folder)
    lake = export.lake(root, USERS.name, MOVIES.name)
    run(
        RunMode.INCREMENTAL,
        lake,
        FIRST_RUN_DATE,
        export,
        page_size=page_size,
        pages=None,
    )
    return summarize_marts(lake)


def run_mode_stream(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Merge the stream feed into a populated lake, simulating an interruption before gold and a full rerun."""
    export = Export(spark, folder)
    lake = export.mount(export.lake_with_batch_sessions(root), USERS.name, MOVIES.name)
    run(RunMode.KAFKA_STREAM, lake, SECOND_RUN_DATE, through="silver")
    run(RunMode.KAFKA_STREAM, lake, SECOND_RUN_DATE)
    return summarize_marts(lake)


def archive_old_sessions(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    cut_off: date = date(2024, 12, 1),
) -> DataFrame:
    """Archive old sessions, simulating an interruption after the copy, then reprocess all of bronze and rebuild gold.

    Returns where each date's sessions are stored, alongside the daily marts, which still include archived sessions.
    """
    lake = Export(spark, folder).lake(root, MOVIES.name, SESSIONS.name, STREAM_TABLE)
    run_concurrently(
        spark,
        lambda: add_new_sessions(lake, FIRST_RUN_DATE),
        lambda: rebuild_table(lake, MOVIES, FIRST_RUN_DATE),
    )
    build_gold(lake)
    copy_to_archive(lake, cut_off)
    archive_sessions(lake, cut_off)
    add_new_sessions(lake, SECOND_RUN_DATE, rescan=True)
    build_gold(lake)
    return retention_report(lake)


def lake_catalog_job(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Build a lake from the database feed, add the stream feed, and return the table inventory after each `stage`.

    The inventory is read through a separate Spark session with its own databases, using only the catalog path.
    """
    export = Export(spark, folder)
    lake = export.lake(root, MOVIES.name, USERS.name, SESSIONS.name)
    inventory_path = scratch_path(spark)

    def build_and_record_inventory(stage: int, run_date: date) -> None:
        run(RunMode.KAFKA_STREAM, lake, run_date)
        reader_spark = spark.newSession()
        db_prefix = f"reader_{uuid4().hex}"
        tables = Catalog(reader_spark, lake.layer("catalog")).attach(
            f"{db_prefix}_gold", f"{db_prefix}_silver"
        )
        table_inventory(reader_spark, tables).select(
            lit(stage).alias("stage"), "*"
        ).write.parquet(inventory_path, mode="append")

    build_and_record_inventory(1, FIRST_RUN_DATE)
    export.table(STREAM_TABLE).write.parquet(
        lake.path("bronze", STREAM_TABLE), mode="append"
    )
    run_available_now(count_daily_users(read_reports(lake), lake))
    build_and_record_inventory(2, SECOND_RUN_DATE)
    return spark.read.parquet(inventory_path)
