"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, date, datetime
from itertools import chain

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from playlake.bronze.incremental import UNLIMITED_PAGE_SIZE, PAGE_SIZE, OffsetLoad
from playlake.bronze.lookback import LOOKBACK_DAYS, load_with_lookback
from playlake.gold.jobs import build_gold, build_wide_tables
from playlake.gold.refresh import refresh_daily
from playlake.lake import STREAM_TABLE, Lake
from playlake.plans.archive import archive_sessions
from playlake.plans.modes import STAGES, RunMode, run
from playlake.plans.reports import REPORTS, ReportInputs, publish_report
from playlake.plans.resync import resync
from playlake.plans.streams import STREAMS, stream_writers
from playlake.quality.quarantine import quarantine
from playlake.quality.reports import audit_load, table_inventory
from playlake.runtime.session import build_session
from playlake.schemas import USERS
from playlake.silver.history import record_accounts
from playlake.silver.jobs import build_silver, merge_new_reports, recompute_dates
from playlake.silver.maintenance import (
    TARGET_FILE_BYTES,
    compact,
    detach_users,
    remove_duplicate_sessions,
)
from playlake.silver.merging import upsert_accounts
from playlake.sources.catalog import CatalogEntry
from playlake.sources.database import JdbcSource, ParquetSource, Source
from playlake.streaming.runner import run_available_now, run_at_interval, read_reports
from playlake.streaming.sessions import publish_continuously

# Read credentials from the environment to keep them out of process lists and shell history.
CREDENTIAL_ENV_VARS = {
    "user": "PLAYLAKE_JDBC_USER",
    "password": "PLAYLAKE_JDBC_PASSWORD",
}

_MAX_DISPLAY_ROWS = 200

AddCommand = Callable[..., ArgumentParser]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job. The process exits with a non-zero status on failure."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("playlake").setLevel(logging.INFO)
    execute(
        build_session(
            f"playlake {options.command}",
            options.master,
            dict(options.conf),
            options.hive,
        ),
        options,
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="playlake",
        description="Jobs of a bronze, silver and gold lake of viewing data.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_subparser(
        name: str, help_text: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        return subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            parents=[_build_lake_parser(), *parents],
        )

    for add_commands in (
        _add_load_commands,
        _add_silver_commands,
        _add_gold_commands,
        _add_stream_commands,
    ):
        add_commands(add_subparser)
    return parser


def execute(spark: SparkSession, options: Namespace) -> None:
    """Run the subcommand specified in `options`."""
    lake = Lake(spark, options.lake, options.database, dict(options.location))
    run_date = options.run_date
    match options.command:
        case "run":
            _run_pipeline(lake, options)
        case "backfill":
            OffsetLoad(source=_build_source(spark, options), lake=lake).backfill(
                options.slices
            )
        case "lookback":
            reports_df = _build_source(spark, options).dated_table(
                STREAM_TABLE, "message_id", options.slices
            )
            load_with_lookback(reports_df, lake, run_date, options.days)
        case "audit":
            load = OffsetLoad(source=_build_source(spark, options), lake=lake)
            lake.warehouse.publish(
                "bronze_load_audit",
                audit_load(load.source.history(), load.accounted_for()),
            )
        case "resync":
            resync(
                OffsetLoad(source=_build_source(spark, options), lake=lake), run_date
            )
        case "quarantine":
            quarantine(lake)
        case "silver":
            build_silver(lake, run_date, options.files, options.rescan)
        case "recompute":
            recompute_dates(lake, options.first, options.last, run_date)
        case "merge-sessions":
            merge_new_reports(lake, run_date)
        case "merge-users":
            upsert_accounts(lake, lake.table("bronze", USERS.name).read(), run_date)
        case "record-users":
            record_accounts(lake, lake.table("bronze", USERS.name).read(), run_date)
        case "detach":
            detach_users(lake, spark.read.parquet(options.users))
        case "archive":
            archive_sessions(lake, options.cut_off)
        case "repair":
            remove_duplicate_sessions(lake.sessions)
        case "compact":
            compact(lake.sessions, options.bytes)
        case "gold":
            build_gold(lake, options.rebuild)
        case "refresh-daily":
            refresh_daily(lake, run_date)
        case "wide":
            build_wide_tables(lake)
        case "report":
            for name in options.names:
                publish_report(name, ReportInputs(lake, run_date, options.days))
        case "stream":
            _run_streams(
                (
                    stream_writers(name, lake, options.files_per_batch)
                    for name in options.names
                ),
                options.every,
            )
        case "follow":
            _run_streams(
                [
                    [
                        publish_continuously(
                            read_reports(lake, options.files_per_batch), lake
                        )
                    ]
                ],
                options.every,
            )
        case "tables":
            table_inventory(spark, _attach_catalog(lake, options)).show(
                _MAX_DISPLAY_ROWS, truncate=False
            )
        case "sql":
            _attach_catalog(lake, options)
            spark.sql(options.statement).show(_MAX_DISPLAY_ROWS, truncate=False)
    if options.hive:
        _attach_catalog(lake, options)


def _attach_catalog(lake: Lake, options: Namespace) -> dict[str, CatalogEntry]:
    return lake.catalog.attach(options.database, options.silver_database)


def _build_lake_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today",
    )
    parser.add_argument(
        "--database", default="gold", help="catalog database of the gold tables"
    )
    parser.add_argument(
        "--silver-database",
        default="silver",
        help="catalog database of the silver tables",
    )
    parser.add_argument(
        "--hive",
        action="store_true",
        help="register all tables in the Hive metastore too",
    )
    parser.add_argument(
        "--location",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="LAYER[/TABLE]=PATH",
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="SPARK_SETTING=VALUE",
    )
    return parser


def _build_source_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--jdbc-url",
        help=f"the source database; see {' and '.join(CREDENTIAL_ENV_VARS.values())}",
    )
    source_group.add_argument(
        "--export", help="a folder of <table>.parquet files to read instead"
    )
    parser.add_argument(
        "--jdbc-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    parser.add_argument(
        "--table",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=NAME_IN_SOURCE",
    )
    parser.add_argument(
        "--day-sql",
        help="how the database reads watch_date as a date; default: by its dialect",
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=JdbcSource.connections,
        help="most at once for one read",
    )
    parser.add_argument(
        "--slices",
        type=int,
        help="key ranges of a whole table; default: one for each connection",
    )
    return parser


def _add_load_commands(command: AddCommand) -> None:
    run_parser = command(
        "run",
        "load according to a mode, then build silver and gold",
        _build_source_parser(),
    )
    run_parser.add_argument("mode", choices=[mode.value for mode in RunMode])
    run_parser.add_argument(
        "--through", choices=STAGES, default=STAGES[-1], help="the last stage to run"
    )
    run_parser.add_argument(
        "--page-size",
        type=_parse_page_size,
        default=PAGE_SIZE,
        help="rows of a page, or 'all'",
    )
    run_parser.add_argument(
        "--catch-up",
        action="store_true",
        help="load all pages that are left instead of one",
    )
    run_parser.add_argument(
        "--keyset",
        action="store_true",
        help="page by date and session id instead of by offset",
    )
    command(
        "backfill",
        "load the whole watch history at once and save its offset",
        _build_source_parser(),
    )
    lookback_parser = command(
        "lookback",
        "load play reports by date, reading the last days again",
        _build_source_parser(),
    )
    lookback_parser.add_argument(
        "--days", type=int, default=LOOKBACK_DAYS, help="how far to look back"
    )
    command(
        "audit",
        "compare bronze with the source for each watch day",
        _build_source_parser(),
    )
    command(
        "resync",
        "reload the days that differ from the source, and correct silver and gold",
        _build_source_parser(),
    )
    command("quarantine", "sort bronze watch rows into valid and invalid ones")


def _add_silver_commands(command: AddCommand) -> None:
    silver_parser = command("silver", "clean movies, users and new sessions")
    silver_parser.add_argument(
        "--files", type=int, help="number of files for movies and for users"
    )
    silver_parser.add_argument(
        "--rescan",
        action="store_true",
        help="read all bronze files, and replace merged users",
    )
    recompute_parser = command(
        "recompute", "replace a range of dates of silver from bronze"
    )
    recompute_parser.add_argument("first", type=date.fromisoformat)
    recompute_parser.add_argument("last", type=date.fromisoformat)
    command(
        "merge-sessions",
        "let the last play report of each session replace its row in silver",
    )
    command(
        "merge-users",
        "merge bronze users into silver, keeping accounts that have vanished",
    )
    command("record-users", "add bronze users to the history of account versions")
    detach_parser = command(
        "detach", "clear the user of the silver sessions of closed accounts"
    )
    detach_parser.add_argument("users", help="a Parquet table with their user_id")
    archive_parser = command("archive", "move old sessions from silver to the archive")
    archive_parser.add_argument(
        "cut_off", type=date.fromisoformat, help="the first date that stays"
    )
    command("repair", "remove repeated sessions from silver")
    compact_parser = command("compact", "merge small files of silver")
    compact_parser.add_argument(
        "--bytes", type=int, default=TARGET_FILE_BYTES, help="target size of a file"
    )


def _add_gold_commands(command: AddCommand) -> None:
    gold_parser = command("gold", "publish the marts")
    gold_parser.add_argument(
        "--rebuild",
        action="store_true",
        help="read all sessions, not just the new ones",
    )
    command(
        "refresh-daily",
        "update the daily marts with the sessions ingested from the run date on",
    )
    command("wide", "rebuild the session details and the daily rollup")
    report_parser = command("report", "publish reports and models as gold tables")
    report_parser.add_argument(
        "names",
        nargs="+",
        choices=list(REPORTS),
        metavar="NAME",
        help=", ".join(REPORTS),
    )
    report_parser.add_argument(
        "--days",
        type=int,
        default=ReportInputs.period_days,
        help="length of the reporting period",
    )
    command("tables", "list the tables that have a name, with their rows")
    command("sql", "show the first rows of a query on the named tables").add_argument(
        "statement"
    )


def _add_stream_commands(command: AddCommand) -> None:
    trigger_parser = ArgumentParser(add_help=False)
    trigger_parser.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute' instead of catching up once",
    )
    trigger_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="work a backlog off in batches of this many files",
    )
    command(
        "follow",
        "append the stream's new sessions to silver and publish the marts after each batch",
        trigger_parser,
    )
    stream_parser = command("stream", "run streaming jobs", trigger_parser)
    stream_parser.add_argument(
        "names",
        nargs="+",
        choices=list(STREAMS),
        metavar="NAME",
        help=", ".join(STREAMS),
    )


def _run_pipeline(lake: Lake, options: Namespace) -> None:
    run(
        options.mode,
        lake,
        options.run_date,
        (
            _build_source(lake.spark, options)
            if options.mode != RunMode.KAFKA_STREAM
            else None
        ),
        slices=options.slices,
        page_size=options.page_size,
        pages=None if options.catch_up else 1,
        keyset=options.keyset,
        through=options.through,
    )


def _run_streams(
    jobs: Iterable[Sequence[DataStreamWriter]], trigger_interval: str | None
) -> None:
    """Run all jobs at `trigger_interval`, or process available data job by job so that one can feed the next."""
    if trigger_interval:
        run_at_interval(*chain.from_iterable(jobs), every=trigger_interval)
        return
    for writers in jobs:
        run_available_now(*writers)


def _build_source(spark: SparkSession, options: Namespace) -> Source:
    if options.export:
        return ParquetSource(spark, options.export, dict(options.table))
    if not options.jdbc_url:
        raise SystemExit("this job reads the source: give --jdbc-url or --export")
    credentials = {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    properties = {**dict(options.jdbc_option), **credentials}
    return JdbcSource(
        spark,
        options.jdbc_url,
        properties,
        dict(options.table),
        options.day_sql,
        options.connections,
    )


def _parse_page_size(text: str) -> int:
    return UNLIMITED_PAGE_SIZE if text == "all" else int(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
