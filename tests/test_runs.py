"""End-to-end pipeline tests that invoke the CLI as a scheduler would."""

from __future__ import annotations

import os
import subprocess
import sys
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from playlake import Lake
from playlake.cli import build_parser, execute
from playlake.lake import (
    MESSAGES_TABLE,
    MONTHLY_USERS_TABLE,
    SHARING_REVIEWS_TABLE,
    STREAM_TABLE,
)
from playlake.plans.modes import run
from playlake.plans.streams import STREAMS
from playlake.quality.reports import table_inventory
from playlake.runtime.parallel import run_concurrently
from playlake.sources.database import ParquetSource
from tests.awkward import generate_edge_case_tables, write_export
from tests.helpers import DAY_1, collect_as_map, get_file_mtimes, land_source_file


def command(lake, name, *words):
    common_args = [
        "--lake",
        lake.root,
        "--database",
        lake.database,
        "--run-date",
        str(DAY_1),
    ]
    execute(lake.spark, build_parser().parse_args([name, *common_args, *words]))


@pytest.fixture(scope="module")
def standing(spark, tmp_path_factory):
    """Return a lake populated by a full and an incremental run, along with their source export."""
    tables = generate_edge_case_tables(seed=3)
    export_dir = write_export(tmp_path_factory.mktemp("export"), **tables)
    lake = Lake(spark, str(tmp_path_factory.mktemp("standing")), "standing")
    for name in (STREAM_TABLE, MONTHLY_USERS_TABLE, SHARING_REVIEWS_TABLE):
        land_source_file(lake, name, tables[name])
    command(lake, "run", "FULL", "--export", export_dir, "--through", "bronze")
    command(
        lake,
        "run",
        "INCREMENTAL",
        "--export",
        export_dir,
        "--page-size",
        "400",
        "--catch-up",
    )
    command(lake, "record-users")
    return lake, export_dir


def test_separate_application_resolves_tables_by_name_and_registers_them_in_metastore(
    lake, tmp_path
):
    """Use Spark's embedded metastore in the subprocess's working directory; no metastore server runs."""
    for name, rows in {
        "movies": [],
        "users": [],
        STREAM_TABLE: [{"session_id": 1, "watch_date": str(DAY_1)}, {}],
    }.items():
        land_source_file(lake, name, rows)
    command(lake, "run", "KAFKA_STREAM")
    command(lake, "stream", "user_engagement")

    subqueries = [
        f"(SELECT sum(sessions) FROM gold.{name})"
        for name in ("peak_hours", "stream_user_engagement")
    ]
    query = f"SELECT array(count(*), {', '.join(subqueries)}) AS sessions FROM silver.watch_history"
    args = [
        sys.executable,
        "-m",
        "playlake",
        "sql",
        query,
        "--lake",
        lake.root,
        "--master",
        "local[2]",
        "--hive",
    ]
    environment = {**os.environ, "PYTHONPATH": str(Path(__file__).parents[1])}
    result = subprocess.run(
        args, cwd=tmp_path, env=environment, capture_output=True, text=True, timeout=300
    )
    assert (result.returncode, "[2, 2, 2]" in result.stdout) == (0, True), result.stderr
    assert (tmp_path / "metastore_db").is_dir()


def test_landed_messages_feed_all_downstream_streaming_jobs(spark, lake):
    tables = generate_edge_case_tables(seed=3)
    land_source_file(lake, "movies", tables["movies"])
    land_source_file(lake, "users", tables["users"])
    land_source_file(lake, MESSAGES_TABLE, tables[MESSAGES_TABLE], layer="raw")
    command(lake, "silver")
    command(lake, "stream", "land_messages")
    run_concurrently(
        spark, *[partial(command, lake, "stream", name) for name in STREAMS]
    )
    aggregated_count = (
        lake.warehouse.read("stream_user_engagement")
        .groupBy()
        .sum("sessions")
        .first()[0]
    )
    landed_count = (
        lake.table("bronze", STREAM_TABLE)
        .read()
        .select("session_id")
        .distinct()
        .count()
    )
    command(lake, "silver")
    assert aggregated_count == landed_count == lake.sessions.read().count() > 0
    table_names = lake.catalog.attach("later_gold", "later_silver")
    live_row_counts = collect_as_map(
        table_inventory(spark, table_names).filter("layer = 'live'"),
        "table_name",
        "row_count",
    )
    assert (
        len(live_row_counts) == 7
        and live_row_counts["watch_reports"]
        == lake.table("bronze", STREAM_TABLE).read().count()
    )
    command(lake, "follow", "--files-per-batch", "100")
    assert (
        lake.warehouse.read("peak_hours").groupBy().sum("sessions").first()[0]
        == landed_count
    )


@pytest.mark.parametrize(
    ("mode", "options"),
    [("full", {}), ("FULL", {}), ("KAFKA_STREAM", {"through": "platinum"})],
)
def test_invalid_arguments_are_rejected_before_any_write(lake, mode, options):
    with pytest.raises(ValueError):
        run(mode, lake, DAY_1, **options)
    assert get_file_mtimes(lake.root) == {}


def test_failed_stage_stops_downstream_stages(spark, lake, awkward_export):
    with pytest.raises(AnalysisException):
        run(
            "FULL",
            lake,
            DAY_1,
            ParquetSource(spark, awkward_export, {"movies": "gone"}),
        )
    assert [path.name for path in Path(lake.root).iterdir()] == ["bronze"]
