"""Helpers for building test inputs and inspecting results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable
from datetime import date
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, rand

from playlake import Lake
from tests.awkward import make_raw_table

DAY_1 = date(2025, 3, 1)
DAY_2 = date(2025, 3, 2)
DAY_3 = date(2025, 3, 3)


def to_multiset(rows: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples, optionally selecting only `columns`."""
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def collect_as_map(rows: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    pairs = rows.select(key_column, value_column).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def make_raw_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the named source table's schema. Omitted columns are null."""
    arrow_table = make_raw_table(table_name, rows)
    spark_types = {
        "int64": "bigint",
        "bool": "boolean",
        "timestamp[us]": "timestamp_ntz",
        "date32[day]": "date",
    }
    schema = ", ".join(
        f"{field.name} {spark_types.get(str(field.type), field.type)}"
        for field in arrow_table.schema
    )
    return spark.createDataFrame(arrow_table, schema)


def land_source_file(
    lake: Lake, table_name: str, rows: list[dict], layer: str = "bronze"
) -> None:
    """Write a Parquet file of source rows to a lake table, simulating an external producer."""
    table_dir = Path(lake.path(layer, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_raw_table(table_name, rows), table_dir / f"{uuid4().hex}.parquet"
    )


def get_file_mtimes(directory: str) -> dict[str, int]:
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def corrupt_data_files(directory: str) -> None:
    """Corrupt the Parquet files under a directory so that reads fail, preserving file sizes and timestamps."""
    for path in Path(directory).rglob("*.parquet"):
        file_stat = path.stat()
        # Synthetic test data: deliberately corrupted content.
        path.write_bytes(b"?" * file_stat.st_size)
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def inject_task_failure(rows: DataFrame) -> DataFrame:
    """Add a filter that fails every task that evaluates a row."""
    return rows.filter(assert_true(rand() < 0, "made to fail").isNull())


def get_physical_plan(rows: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def count_rows_shuffled(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the number of shuffle records its tasks write."""
    return sum(stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, job))


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the number of input records its tasks read from files."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, job))


def _run_and_get_stages(spark: SparkSession, job: Callable[[], object]) -> list:
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


class SimulatedCrash(Exception):
    """Raised to simulate an application crash in the middle of a step."""


def stop(*args: object, **options: object) -> None:
    """Raise `SimulatedCrash`. Patch this over the step at which the application should crash."""
    raise SimulatedCrash
