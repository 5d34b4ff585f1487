"""Scratch storage for intermediate results in the shared directory set by `spark.checkpoint.dir`.

Materializing a result there truncates its lineage, lets multiple steps reuse it, and protects it from executor loss.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from playlake.runtime.files import get_fs_and_path

_scope: ContextVar[tuple[SparkSession, str] | None] = ContextVar(
    "scratch_scope", default=None
)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="playlake-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return _local_temp_folder().name
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/playlake-{purpose}-{uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the innermost `scratch_scope` exits or, outside a scope, on application exit."""
    if scope := _scope.get():
        return f"{scope[1]}/{uuid4().hex}"
    scratch_dir = new_shared_path(spark, "scratch")
    fs, hadoop_path = get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{scratch_dir}/rows"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a `scratch_path` and read them back, so they are computed only once."""
    spark = scope[0] if (scope := _scope.get()) else rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Open a scope in which `materialize` reads through `spark` and writes to a new directory that is deleted on exit."""
    scratch_dir = new_shared_path(spark, "scratch")
    token = _scope.set((spark, scratch_dir))
    try:
        yield
    finally:
        _scope.reset(token)
        fs, hadoop_path = get_fs_and_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run a multi-step computation, materialize its result, and delete its intermediate data.

    Materialized steps are never recomputed, so Spark can remove each step's shuffle files as soon as it finishes.
    """
    outer_context = copy_context()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with scratch_scope(spark):
            return outer_context.run(materialize, compute())
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
