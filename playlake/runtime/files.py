"""Directory operations and small JSON file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def _hadoop_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`, even if it is empty."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it is missing. Other errors propagate."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file or a non-empty directory, ignoring marker and temporary files (`_` or `.` prefix)."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return False
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not entries.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to `target`, which must not already exist."""
    (fs, source_path), (_, target_path) = get_fs_and_path(
        spark, source
    ), get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"{source} could not be moved to {target}")


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a small JSON document, or return None if the file does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a small JSON document atomically, so readers never see a partial write."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    temp_path = _hadoop_class(spark, "Path")(
        hadoop_path.getParent(), f"_draft-{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(document).encode()))
    finally:
        stream.close()
    rename_enum = _hadoop_class(spark, "Options").Rename
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    _hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    ).rename(temp_path, hadoop_path, rename_options)
