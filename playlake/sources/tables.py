"""Lake tables: plain Parquet directories that any engine can read.

Spark's overwrite mode deletes the target before committing the new files, so a failure can lose both the old and
the new data. Replacement data is therefore written in full to a staging directory first, and a failure during
staging leaves the table unchanged. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial
from itertools import accumulate, pairwise
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, lit, pmod

from playlake.operators.calendar import Dates, collect_distinct_dates, date_filter
from playlake.runtime.files import (
    list_children,
    exists,
    has_data,
    get_fs_and_path,
    move,
    read_json,
    write_json,
)
from playlake.runtime.parallel import run_concurrently
from playlake.runtime.sizing import estimated_bytes, shuffle_partitions
from playlake.schemas import Schema, to_ddl

# For writes up to this total size, even the largest partition fits in a single task.
SMALL_WRITE_BYTES = 16 * 2**20

# Concurrent writers let a task keep one file open per date, avoiding a sort that would spill to disk.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 40


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame with the given schema that the optimiser knows to be empty."""
    return (
        spark.range(0)
        .selectExpr(
            *[f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()]
        )
        .limit(0)
    )


def partitioned_writer(rows: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a writer that produces one file per small partition and splits large partitions across tasks."""
    if estimated_bytes(rows) <= SMALL_WRITE_BYTES:
        # A rebalance would coalesce this little data into one task, which would write all the files sequentially.
        clustered_df = rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *columns
        )
    else:
        clustered_df = rows.hint("rebalance", *columns)
    return clustered_df.write.partitionBy(*columns).option(
        "partitionOverwriteMode", "static"
    )


def date_folder(column: str, day: str | None) -> str:
    """Return the Hive-style partition directory name for a date."""
    return f"{column}={day or '__HIVE_DEFAULT_PARTITION__'}"


def empty_folders(spark: SparkSession, paths: Iterable[str], schema: Schema) -> None:
    """Truncate each directory that contains data by overwriting it with an empty DataFrame."""
    non_empty_paths = [path for path in paths if has_data(spark, path)]
    run_concurrently(
        spark,
        *[
            partial(
                empty_dataframe(spark, schema).write.parquet, path, mode="overwrite"
            )
            for path in non_empty_paths
        ],
    )


@dataclass(frozen=True)
class _Folder:
    spark: SparkSession
    path: str

    @property
    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("ignoreCorruptFiles", False)

    def _beside(self, dir_name: str) -> str:
        """Return this table's path under the hidden sibling `_<dir_name>`, which readers of the layer ignore."""
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{separator}_{dir_name}/{name}"

    def _discard(self, staging_path: str) -> None:
        fs, hadoop_path = get_fs_and_path(self.spark, staging_path)
        fs.delete(hadoop_path, True)

    def _write_and_switch(self, writer: DataFrameWriter) -> None:
        """Write a complete new version to staging, then swap it in for the current version."""
        staging_path = f"{self._beside('staging')}/{uuid4().hex}"
        try:
            writer.parquet(staging_path)
        except BaseException:
            self._discard(staging_path)
            raise
        if exists(self.spark, self._next):
            self._switch()
        move(self.spark, staging_path, self._next)
        self._switch()

    @property
    def _next(self) -> str:
        """The path of a fully staged version awaiting the swap. Data found here was left by an interrupted run."""
        return f"{self._beside('staging')}/next"

    def _switch(self) -> None:
        if not exists(self.spark, self.path):
            move(self.spark, self._next, self.path)
            return
        backup_path = (
            f"{self._beside('replaced')}/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
        )
        move(self.spark, self.path, backup_path)
        try:
            move(self.spark, self._next, self.path)
        except Exception:
            move(self.spark, backup_path, self.path)
            raise


@dataclass(frozen=True)
class Table(_Folder):
    """A table that is overwritten in full. Its schema is inferred from its files, so new columns pass through."""

    def exists(self) -> bool:
        """Return whether any data has been written. A corrupt table counts as existing and fails on read."""
        return self.is_in_place() or has_data(self.spark, self._next)

    def is_in_place(self) -> bool:
        """Return whether `path` holds the current version of the table."""
        return has_data(self.spark, self.path)

    def read(self, any_layout: bool = False) -> DataFrame:
        """Read the table, failing if it is missing. `any_layout` reads recursively without partition discovery."""
        is_swap_pending = not self.is_in_place() and has_data(self.spark, self._next)
        reader = self._reader.option("recursiveFileLookup", any_layout)
        return reader.parquet(self._next if is_swap_pending else self.path)

    def overwrite(self, rows: DataFrame, files: int | None = None) -> None:
        """Overwrite the table with `rows`, which may derive from it. `files` sets the number of output files.

        The data is written once to staging and then moved into place. The previous version is backed up under
        `_replaced` and can be restored until the storage retention policy expires it.
        """
        writer = (rows.repartition(files) if files else rows).write
        if not self.exists():
            writer.parquet(self.path, mode="overwrite")
            return
        self._write_and_switch(writer)


@dataclass(frozen=True)
class DatePartitionedTable(_Folder):
    """A table with one partition directory per date.

    The schema is explicit, because the partition column type that Spark infers from directory names depends on
    which partitions exist.
    """

    schema: Schema
    date_column: str = "watch_date"

    def exists(self) -> bool:
        """Return whether any data has been written. A corrupt table counts as existing and fails on read."""
        return has_data(self.spark, self.path) or bool(self._unfinished())

    def is_in_place(self) -> bool:
        """Return whether `path` holds the current version. While a rewrite is pending, reads use its staged data."""
        return has_data(self.spark, self.path) and not self._unfinished()

    def read(self) -> DataFrame:
        """Read the table with its declared schema, or return an empty DataFrame if it does not exist."""
        return self._current([self.path] if has_data(self.spark, self.path) else [])

    def read_dates(self, dates: Dates) -> DataFrame:
        """Read the given date partitions without listing or opening files in any other partition."""
        child_names = set(list_children(self.spark, self.path))
        # Only a streaming sink's metadata log identifies its committed files, so read such a table from its root.
        if "_spark_metadata" in child_names:
            return self.read().filter(date_filter(dates, self.date_column))
        requested_dirs = (date_folder(self.date_column, day) for day in dates)
        paths = [
            f"{self.path}/{name}"
            for name in sorted(child_names.intersection(requested_dirs))
        ]
        return self._current(paths).filter(date_filter(dates, self.date_column))

    def read_range(self, first: date, last: date) -> DataFrame:
        """Read only the partitions from `first` to `last`, inclusive."""
        prefix = f"{self.date_column}="
        stored = [
            name.removeprefix(prefix)
            for name in list_children(self.spark, self.path)
            if name.startswith(prefix)
        ]
        staged = [day for day in self._unfinished().get("dates", []) if day]
        return self.read_dates(
            [
                day
                for day in stored + staged
                if first.isoformat() <= day <= last.isoformat()
            ]
        )

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Rebalance `rows` so that each date spans few tasks, as data read from a partitioned table already does."""
        return rows.hint("rebalance", self.date_column)

    def append(self, rows: DataFrame, clustered: bool = False) -> None:
        """Append `rows` as is, skipping the shuffle if they are already `clustered`. Empty input changes no files."""
        self.finish_rewrite()
        with self._writing(rows, clustered) as writer:
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            ).mode("append").parquet(self.path)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table in place. Only for tables that have no readers yet; otherwise use `replace`."""
        self.finish_rewrite()
        self._writer(rows).mode("overwrite").parquet(self.path)

    def replace(self, rows: DataFrame) -> None:
        """Replace the whole table via staging, like `Table.overwrite`, so that a failed write changes no partition."""
        self.finish_rewrite()
        self._write_and_switch(self._writer(rows))

    def replace_dates(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows`, which must not derive from this table."""
        self.finish_rewrite()
        self._replace_dates(self._writer(rows))

    def rewrite(
        self,
        dates: Dates,
        rows: DataFrame,
        files: Sequence[int] = (),
        clustered: bool = False,
    ) -> None:
        """Overwrite the `dates` partitions with `rows`, which may derive from this table. Partitions may end up empty.

        `files` sets the maximum file count per partition, in the order of `dates`. Without it, rows that are already
        `clustered` are not shuffled; see `cluster`.
        """
        if not dates:
            return
        self.finish_rewrite()
        staging_path = f"{self._beside('staging')}/{uuid4().hex}"
        try:
            rows.select(*self.schema).write.parquet(staging_path)
            self._record_unfinished(
                copy=staging_path,
                dates=list(dates),
                files=list(files),
                clustered=clustered,
            )
            self.finish_rewrite()
        finally:
            if self._unfinished().get("copy") != staging_path:
                self._discard(staging_path)

    def finish_rewrite(self) -> None:
        """Commit the pending rewrite, if any. Idempotent."""
        pending = self._unfinished()
        if not pending:
            return
        staged_df = self._scan(pending["copy"])
        dates = pending["dates"]
        files = pending["files"]
        with self._writing(staged_df, pending.get("clustered", False)) as writer:
            overwrite = partial(
                self._replace_dates,
                self._writer_of_files(staged_df, dates, files) if files else writer,
            )
            _, written_dates = run_concurrently(
                self.spark,
                overwrite,
                lambda: collect_distinct_dates(staged_df, self.date_column),
            )
        self._empty_dates(set(dates) - set(written_dates))
        self._record_unfinished()

    def _unfinished(self) -> dict[str, Any]:
        """Return the manifest of the staged but uncommitted rewrite, or an empty dict if there is none."""
        return read_json(self.spark, f"{self._beside('staging')}/unfinished.json") or {}

    def _record_unfinished(self, **manifest: Any) -> None:
        write_json(self.spark, f"{self._beside('staging')}/unfinished.json", manifest)

    def _current(self, paths: Sequence[str]) -> DataFrame:
        """Read the given table directories with any pending rewrite applied."""
        stored_df = empty_dataframe(self.spark, self.schema)
        if paths:
            reader = self._reader.schema(to_ddl(self.schema)).option(
                "basePath", self.path
            )
            stored_df = reader.parquet(*paths).select(*self.schema)
        if pending := self._unfinished():
            unchanged_df = stored_df.filter(
                ~date_filter(pending["dates"], self.date_column)
            )
            return unchanged_df.unionByName(self._scan(pending["copy"]))
        return stored_df

    def _empty_dates(self, dates: Iterable[str | None]) -> None:
        data_schema = {
            name: dtype
            for name, dtype in self.schema.items()
            if name != self.date_column
        }
        empty_folders(
            self.spark,
            [f"{self.path}/{date_folder(self.date_column, day)}" for day in dates],
            data_schema,
        )

    def _replace_dates(self, writer: DataFrameWriter) -> None:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def _scan(self, path: str) -> DataFrame:
        return (
            self._reader.schema(to_ddl(self.schema)).parquet(path).select(*self.schema)
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return partitioned_writer(rows.select(*self.schema), self.date_column)

    @contextmanager
    def _writing(self, rows: DataFrame, clustered: bool) -> Iterator[DataFrameWriter]:
        """Yield a writer for use within the `with` block. Large `clustered` inputs are written without a shuffle."""
        if not clustered or estimated_bytes(rows) <= SMALL_WRITE_BYTES:
            yield self._writer(rows)
            return
        conf = rows.sparkSession.conf
        original_limit = conf.get(_OPEN_FILES_SETTING)
        conf.set(_OPEN_FILES_SETTING, max(int(original_limit), _OPEN_FILES))
        try:
            writer = rows.select(*self.schema).write.partitionBy(self.date_column)
            yield writer.option("partitionOverwriteMode", "static")
        finally:
            conf.set(_OPEN_FILES_SETTING, original_limit)

    def _writer_of_files(
        self, rows: DataFrame, dates: Dates, files: Sequence[int]
    ) -> DataFrameWriter:
        """Return a writer that hashes each date's rows into its target number of files, each in a separate task."""
        # File ids are consecutive across all dates and are assigned to tasks round-robin.
        id_ranges = {
            day or "": bounds
            for day, bounds in zip(
                dates, pairwise(accumulate(files, initial=0)), strict=True
            )
        }
        date_key = coalesce(col(self.date_column).cast("string"), lit(""))
        id_range = from_json(lit(json.dumps(id_ranges)), "map<string, array<int>>")[
            date_key
        ]
        file_id = id_range[0] + pmod(F.hash(*self.schema), id_range[1] - id_range[0])
        num_tasks = max(
            sum(files) - len(files) + 1, min(sum(files), shuffle_partitions(self.spark))
        )
        return rows.repartitionById(num_tasks, file_id % num_tasks).write.partitionBy(
            self.date_column
        )
