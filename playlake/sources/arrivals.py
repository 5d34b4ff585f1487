"""Incremental file discovery: detect the files added to a table since a job last processed it.

A job saves a watermark: the modification time of the newest file it read, and a fingerprint of all files up to
that time. If the fingerprint still matches, the table has only been appended to, and only newer files need
processing. If a file was replaced or deleted, or arrived late with an old timestamp, the whole table is treated
as new. The watermark therefore has a fixed size and does not depend on accurate clocks.
"""

from __future__ import annotations

from typing import NamedTuple, TypedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, unix_micros

from playlake.functions.fingerprint import fingerprint
from playlake.schemas import Schema
from playlake.sources.tables import DatePartitionedTable, Table

# Schema of Spark's `binaryFile` source. Files are not opened unless `content` is selected.
FILE_LISTING: Schema = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


class FileWatermark(TypedDict):
    """A table's latest file modification time in epoch microseconds, and the fingerprint of its files."""

    until: int
    files: str


class NewFiles(NamedTuple):
    """The files newer than the `since` watermark (all files if None), and the `mark` to save after processing them.

    If a table's files cannot be determined, such as during a rewrite, it has no watermark and all rows count as new.
    For a date-partitioned table, `dates` pairs each partition date with the fingerprint of its files.
    """

    since: FileWatermark | None
    mark: FileWatermark | None
    dates: tuple[tuple[str | None, str], ...] = ()

    @property
    def whole(self) -> bool:
        """Whether the full table must be processed."""
        return self.since is None

    @property
    def anything(self) -> bool:
        """Whether there is any data to process."""
        return self.whole or self.mark != self.since

    def among(self, scan_df: DataFrame) -> DataFrame:
        """Filter a table scan to rows from the new files. The scan must be created after the files were listed."""
        if self.mark is None:
            return scan_df
        modified_at = unix_micros(
            scan_df.metadataColumn("_metadata").file_modification_time
        )
        bounded_df = scan_df.filter(modified_at <= self.mark["until"])
        return (
            bounded_df.filter(modified_at > self.since["until"])
            if self.since
            else bounded_df
        )


def arrivals_since(
    table: Table | DatePartitionedTable, watermark: FileWatermark | None
) -> NewFiles:
    """Find new files by comparing a table's file listing with the previous watermark. No files are opened."""
    if not table.is_in_place():
        return NewFiles(None, None)
    listing_df = (
        table.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table.path)
    )
    files_df = listing_df.select(
        "path", "length", unix_micros("modificationTime").alias("written")
    )
    is_old = col("written") <= watermark["until"] if watermark else lit(False)
    is_partitioned = isinstance(table, DatePartitionedTable)
    grouped = (
        files_df.groupBy(_file_partition_date(table).alias("day"))
        if is_partitioned
        else files_df.groupBy()
    )
    partition_stats = grouped.agg(
        F.max("written").alias("until"),
        fingerprint(files_df.columns).alias("of_all"),
        fingerprint(files_df.columns, where=is_old).alias("of_old"),
    ).collect()
    if all(row.until is None for row in partition_stats):
        return NewFiles(None, None)

    # Fingerprints are additive, so the partition fingerprints sum to the table fingerprint.
    table_fingerprint, old_files_fingerprint = (
        str(sum(int(row[name] or 0) for row in partition_stats))
        for name in ("of_all", "of_old")
    )
    new_watermark = FileWatermark(
        until=max(row.until for row in partition_stats), files=table_fingerprint
    )
    partition_fingerprints = (
        tuple((row.day, str(row.of_all)) for row in partition_stats)
        if is_partitioned
        else ()
    )
    return NewFiles(
        (
            watermark
            if watermark and old_files_fingerprint == watermark["files"]
            else None
        ),
        new_watermark,
        partition_fingerprints,
    )


def _file_partition_date(table: DatePartitionedTable) -> Column:
    partition_value = regexp_extract("path", f".*/{table.date_column}=([^/]*)/", 1)
    return partition_value.try_cast("date").cast("string")
