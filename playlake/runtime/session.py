"""Build a Spark session with tuned defaults. None of the settings is required for correctness."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Unlike the legacy INT96 format, microsecond timestamps have statistics that support predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates several hundred classes, and each streaming query has its own session. A large enough codegen
    # cache and a shared class loader ensure each class is compiled only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

SINGLE_MACHINE_DEFAULTS = {
    # Listing a few years of date partitions on the driver is faster than launching a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
    # Local files are far cheaper to open than Spark assumes. Lowering the cost allows one task per row group.
    "spark.sql.files.openCostInBytes": "256k",
}


def build_session(
    name: str = "playlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    hive: bool = False,
) -> SparkSession:
    """Get or create a session. With `hive`, tables are registered in the Hive metastore."""
    defaults = (
        DEFAULTS | SINGLE_MACHINE_DEFAULTS
        if master and master.startswith("local")
        else DEFAULTS
    )
    builder = SparkSession.builder.appName(name).config(
        map={**defaults, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    if hive:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()
