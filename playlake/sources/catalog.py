"""Register lake directories as SQL tables that can be queried in the current and later applications.

Without a metastore, Spark loses its table definitions when the application ends. Each definition is therefore also
persisted as a small JSON file in the lake, from which `Catalog.attach` registers it in any session.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playlake.operators.calendar import Dates
from playlake.runtime.files import list_children, get_fs_and_path, read_json, write_json
from playlake.runtime.parallel import run_concurrently
from playlake.schemas import Schema, to_ddl
from playlake.sources.tables import DatePartitionedTable, Table


@dataclass(frozen=True)
class CatalogEntry:
    """The definition of an external Parquet table or a view."""

    layer: str
    """`silver`, `gold`, or `live` for a table maintained by a streaming job."""
    name: str
    location: str | None = None
    schema: Schema | None = None
    date_column: str | None = None
    query: str | None = None

    @classmethod
    def of_table(
        cls, layer: str, name: str, table: Table, rows: DataFrame
    ) -> CatalogEntry:
        """Create an entry for a table with the schema of `rows`."""
        return cls(
            layer, name, qualify_path(table.spark, table.path), dict(rows.dtypes)
        )

    @classmethod
    def of_dated(
        cls, layer: str, name: str, table: DatePartitionedTable
    ) -> CatalogEntry:
        """Create an entry for a date-partitioned table. Spark's catalog lists the partition column last."""
        data_schema = {
            column: dtype
            for column, dtype in table.schema.items()
            if column != table.date_column
        }
        schema = {**data_schema, table.date_column: "date"}
        return cls(
            layer,
            name,
            qualify_path(table.spark, table.path),
            schema,
            table.date_column,
        )

    def register(
        self, spark: SparkSession, database: str, new_dates: Dates | None = None
    ) -> None:
        """Register the entry in a session as an external table or a view, without copying data.

        All partitions are resynced, unless the table is already registered and `new_dates` is given.
        """
        full_name = f"`{database}`.`{self.name}`"
        if self.query:
            spark.sql(f"CREATE OR REPLACE VIEW {full_name} AS {self.query}")
            return
        existing_location = _registered_location(spark, full_name)
        is_current = existing_location == self.location and spark.table(
            full_name
        ).dtypes == list(self.schema.items())
        if is_current:
            spark.catalog.refreshTable(full_name)
        else:
            if existing_location:
                # Dropping an external table removes only its metadata, not its files.
                spark.sql(f"DROP TABLE {full_name}")
            # The directory does not exist yet if no rows have been written.
            fs, hadoop_path = get_fs_and_path(spark, self.location)
            fs.mkdirs(hadoop_path)
            partition_clause = (
                f"PARTITIONED BY (`{self.date_column}`)" if self.date_column else ""
            )
            storage_clause = f"USING parquet {partition_clause} LOCATION {_sql_literal(self.location)}"
            spark.sql(
                f"CREATE TABLE {full_name} ({to_ddl(self.schema)}) {storage_clause}"
            )

        if self.date_column and (new_dates is None or not is_current):
            spark.sql(f"REPAIR TABLE {full_name} SYNC PARTITIONS")
        elif new_dates:
            specs = (
                f"PARTITION (`{self.date_column}` = {_sql_literal(day) if day else 'NULL'})"
                for day in new_dates
            )
            spark.sql(f"ALTER TABLE {full_name} ADD IF NOT EXISTS {' '.join(specs)}")


@dataclass(frozen=True)
class Catalog:
    """A file-based catalog: a directory with one JSON file per entry."""

    spark: SparkSession
    location: str

    def record(self, entry: CatalogEntry) -> None:
        """Persist an entry, skipping the write if it is unchanged."""
        path = f"{self.location}/{entry.layer}.{entry.name}.json"
        # Compare as strings, because dict equality ignores column order.
        if str(read_json(self.spark, path)) != str(asdict(entry)):
            write_json(self.spark, path, asdict(entry))

    def entries(self) -> list[CatalogEntry]:
        """Return all persisted entries."""
        filenames = [
            name
            for name in list_children(self.spark, self.location)
            if name.endswith(".json")
        ]
        return [
            CatalogEntry(**read_json(self.spark, f"{self.location}/{name}"))
            for name in filenames
        ]

    def attach(
        self, gold_db: str = "gold", silver_db: str = "silver"
    ) -> dict[str, CatalogEntry]:
        """Register all entries in the session and return them by qualified name. Live tables go in `gold_db`."""
        targets = [
            (silver_db if entry.layer == "silver" else gold_db, entry)
            for entry in self.entries()
        ]
        for database in (gold_db, silver_db):
            _create_database(self.spark, database, self.location)
        run_concurrently(
            self.spark,
            *[
                partial(entry.register, self.spark, database)
                for database, entry in targets
            ],
        )
        return {f"`{database}`.`{entry.name}`": entry for database, entry in targets}


@dataclass(frozen=True)
class Warehouse:
    """A directory of Parquet tables, each registered in the session's `database` and persisted in `catalog`."""

    spark: SparkSession
    location: str
    database: str
    catalog: Catalog

    def table(self, name: str) -> Table:
        """Return the underlying Parquet table."""
        return Table(self.spark, f"{self.location}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read a published table through the session catalog."""
        return self.spark.table(f"`{self.database}`.`{name}`")

    def publish(self, name: str, rows: DataFrame) -> None:
        """Overwrite a table with `rows` and register it as `name`."""
        table = self.table(name)
        _registered_location(self.spark, f"`{self.database}`.`{name}`")
        table.overwrite(rows)
        self.register(CatalogEntry.of_table("gold", name, table, rows))

    def register_dated(
        self,
        name: str,
        table: DatePartitionedTable,
        layer: str = "gold",
        new_dates: Dates | None = None,
    ) -> None:
        """Register a date-partitioned table and its partitions as `name`. See `CatalogEntry.register`."""
        self.register(CatalogEntry.of_dated(layer, name, table), new_dates)

    def register(self, entry: CatalogEntry, new_dates: Dates | None = None) -> None:
        """Register an entry in the current session and persist it for later applications."""
        _create_database(self.spark, self.database, self.catalog.location)
        entry.register(self.spark, self.database, new_dates)
        self.catalog.record(entry)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves the same way in every application."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _create_database(spark: SparkSession, database: str, parent_dir: str) -> None:
    """Create a database if missing. It gets its own empty directory, because DROP DATABASE deletes that directory."""
    if not spark.catalog.databaseExists(f"`{database}`"):
        location = qualify_path(spark, f"{parent_dir}/{database}.db")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_sql_literal(location)}"
        )


def _registered_location(spark: SparkSession, full_name: str) -> str | None:
    """Return a table's location, or None if it is not registered. Raise if DROP TABLE would delete its files."""
    if not spark.catalog.tableExists(full_name):
        return None
    details = {
        row[0]: row[1]
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}").collect()
    }
    # Some metastores report a table as external but still purge its files when it is dropped.
    if (
        details["Type"] != "EXTERNAL"
        or "external.table.purge=true" in details.get("Table Properties", "").lower()
    ):
        raise ValueError(
            f"{full_name} is not an external table whose files are safe from DROP TABLE"
        )
    return qualify_path(spark, details["Location"])


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
