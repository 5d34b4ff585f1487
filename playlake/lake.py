"""Storage layout and table accessors for the data lake."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from playlake.schemas import SESSIONS, SILVER_SESSION, Schema
from playlake.sources.catalog import Catalog, Warehouse
from playlake.sources.cursor import Cursor
from playlake.sources.tables import DatePartitionedTable, Table
from playlake.sources.tiers import TieredStore

STREAM_TABLE = "watch_history_stream"
"""Bronze table of playback events ingested from the message stream."""

MESSAGES_TABLE = "watch_messages"
"""Raw table of messages that have not been ingested yet."""

MONTHLY_USERS_TABLE = "users_monthly"
"""Bronze table of user snapshots, each identified by its `extract_date`."""

SHARING_REVIEWS_TABLE = "sharing_reviews"
"""Bronze table of manual reviews for account sharing across households."""


@dataclass(frozen=True)
class Lake:
    """A data lake with tables at `<root>/<layer>/<name>` on any file system that Spark can access.

    `locations` overrides the path of a layer (`"gold"`) or a single table (`"bronze/users"`). Gold and live
    tables are registered in `database`, and the `"catalog"` layer persists registrations across Spark applications.
    """

    spark: SparkSession
    root: str
    database: str = "gold"
    locations: Mapping[str, str] = field(default_factory=dict)

    def layer(self, layer: str) -> str:
        """Return the directory of a layer."""
        return self.locations.get(layer, f"{self.root}/{layer}")

    def path(self, layer: str, name: str) -> str:
        """Return the directory of a table."""
        return self.locations.get(f"{layer}/{name}", f"{self.layer(layer)}/{name}")

    def table(self, layer: str, name: str) -> Table:
        """Return a table whose schema is inferred from its files."""
        return Table(self.spark, self.path(layer, name))

    def dated_table(
        self, layer: str, name: str, schema: Schema, date_column: str = "watch_date"
    ) -> DatePartitionedTable:
        """Return a date-partitioned table with an explicit schema."""
        return DatePartitionedTable(
            self.spark, self.path(layer, name), schema, date_column
        )

    def cursor(self, name: str) -> Cursor:
        """Return the cursor that checkpoints the progress of the named load."""
        return Cursor(self.spark, self.path("state", f"{name}.json"))

    def tiers(self, name: str) -> TieredStore:
        """Return the named tiered store for incrementally updated state."""
        return TieredStore(self.spark, self.path("state", name))

    @property
    def sessions(self) -> DatePartitionedTable:
        """The silver watch history: one row per session, partitioned by `watch_date`."""
        return self.dated_table("silver", SESSIONS.name, SILVER_SESSION)

    @property
    def archive(self) -> DatePartitionedTable:
        """The sessions archived from silver after their retention period."""
        return self.dated_table("archive", SESSIONS.name, SILVER_SESSION)

    @property
    def catalog(self) -> Catalog:
        """The catalog of this lake's tables, persisted across Spark applications."""
        return Catalog(self.spark, self.layer("catalog"))

    @property
    def warehouse(self) -> Warehouse:
        """The gold tables that are registered in the catalog."""
        return Warehouse(self.spark, self.layer("gold"), self.database, self.catalog)
