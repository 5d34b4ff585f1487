"""Incremental aggregates stored with tiered compaction, so that each batch adds only its own rows.

Rewriting the aggregates for every batch costs time proportional to their size, while never compacting leaves one
directory per batch. Batches are therefore merged like carries in a binary counter: tier k holds 2^k batches. Both
write amplification and the number of directories per read are logarithmic in the number of batches.

Each batch is written to an unused tier and committed by saving the cursor, so an interrupted write has no effect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from playlake.runtime.parallel import run_concurrently
from playlake.sources.cursor import Cursor

Merge = Callable[[DataFrame], DataFrame]
"""A function that merges rows from several batches into fewer rows with the same schema and semantics."""

# A full replacement is large, so it goes in a high tier that is not compacted for about a thousand batches.
_BASE_TIER = 10


@dataclass(frozen=True)
class TieredStore:
    """A set of named tables under `path` that are committed together, along with their metadata (`notes`)."""

    spark: SparkSession
    path: str

    def notes(self) -> dict[str, Any]:
        """Return the metadata of the last commit, or an empty dict before the first."""
        return self._cursor.read().get("notes", {})

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's active tiers."""
        return self._folders(name, self._in_use())

    def read(
        self, name: str, like: DataFrame, merge_fn: Merge = lambda df: df
    ) -> DataFrame:
        """Read a table using the schema of `like`, applying `merge_fn` if it spans multiple tiers."""
        paths = self.folders(name)
        return (
            merge_fn(self._scan(paths, like))
            if len(paths) > 1
            else self._scan(paths, like)
        )

    def add(
        self,
        tables: Mapping[str, DataFrame],
        merge_fns: Mapping[str, Merge],
        **metadata: Any,
    ) -> None:
        """Add a batch to each table. The rows within each batch must already be merged."""
        active_tiers = self._in_use()
        free_tier = next(tier for tier in count() if tier not in active_tiers)

        def merge_lower_tiers(name: str, df: DataFrame) -> DataFrame:
            return (
                merge_fns[name](
                    df.unionByName(
                        self._scan(self._folders(name, range(free_tier)), df)
                    )
                )
                if free_tier
                else df
            )

        merged_tables = {
            name: merge_lower_tiers(name, df) for name, df in tables.items()
        }
        self._write(
            merged_tables,
            free_tier,
            [tier for tier in active_tiers if tier > free_tier],
            metadata,
        )

    def replace(self, tables: Mapping[str, DataFrame], **metadata: Any) -> None:
        """Replace the full contents of each table."""
        active_tiers = self._in_use()
        self._write(
            tables,
            next(tier for tier in count(_BASE_TIER) if tier not in active_tiers),
            [],
            metadata,
        )

    @property
    def _cursor(self) -> Cursor:
        return Cursor(self.spark, f"{self.path}/tiers.json")

    def _in_use(self) -> list[int]:
        return self._cursor.read().get("in_use", [])

    def _folders(self, name: str, tiers: Iterable[int]) -> list[str]:
        return [f"{self.path}/{name}/tier_{tier}" for tier in tiers]

    def _scan(self, paths: list[str], like: DataFrame) -> DataFrame:
        return (
            self.spark.read.schema(like.schema).parquet(*paths)
            if paths
            else like.limit(0)
        )

    def _write(
        self,
        tables: Mapping[str, DataFrame],
        tier: int,
        retained_tiers: list[int],
        metadata: dict[str, Any],
    ) -> None:
        def write_table(name: str) -> None:
            tables[name].write.parquet(*self._folders(name, [tier]), mode="overwrite")

        run_concurrently(self.spark, *[partial(write_table, name) for name in tables])
        self._cursor.save(in_use=[tier, *retained_tiers], notes=metadata)
