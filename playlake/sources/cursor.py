"""Checkpoint state for incremental loads."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from playlake.runtime.files import read_json, write_json


@dataclass(frozen=True)
class Cursor:
    """Key-value state, persisted in the lake so that the next run can resume on any machine."""

    spark: SparkSession
    path: str

    def read(self) -> dict[str, Any]:
        """Return the saved state, or an empty dict before the first save."""
        return read_json(self.spark, self.path) or {}

    def save(self, **values: Any) -> None:
        """Atomically replace the saved state."""
        write_json(self.spark, self.path, values)
