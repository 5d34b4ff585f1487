"""Checksums for comparing datasets without shuffling their rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, when, xxhash64

from playlake.functions.text import quote_identifier


def fingerprint(columns: Sequence[str], where: Column | None = None) -> Column:
    """Return an order-independent aggregate checksum that counts duplicate rows and is null for empty input."""
    # xxhash64 skips nulls, so hash null flags too. Otherwise, moving a value to an adjacent column could go undetected.
    hash_inputs = [
        expr
        for name in columns
        for expr in (isnull(quote_identifier(name)), quote_identifier(name))
    ]
    row_hash = xxhash64(*hash_inputs).cast("decimal(38,0)")
    return F.sum(row_hash if where is None else when(where, row_hash))
