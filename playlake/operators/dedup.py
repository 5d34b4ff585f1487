"""Deterministic deduplication: keep one row per key, selected by comparing column values.

Rows are selected with an aggregation, so map-side partial aggregation prevents hot keys from skewing
the shuffle. Null keys are treated as a single key. Keys present in `unless_in` are dropped entirely;
they are excluded in the same shuffle, avoiding the extra shuffle an anti-join would need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    lit,
    struct,
    to_json,
)

from playlake.functions.text import quote_identifier
from playlake.operators.joins import (
    prefilter_by_keys,
    split_by_keys,
    null_safe_semi_join,
)
from playlake.runtime.scratch import materialize
from playlake.runtime.sizing import estimated_bytes

Key = str | Sequence[str]
"""A single key column or the columns of a composite key."""

# Up to this size, a full shuffle is cheaper than identifying duplicate keys first.
SMALL_TABLE_BYTES = 8 * 2**20


def deduplicate_by_max(
    rows: DataFrame,
    key: Key,
    by: Sequence[str] = (),
    unless_in: DataFrame | None = None,
) -> DataFrame:
    """Keep the maximum row per key, comparing `by` and then the remaining columns in order; nulls sort lowest."""
    return _deduplicate(rows, key, by, unless_in, "max")


def deduplicate_by_min(
    rows: DataFrame,
    key: Key,
    by: Sequence[str] = (),
    unless_in: DataFrame | None = None,
) -> DataFrame:
    """Keep the minimum row per key, comparing `by` and then the remaining columns in order; nulls sort lowest."""
    return _deduplicate(rows, key, by, unless_in, "min")


def deduplicate_mostly_unique(
    rows: DataFrame,
    key: str,
    unless_in: DataFrame | None = None,
    mostly_barred: bool = False,
) -> DataFrame:
    """Deduplicate like `deduplicate_by_max`, but shuffle less data when most keys are unique.

    Keys are counted first so that only potential duplicates are sorted and shuffled. Set `mostly_barred` when keys
    are integers and `unless_in` is expected to exclude most of them: the eligible keys are then computed first, and
    only their rows are read. The input is scanned up to three times.
    """
    if estimated_bytes(rows) <= SMALL_TABLE_BYTES:
        return deduplicate_by_max(rows, key, unless_in=unless_in)
    if mostly_barred and unless_in is not None:
        eligible_keys = materialize(_get_eligible_keys(rows, key, unless_in))
        # This path shuffles every row with an eligible key, so use it only if there are few such keys.
        if estimated_bytes(eligible_keys) * len(rows.columns) <= estimated_bytes(rows):
            return null_safe_semi_join(
                deduplicate_by_max(prefilter_by_keys(rows, eligible_keys, key), key),
                eligible_keys,
                [key],
            )
    keys = (
        rows.select(key)
        if unless_in is None
        else rows.select(key).union(unless_in.select(key))
    )
    duplicate_keys = materialize(
        keys.groupBy(key)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > 1)
        .select(key)
    )
    potential_duplicates, unique_rows = split_by_keys(rows, duplicate_keys, key)
    return unique_rows.unionByName(
        deduplicate_by_max(potential_duplicates, key, unless_in=unless_in)
    )


def _get_eligible_keys(rows: DataFrame, key: str, excluded: DataFrame) -> DataFrame:
    keys = rows.select(key, lit(False).alias("_barred")).union(
        excluded.select(key, lit(True))
    )
    return (
        keys.groupBy(key)
        .agg(bool_or("_barred").alias("_barred"))
        .filter(~col("_barred"))
        .select(key)
    )


def _deduplicate(
    rows: DataFrame,
    key: Key,
    by: Sequence[str],
    unless_in: DataFrame | None,
    agg_name: str,
) -> DataFrame:
    keys = [key] if isinstance(key, str) else key
    sort_cols = [*by, *(name for name in rows.columns if name not in (*keys, *by))]
    row = struct(*map(quote_identifier, sort_cols)) if sort_cols else struct(lit(0))
    # Maps are not orderable in Spark, so map columns passed through from a source are compared as JSON.
    if map_cols := {name for name, dtype in rows.dtypes if "map<" in dtype}:
        sort_key = struct(
            *[
                (
                    to_json(quote_identifier(name))
                    if name in map_cols
                    else quote_identifier(name)
                )
                for name in sort_cols
            ]
        )
        agg_expr = call_function(f"{agg_name}_by", row, sort_key).alias("_kept")
    else:
        agg_expr = call_function(agg_name, row).alias("_kept")

    if unless_in is None:
        deduped = rows.groupBy(*keys).agg(agg_expr)
    else:
        unioned = rows.unionByName(
            unless_in.select(*keys, lit(True).alias("_barred")),
            allowMissingColumns=True,
        )
        deduped = (
            unioned.groupBy(*keys)
            .agg(agg_expr, F.max("_barred").alias("_barred"))
            .filter(col("_barred").isNull())
        )
    return deduped.select(*keys, "_kept.*").select(*map(quote_identifier, rows.columns))
