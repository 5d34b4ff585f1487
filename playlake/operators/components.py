"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every vertex into the vertex with the lowest hash in its neighbourhood. This
removes a constant fraction of the vertices regardless of graph topology, so even a long chain
converges in a logarithmic number of iterations, each on less data than the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from playlake.operators.joins import plan_dimension_join
from playlake.runtime.scratch import materialize
from playlake.runtime.sizing import fixed_width_bytes


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (vertex, component) rows for the undirected graph defined by `edges` (a, b).

    Vertices share a component if and only if they are connected. Each component is labelled with one of its vertex ids.
    Vertices with only self-loops are omitted.
    """
    edges = materialize(_simplify_edges(edges))
    contractions: list[tuple[DataFrame, int]] = []
    while edge_count := edges.count():
        mapping = materialize(_choose_merge_targets(edges, seed=len(contractions)))
        size_bytes = fixed_width_bytes(rows=2 * edge_count, columns=2)
        contractions.append((mapping, size_bytes))
        edges = materialize(
            _simplify_edges(
                _relabel(
                    _relabel(edges, "a", mapping, size_bytes), "b", mapping, size_bytes
                )
            )
        )

    if not contractions:
        return _choose_merge_targets(edges, seed=0)
    labels, size_bytes = contractions.pop()
    for mapping, mapping_bytes in reversed(contractions):
        labels = _relabel(mapping, "component", labels, size_bytes)
        size_bytes = mapping_bytes
    return materialize(labels)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges."""
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("vertex"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("candidate"),
        least(hash_a, hash_b).alias("rank"),
    )
    return candidates.groupBy("vertex").agg(
        min_by("candidate", "rank").alias("component")
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, labels_bytes: int
) -> DataFrame:
    """Replace each vertex in `column` with its component, leaving vertices missing from `labels` unchanged."""
    mapping = labels.select(
        col("vertex").alias(column), col("component").alias("_label")
    )
    joined = plan_dimension_join(df, column, labels_bytes, "left")(mapping)
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)
