"""Connected components, labelled by minimum document id, using hooking and pointer jumping (Liu and Tarjan, 2019).

Duplicate clusters are already close to star graphs centred on their minimum id, so they converge in one or two iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from playlake.runtime.scratch import materialize


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return (doc_id, component_id) for each document connected to a smaller id by the undirected `pairs` (a, b).

    In each iteration, a document's parent is its smallest neighbour with a lower id. The edge to the parent is
    redirected to the grandparent, and every other edge to the parents of its endpoints. Both sides of each join are
    materialized, so Spark can split the skewed partitions caused by high-degree documents.
    """
    edges = materialize(
        _canonicalize_edges(pairs.withColumn("moved", lit(True)), col("a"), col("b"))
    )
    while not edges.filter("moved").isEmpty():
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        with_parents = edges.join(parents, "high").join(
            parents.toDF("low", "low_parent"), "low", "left"
        )
        is_parent_edge = col("low") == col("parent")
        flagged_edges = with_parents.withColumn(
            "moved", ~is_parent_edge | col("low_parent").isNotNull()
        )
        new_src = when(is_parent_edge, col("high")).otherwise(col("parent"))
        edges = materialize(
            _canonicalize_edges(flagged_edges, new_src, coalesce("low_parent", "low"))
        )
    return edges.select(col("high").alias("doc_id"), col("low").alias("component_id"))


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Drop self-loops, orient each edge from its higher id to its lower id, and deduplicate."""
    endpoints = [greatest(src, dst).alias("high"), least(src, dst).alias("low")]
    return (
        edges.filter(src != dst).groupBy(*endpoints).agg(F.max("moved").alias("moved"))
    )
