"""Weighted PageRank for a fixed number of iterations.

Dangling nodes (those without outgoing edges) distribute their score across all nodes. To avoid a separate job
to sum that score before each iteration, they are represented by a single lumped node (Ipsen and
Selee, 2007). Each iteration is then one join and one aggregation, and several fit into a single plan that
shuffles the edges at most once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from playlake.operators.joins import plan_dimension_join
from playlake.runtime.scratch import materialize
from playlake.runtime.sizing import fixed_width_bytes

ITERATIONS_PER_PLAN = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return (node, score) for a graph of distinct bigint `nodes` (node) and their `edges` (source, target, weight)."""
    spark = nodes.sparkSession
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("outgoing")
    )
    nodes = materialize(nodes.join(out_weights, "node", "left"))
    num_nodes, num_dangling = nodes.agg(
        count("*"), count_if(col("outgoing").isNull())
    ).first()
    if not num_nodes:
        return nodes.select("node", lit(0.0).alias("score"))

    # At least one of num_nodes + 1 ids must be unused.
    unused_ids = spark.range(num_nodes + 1).join(
        nodes, col("id") == col("node"), "left_anti"
    )
    lumped_id = lit(unused_ids.agg(F.min("id")).first()[0]).cast("bigint")
    vector_bytes = fixed_width_bytes(rows=num_nodes + 1, columns=2)
    transitions = materialize(
        _build_transitions(
            nodes, edges, lumped_id, num_nodes, num_dangling, vector_bytes
        )
    )
    join_source_scores = plan_dimension_join(transitions, "source", vector_bytes)

    teleport_prob = when(col("node") == lumped_id, num_dangling / num_nodes).otherwise(
        1 / num_nodes
    )
    scores = (
        nodes.select("node")
        .union(spark.range(1).select(lumped_id))
        .withColumn("score", teleport_prob)
    )
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
        scores = (
            join_source_scores(scores.withColumnRenamed("node", "source"))
            .groupBy(col("target").alias("node"))
            .agg(F.sum(col("score") * col("share")).alias("received"))
            .select(
                "node",
                ((1 - damping) * teleport_prob + damping * col("received")).alias(
                    "score"
                ),
            )
        )
    return scores.filter(col("node") != lumped_id)


def _build_transitions(
    nodes: DataFrame,
    edges: DataFrame,
    lumped_id: Column,
    num_nodes: int,
    num_dangling: int,
    vector_bytes: int,
) -> DataFrame:
    """Build transition probabilities as (source, target, share) rows.

    The lumped node links uniformly to every node and receives the combined inflow of all dangling nodes.
    """
    weighted = plan_dimension_join(edges, "source", vector_bytes)(
        nodes.withColumnRenamed("node", "source")
    )
    transitions = weighted.select(
        "source", "target", (col("weight") / col("outgoing")).alias("share")
    )
    dangling_nodes = nodes.filter(col("outgoing").isNull()).select(
        col("node").alias("target")
    )
    to_dangling = plan_dimension_join(transitions, "target", vector_bytes)(
        dangling_nodes
    )
    to_lumped = to_dangling.groupBy("source").agg(lumped_id, F.sum("share"))
    from_lumped = nodes.select(lumped_id, "node", lit(1 / num_nodes))
    lumped_self_loop = nodes.sparkSession.range(1).select(
        lumped_id, lumped_id, lit(num_dangling / num_nodes)
    )
    return transitions.union(to_lumped).union(from_lumped).union(lumped_self_loop)
