"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

Based on Ugander and Backstrom (2013). Linked documents start evenly distributed. In each pass, each one proposes a
move to the shard holding most of its neighbours, and moves are accepted in priority order subject to shard capacity.
Small isolated documents cannot affect the edge cut, so they are assigned last to balance the shards.
Everything runs as joins, aggregations and windows; only per-bucket and per-shard-pair totals reach the driver.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from playlake.operators.ordered import with_exclusive_prefix_sum
from playlake.runtime.scratch import materialize, materialize_with_cleanup

MAX_SHARDS = 256

_BUCKETS_PER_SHARD = 1024

# Approximate row limit for proposed moves after aggregating by source, target and priority.
_MAX_FLOWS = 2**18

# Gains are capped at this many edges when prioritizing moves.
_GAIN_LEVELS = 4


def build_star_edges(documents: DataFrame, key: str) -> DataFrame:
    """Return edges (a, b) linking each document to the lowest id with the same non-null `key`, avoiding all pairs."""
    groups = documents.groupBy(key).agg(
        F.min("doc_id").alias("a"), F.count("*").alias("members")
    )
    hubs = materialize(groups.filter(col("members") > 1))
    return (
        documents.select(key, col("doc_id").alias("b")).join(hubs, key).select("a", "b")
    )


def assign_balanced_shards(
    sizes: DataFrame,
    edges: DataFrame,
    shards: int = 16,
    tolerance: float = 0.01,
    passes: int = 8,
) -> DataFrame:
    """Assign each document in `sizes` (doc_id, size) a `shard` and a 0-based `slot` within it, ordered by id.

    Aims to cut few of the undirected `edges` (a, b). No move takes a shard more than `tolerance` above the mean
    size, so a group too large for one shard is split. Ties are broken deterministically by hashing the ids.

    Rows with a null id are dropped, duplicate ids keep their maximum size, and sizes that are null or below 1 count
    as 1. Self-loops, duplicate edges and edges to null or unknown ids are ignored. Empty input returns no rows.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"there can be 1 to {MAX_SHARDS} shards")
    return materialize_with_cleanup(
        sizes.sparkSession,
        lambda: _assign_slots(
            _partition_graph(sizes, edges, shards, tolerance, passes)
        ),
    )


def _partition_graph(
    sizes: DataFrame,
    undirected_edges: DataFrame,
    shards: int,
    tolerance: float,
    passes: int,
) -> DataFrame:
    directions = [
        struct(col(src).alias("doc_id"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    edges = materialize(
        undirected_edges.filter(col("a") != col("b"))
        .select(inline(array(*directions)))
        .distinct()
    )
    size = greatest(F.max("size"), lit(1)).cast("bigint")
    nodes = sizes.dropna(subset="doc_id").groupBy("doc_id").agg(size.alias("size"))
    nodes = materialize(
        nodes.join(
            edges.groupBy("doc_id").agg(F.count("*").alias("degree")), "doc_id", "left"
        )
    )

    mean_load = (nodes.agg(F.sum("size")).first()[0] or 0) / shards
    is_small_isolated = col("degree").isNull() & (
        col("size") <= 2 * tolerance * mean_load
    )
    labels = _propagate_labels(
        _distribute_by_load(nodes.filter(~is_small_isolated), [0] * shards),
        edges,
        shards,
        mean_load * (1 + tolerance),
        passes,
    )
    loads = dict(labels.groupBy("shard").agg(F.sum("size")).collect())
    return labels.union(
        _distribute_by_load(
            nodes.filter(is_small_isolated),
            [loads.get(shard, 0) for shard in range(shards)],
        )
    )


def _distribute_by_load(nodes: DataFrame, loads: Sequence[int]) -> DataFrame:
    """Return (doc_id, size, shard) assignments that balance the shards as far as their existing `loads` allow.

    Documents are hashed into small buckets, and each shard gets a contiguous range of buckets that fills its quota.
    """
    bucket = pmod(xxhash64("doc_id"), lit(_BUCKETS_PER_SHARD * len(loads)))
    buckets = sorted(nodes.groupBy(bucket).agg(F.sum("size")).collect())
    sizes = [size for _, size in buckets]
    midpoints = [end - size / 2 for end, size in zip(accumulate(sizes), sizes)]
    split_points = (
        bisect_right(midpoints, limit)
        for limit in accumulate(_compute_water_filling(loads, sum(sizes))[:-1])
    )
    upper_bounds = _array_literal(
        [buckets[count - 1][0] if count else -1 for count in split_points]
    )
    return nodes.select(
        "doc_id",
        "size",
        F.size(F.filter(upper_bounds, lambda bound: bound < bucket)).alias("shard"),
    )


def _propagate_labels(
    labels: DataFrame, edges: DataFrame, shards: int, capacity: float, passes: int
) -> DataFrame:
    n_tiebreaks = max(1, _MAX_FLOWS // (_GAIN_LEVELS * shards**2))
    idle_passes = 0
    for pass_idx in range(passes):
        proposals = materialize(_propose_moves(labels, edges, pass_idx, n_tiebreaks))
        sums = [F.sum("size").alias("size"), F.sum("cut").alias("cut")]
        flows = proposals.groupBy("shard", "wanted", "priority").agg(*sums).collect()
        if not any(flow.cut for flow in flows):
            break
        thresholds = _compute_move_thresholds(flows, shards, capacity)
        idle_passes = 0 if thresholds else idle_passes + 1
        if idle_passes == 2:
            break
        flat_thresholds = [
            thresholds.get(divmod(pair, shards)) for pair in range(shards**2)
        ]
        min_priority = get(
            _array_literal(flat_thresholds), col("shard") * shards + col("wanted")
        )
        shard = when(col("priority") >= min_priority, col("wanted")).otherwise(
            col("shard")
        )
        labels = proposals.select("doc_id", "size", shard.alias("shard"))
    return labels


def _propose_moves(
    labels: DataFrame, edges: DataFrame, pass_idx: int, n_tiebreaks: int
) -> DataFrame:
    """Add each document's `cut` edge count and a target shard (`wanted`) if it has more neighbours there.

    Documents move toward neighbours with lower ids in even passes and higher ids in odd passes, so neighbours never
    just swap shards. `priority` ranks proposals by gain, then by a hash with `n_tiebreaks` possible values.
    """
    is_eligible = (
        col("neighbour") > col("doc_id")
        if pass_idx % 2
        else col("neighbour") < col("doc_id")
    )
    votes = (
        edges.join(
            labels.select(
                col("doc_id").alias("neighbour"), col("shard").alias("there")
            ),
            "neighbour",
        )
        .groupBy("doc_id", "there")
        .agg(F.count("*").alias("votes"), F.max(is_eligible).alias("leads"))
    )
    is_current_shard = col("there") == col("shard")
    candidate = struct("votes", xxhash64("there", lit(pass_idx)).alias("draw"), "there")
    vote_totals = (
        labels.join(votes, "doc_id", "left")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.sum(when(is_current_shard, col("votes")).otherwise(0)).alias("home"),
            F.sum(when(~is_current_shard, col("votes")).otherwise(0)).alias("cut"),
            F.max(when(col("leads"), candidate)).alias("best"),
        )
    )
    gain = col("best.votes") - col("home")
    priority = least(gain, lit(_GAIN_LEVELS)) * n_tiebreaks + pmod(
        xxhash64("doc_id", lit(pass_idx)), lit(n_tiebreaks)
    )
    proposal_cols = {
        "wanted": when(gain > 0, col("best.there")),
        "priority": when(gain > 0, priority),
    }
    return vote_totals.withColumns(proposal_cols).drop("home", "best")


def _compute_move_thresholds(
    flows: Sequence[Row], shards: int, capacity: float
) -> dict[tuple[int, int], int]:
    """Return the minimum accepted priority for each (source, target) shard pair with accepted moves.

    All moves are accepted initially, so that outgoing moves free capacity for incoming ones. Overloaded shards then
    reject their lowest-priority incoming moves until every shard is within capacity or has none left to reject.
    """
    loads = [0] * shards
    incoming = [[] for _ in range(shards)]
    for flow in sorted(flows, key=lambda flow: (-(flow.priority or 0), flow.shard)):
        loads[flow.shard if flow.wanted is None else flow.wanted] += flow.size
        if flow.wanted is not None:
            incoming[flow.wanted].append(flow)
    unchecked = set(range(shards))
    while unchecked:
        shard = unchecked.pop()
        while loads[shard] > capacity and incoming[shard]:
            rejected = incoming[shard].pop()
            loads[shard] -= rejected.size
            loads[rejected.shard] += rejected.size
            unchecked.add(rejected.shard)
    return {
        (flow.shard, flow.wanted): flow.priority
        for accepted in incoming
        for flow in accepted
    }


def _compute_water_filling(loads: Sequence[int], extra_bytes: int) -> list[float]:
    """Allocate `extra_bytes` by water-filling, raising the least-loaded shards to a common level."""
    level = min(
        (total + extra_bytes) / count
        for count, total in enumerate(accumulate(sorted(loads)), start=1)
    )
    return [max(0.0, level - load) for load in loads]


def _assign_slots(assignments: DataFrame) -> DataFrame:
    counts = dict(assignments.groupBy("shard").count().collect())
    shard_offsets = list(
        accumulate(
            (counts.get(shard, 0) for shard in range(max(counts, default=0))), initial=0
        )
    )
    numbered = with_exclusive_prefix_sum(
        assignments.withColumn("one", lit(1)), ["shard", "doc_id"], "one", "number"
    )
    slot = col("number") - get(_array_literal(shard_offsets), "shard")
    return numbered.select("doc_id", "size", "shard", slot.alias("slot"))


def _array_literal(values: list[int | None]) -> Column:
    """Build an array column from a single literal. Passing the list to `lit` would build one expression per element."""
    return from_json(lit(json.dumps(values)), "array<bigint>")
