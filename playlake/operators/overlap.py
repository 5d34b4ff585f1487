"""Exact nearest-neighbour search over sets by Jaccard similarity.

The full set of pairs is never shuffled. Items are indexed by size and assigned round-robin to groups, and each member's
posting list of item indices is compressed and sent to its items' groups. A task can therefore compute all overlaps for
a group's items and return only their top neighbours. A group with a very popular item is sliced by the other item's
index, so the size of a tile (one slice of one group) scales with the longest posting list rather than with the table.

No members or items are dropped. Prefix filtering relies on neighbours sharing at least `min_shared` members: they can
all be found without scanning an item's `min_shared - 1` longest posting lists. When those lists are long, they are only
probed for existing candidates, which avoids quadratic cost for a member that belongs to every item.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    asc,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sequence,
    sort_array,
    transform,
)

from playlake.operators.joins import join_dimension
from playlake.operators.ordered import with_exclusive_prefix_sum
from playlake.operators.ranking import top_per_group
from playlake.runtime.scratch import materialize, materialize_with_cleanup
from playlake.runtime.sizing import shuffle_partitions

ITEMS_PER_BLOCK = 1000

# Approximate number of typical groups per task. A group with more pairs than their combined total is sliced.
_GROUPS_PER_TASK = 8


def top_jaccard_neighbours(
    memberships: DataFrame,
    top_k: int,
    min_shared: int,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return each item's `top_k` neighbours as (item, position, other, shared, jaccard) rows.

    `memberships` has bigint columns (item, member). Neighbours share at least `min_shared` members and are ranked by
    Jaccard similarity, with ties broken by lowest id. A typical group has `items_per_block` squared pairs; this
    setting affects only speed and memory usage.
    """

    def compute_neighbours() -> DataFrame:
        deduped = materialize(memberships.select("item", "member").dropna().distinct())
        item_stats = materialize(_compute_item_stats(deduped, min_shared)).withColumn(
            "one", lit(1)
        )
        items = materialize(
            with_exclusive_prefix_sum(item_stats, ["size", "item"], "one", "number")
        )
        ids = items.select("item", "number")
        postings = join_dimension(deduped, ids, "item").select("member", "number")
        candidates = materialize(
            _find_candidate_pairs(
                postings, items, top_k, min_shared, items_per_block**2
            )
        )
        with_ids = join_dimension(
            candidates, ids.toDF("other", "other_number"), "other_number"
        ).join(ids, "number")
        ranked = top_per_group(
            with_ids, ["item"], [desc("jaccard"), asc("other")], top_k
        )
        return ranked.select("item", "position", "other", "shared", "jaccard")

    return materialize_with_cleanup(memberships.sparkSession, compute_neighbours)


def _compute_item_stats(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return `size`, estimated `pairs` and `longest` posting list length for items large enough to have neighbours."""
    joined = join_dimension(
        memberships,
        memberships.groupBy("member").agg(count("*").alias("length")),
        "member",
    )
    skipped = F.max("length") if min_shared > 1 else lit(0)
    aggs = (
        count("*").alias("size"),
        (F.sum("length") - skipped).alias("pairs"),
        F.max("length").alias("longest"),
    )
    return joined.groupBy("item").agg(*aggs).filter(col("size") >= min_shared)


def _find_candidate_pairs(
    postings: DataFrame,
    items: DataFrame,
    top_k: int,
    min_shared: int,
    pairs_per_group: int,
) -> DataFrame:
    """Return item index pairs with exact scores, forming a superset of each item's `top_k` neighbours."""
    # Safe to collect: distinct sizes sum to at most the membership count n, so there are O(sqrt(n)) of them.
    size_stats = (
        items.groupBy("size")
        .agg(count("*"), F.sum("pairs"), F.max("longest"))
        .collect()
    )
    sizes, item_counts, pair_counts, max_lengths = (
        np.array(sorted(size_stats), np.int64).reshape(-1, 4).T
    )
    pairs_per_group = int(max_lengths.max(initial=pairs_per_group))
    num_groups = 1 + int(pair_counts.sum()) // pairs_per_group
    search = _TileSearch(num_groups, sizes, np.cumsum(item_counts), top_k, min_shared)

    num_slices = ceil(F.sum("pairs") / (_GROUPS_PER_TASK * pairs_per_group)).alias(
        "slices"
    )
    skewed_groups = (
        items.groupBy((col("number") % num_groups).alias("group"))
        .agg(num_slices)
        .filter(col("slices") > 1)
    )
    # Posting lists are far smaller than the pairs they generate, so Spark must not coalesce these partitions by size.
    num_partitions = max(
        shuffle_partitions(postings.sparkSession), num_groups // _GROUPS_PER_TASK
    )
    by_member = postings.repartition(num_partitions, "member").groupBy("member")
    lists = by_member.agg(sort_array(collect_list("number")).alias("numbers"))
    tiles = (
        _distribute_to_tiles(lists, num_groups, broadcast(skewed_groups))
        .repartition(num_partitions, "group", "slice")
        .groupBy("group", "slice")
    )
    schema = "number bigint, other_number bigint, shared bigint, jaccard double"
    return tiles.applyInArrow(lambda tile: search.best(tile), schema)


def _distribute_to_tiles(
    lists: DataFrame, num_groups: int, skewed_groups: DataFrame
) -> DataFrame:
    """Return (group, slice, slices, packed) rows containing the encoded posting list entries each tile needs."""
    encode_udf = arrow_udf(_encode_delta_varints, "binary")
    member_groups = explode(
        array_distinct(transform("numbers", lambda index: index % num_groups))
    ).alias("group")

    def is_in_tile(index: Column) -> Column:
        return (index % num_groups == col("group")) | (
            index % col("slices") == col("slice")
        )

    unsliced = (
        lists.withColumn("packed", encode_udf("numbers"))
        .select(member_groups, "packed")
        .join(skewed_groups, "group", "left_anti")
    )
    sliced = (
        lists.select(member_groups, "numbers")
        .join(skewed_groups, "group")
        .withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
        .select(
            "group",
            "slice",
            "slices",
            encode_udf(F.filter("numbers", is_in_tile)).alias("packed"),
        )
    )
    return sliced.unionByName(unsliced.withColumns({"slice": lit(0), "slices": lit(1)}))


@dataclass(frozen=True)
class _TileSearch:
    """Scores and ranks the item pairs within a tile."""

    groups: int
    sizes: np.ndarray
    ends: np.ndarray
    """Exclusive end of the item index range for each size, in ascending size order."""
    neighbours: int
    min_shared: int

    def best(self, tile: pa.Table) -> pa.Table:
        """Return each item's top pairs. Indices follow id order only within a size, so ties are kept for each size."""
        group, slice_id, num_slices = (
            tile[name][0].as_py() for name in ("group", "slice", "slices")
        )
        item, other, shared = self._shared(
            *_decode_delta_varints(tile["packed"]), group
        )
        mask = (item != other) & (other % num_slices == slice_id)
        item = item[mask]
        other = other[mask]
        shared = shared[mask]
        size, other_size = self.sizes[
            np.searchsorted(self.ends, [item, other], side="right")
        ]
        jaccard = shared / (size + other_size - shared)
        order = np.lexsort((-jaccard, item))
        rank_keys = item[order], jaccard[order], other_size[order]
        rank = (
            _positions_in_runs(*rank_keys[:1])
            - _positions_in_runs(*rank_keys[:2])
            + _positions_in_runs(*rank_keys)
        )
        candidates = pa.table(
            {
                "number": item,
                "other_number": other,
                "shared": shared,
                "jaccard": jaccard,
            }
        )
        return candidates.take(order[rank < self.neighbours])

    def _shared(
        self, postings: np.ndarray, lengths: np.ndarray, group: int
    ) -> tuple[np.ndarray, ...]:
        """Return (item, other item, shared member count) arrays for the group's pairs that meet `min_shared`."""
        stride = self.ends[-1]
        members = np.repeat(np.arange(len(lengths)), lengths)
        in_group = np.flatnonzero(postings % self.groups == group)
        in_group = in_group[
            np.lexsort((-lengths[members[in_group]], postings[in_group]))
        ]
        item = postings[in_group] // self.groups
        member = members[in_group]
        length = lengths[members[in_group]]
        is_longest = _positions_in_runs(item) < self.min_shared - 1
        skipped = is_longest & (length > np.bincount(item, length * ~is_longest)[item])

        scan_lengths = length * ~skipped
        candidates = postings[
            _concat_ranges((np.cumsum(lengths) - lengths)[member], scan_lengths)
        ]
        pairs, shared = np.unique(
            np.repeat(item * stride, scan_lengths) + candidates, return_counts=True
        )

        start, end = np.searchsorted(
            pairs, [item[skipped] * stride, (item[skipped] + 1) * stride]
        )
        probe_indices = _concat_ranges(start, end - start)
        posting_keys = members * stride + postings
        probe_keys = (
            np.repeat(member[skipped] * stride, end - start)
            + pairs[probe_indices] % stride
        )
        np.add.at(
            shared,
            probe_indices[
                posting_keys.take(
                    np.searchsorted(posting_keys, probe_keys), mode="clip"
                )
                == probe_keys
            ],
            1,
        )

        matches = np.flatnonzero(shared >= self.min_shared)
        return (
            pairs[matches] // stride * self.groups + group,
            pairs[matches] % stride,
            shared[matches],
        )


def _encode_delta_varints(lists: pa.Array) -> pa.Array:
    """Delta-encode each ascending list as varints, with seven data bits and one continuation bit per byte."""
    values = lists.flatten().to_numpy()
    bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    deltas = np.diff(values, prepend=0)
    deltas[bounds[:-1]] = values[bounds[:-1]]
    widths = 1 + np.searchsorted(128 ** np.arange(1, 9), deltas, side="right")
    shifted = np.repeat(deltas, widths) >> 7 * _concat_ranges(0, widths)
    data = (shifted & 127 | (shifted > 127) * 128).astype(np.uint8)
    offsets = np.append(0, np.cumsum(widths))[bounds].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _decode_delta_varints(encoded: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode delta-encoded varint lists, returning the flattened values and the length of each list."""
    buffers = encoded.to_pylist()
    data = np.frombuffer(b"".join(buffers), np.uint8)
    last_byte_indices = np.flatnonzero(data < 128)
    sums = np.cumsum(
        (data & 127).astype(np.int64)
        << 7 * _concat_ranges(0, np.diff(last_byte_indices, prepend=-1))
    )[last_byte_indices]
    ends = np.searchsorted(last_byte_indices, np.cumsum(list(map(len, buffers))))
    lengths = np.diff(ends, prepend=0)
    return sums - np.repeat(np.append(0, sums[ends[:-1] - 1]), lengths), lengths


def _concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + lengths[i])`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _positions_in_runs(*columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of consecutive equal rows."""
    indices = np.arange(len(columns[0]))
    is_run_start = np.any([column != np.roll(column, 1) for column in columns], axis=0)
    return indices - np.maximum.accumulate(indices * is_run_start)
