"""Test generic operators against brute-force results on data with nulls, duplicates and a hot key."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from playlake.operators.components import connected_components
from playlake.operators.dedup import deduplicate_by_max, deduplicate_by_min
from playlake.operators.joins import (
    join_dimension,
    prefilter_by_keys,
    null_safe_semi_join,
    null_safe_anti_join,
)
from playlake.operators.ordered import with_previous_row, with_exclusive_prefix_sum
from playlake.operators.overlap import top_jaccard_neighbours
from playlake.operators.pagerank import pagerank
from playlake.operators.paging import Pager
from playlake.operators.quantiles import exact_quantiles
from playlake.operators.ranges import repeat_rows
from playlake.operators.ranking import top_per_group
from playlake.runtime.sizing import broadcast_limit, measured_bytes
from tests.helpers import (
    to_multiset,
    collect_as_map,
    get_physical_plan,
    count_rows_shuffled,
)


def nulls_last_key(row):
    return [(value is None, value) for value in row]


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def test_deduplicate_orders_by_leading_columns_and_aggregates_before_shuffle(spark):
    df = spark.createDataFrame(
        [(1, "z", 1), (1, "a", 2), (1, "m", None)], "key int, value string, version int"
    )
    assert to_multiset(deduplicate_by_max(df, "key")) == {(1, "z", 1): 1}
    assert to_multiset(deduplicate_by_max(df, "key", by=["version"])) == {
        (1, "a", 2): 1
    }
    assert to_multiset(deduplicate_by_min(df, "key", by=["version"])) == {
        (1, "m", None): 1
    }
    assert (
        "partial_max"
        in get_physical_plan(deduplicate_by_max(df, "key")).split("Exchange")[1]
    )


def test_deduplicate_excludes_existing_keys_in_a_single_shuffle(spark):
    df = spark.createDataFrame(
        [(None, "a"), (0, "b"), (0, "c"), (1, "d"), (2, None)], "key int, value string"
    )
    existing_df = spark.createDataFrame([(None,), (1,), (1,), (3,)], "key int")
    assert to_multiset(deduplicate_by_max(df, "key", unless_in=existing_df)) == {
        (0, "c"): 1,
        (2, None): 1,
    }
    assert to_multiset(deduplicate_by_min(df, "key", unless_in=existing_df)) == {
        (0, "b"): 1,
        (2, None): 1,
    }
    assert (
        get_physical_plan(deduplicate_by_max(df, "key", unless_in=existing_df)).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize("keys", [[], [None], [None, 40, 45, 45], [-1, 2**62]])
def test_prefilter_by_keys_keeps_all_matches_without_shuffle(spark, either_join, keys):
    existing_df = spark.range(100).selectExpr("nullif(id, 99) AS key")
    incoming_df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    filtered_df = prefilter_by_keys(existing_df, incoming_df, "key")
    assert (
        to_multiset(null_safe_semi_join(existing_df, incoming_df, ["key"]))
        <= to_multiset(filtered_df)
        <= to_multiset(existing_df)
    )
    assert filtered_df.count() <= 7 or 2**62 in keys
    assert "hashpartitioning" not in get_physical_plan(filtered_df)


def test_deduplicate_keeps_one_row_per_composite_key_unless_excluded(spark):
    df = spark.range(12).selectExpr("id", "id % 3 AS key", "nullif(id % 2, 0) AS part")
    deduplicated_df = deduplicate_by_min(
        df, ["key", "part"], unless_in=df.filter("id = 6")
    )
    assert to_multiset(deduplicated_df) == to_multiset(df.filter("id BETWEEN 1 AND 5"))


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeat_counts = {1: 1001, 2: 1, 3: 0, 4: None, None: 10}
    df = spark.createDataFrame(list(repeat_counts.items()), "key int, times bigint")
    repeated_df = repeat_rows(df, "key", col("times"), "copy", per_task=10)
    assert to_multiset(repeated_df, "key", "copy") == Counter(
        (key, copy) for key in repeat_counts for copy in range(repeat_counts[key] or 0)
    )
    assert len(count_rows_per_partition(repeated_df.filter("key = 1"))) > 1


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).withColumn("group", col("id") % 2), ["group"], [desc("id")], 2
    )
    assert to_multiset(top_df) == Counter(
        [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)]
    )
    assert "WindowGroupLimit" in get_physical_plan(top_df).split("Exchange")[1]


def test_null_keys_match_each_other_but_not_zero(spark, either_join):
    left_df, right_df = (
        spark.createDataFrame(keys, "key bigint")
        for keys in ([(None,), (0,), (1,)], [(None,), (1,), (1,)])
    )
    assert to_multiset(null_safe_semi_join(left_df, right_df, ["key"])) == {
        (None,): 1,
        (1,): 1,
    }
    assert to_multiset(null_safe_anti_join(left_df, right_df, ["key"])) == {(0,): 1}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_dimension_matches_builtin_join(spark, either_join, how):
    facts = spark.range(600).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 50 END AS key"
    )
    dimension = spark.range(40).selectExpr(
        "CAST(nullif(id, 39) AS int) AS key", "concat('v', id) AS value"
    )
    assert to_multiset(join_dimension(facts, dimension, "key", how)) == to_multiset(
        facts.join(dimension, "key", how)
    )


def test_join_dimension_avoids_hot_and_null_key_skew_without_broadcast(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    configure("spark.sql.adaptive.enabled", "false")
    facts = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    joined_df = join_dimension(
        facts,
        spark.range(30_000).selectExpr("id AS key", "-id AS value"),
        "key",
        "left",
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert max(count_rows_per_partition(joined_df)) < 7_500


def test_sizing_counts_string_bytes_and_reads_broadcast_threshold(spark, configure):
    assert measured_bytes(
        spark.range(10).selectExpr("id", "repeat('é', 500) AS text")
    ) == 10 * (24 + 1000)
    for setting, limit in {
        "10MB": 10 * 2**20,
        "64k": 65536,
        "123": 123,
        "-1": -1,
    }.items():
        configure("spark.sql.autoBroadcastJoinThreshold", setting)
        assert broadcast_limit(spark) == limit


def test_prefix_sum_and_previous_row_preserve_order_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = sorted(
        [
            (rng.choice([None, 1, 1, 1, 2]), step, rng.randrange(5))
            for step in range(300)
        ],
        key=nulls_last_key,
    )
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key int, step int, weight int"
    )
    steps = [step for _, step, _ in rows]
    prefix_sums = collect_as_map(
        with_exclusive_prefix_sum(df, ["key", "step"], "weight", "before"),
        "step",
        "before",
    )
    assert prefix_sums == dict(
        zip(steps, accumulate((weight for *_, weight in rows), initial=0))
    )
    previous_rows = collect_as_map(
        with_previous_row(df, ["key", "step"], "before"), "step", "before"
    )
    assert previous_rows == dict(zip(steps, [None, *rows]))


@pytest.mark.parametrize("per_task", [1000, 70, 7])
def test_pages_match_slices_of_sorted_table(spark, configure, per_task):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    days = [None, date(999, 1, 1), date(2025, 1, 1), date(2025, 1, 2)]
    rows = [
        (rng.choice(days), rng.choice([None, 1, 2, 3]), rng.choice([None, "", "b"]))
        for _ in range(80)
    ]
    rows += [(days[2], 2, "b")] * 40
    pager = Pager(
        spark.createDataFrame(rows, "day date, id bigint, text string"), "day", per_task
    )
    for offset, size in [(0, 1), (5, 100), (40, 25), (110, 50), (120, 5)]:
        page = pager.page(offset, size)
        expected = sorted(rows, key=nulls_last_key)[offset : offset + size]
        assert (to_multiset(page.rows), page.size) == (Counter(expected), len(expected))


def test_quantiles_are_exact(spark):
    rng = random.Random(3)
    values = {
        1: [rng.choice([0.0, 100.0, rng.uniform(-5, 100)]) for _ in range(500)],
        2: [7.5],
        3: [1.0, 90.0],
    }
    rows = [(key, value) for key in values for value in [*values[key], None]] + [
        (None, 1.0),
        (4, None),
    ]
    probabilities = {"least": 0.0, "low": 0.25, "middle": 0.5, "most": 1.0}
    quantiles_df = exact_quantiles(
        spark.createDataFrame(rows, "key int, x double"),
        "key",
        "x",
        probabilities,
        band_width=10,
    )
    assert {key: stats for key, *stats in quantiles_df.collect()} == {
        key: pytest.approx(
            [len(group), *np.quantile(group, list(probabilities.values()))]
        )
        for key, group in values.items()
    }


def test_connected_components_on_chain_star_and_ring(spark):
    ids = random.Random(4).sample(range(-(10**12), 10**12), 900)
    chain = ids[:600]
    star = ids[600:895]
    ring = ids[895:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(ring * 2),
        (5, 5),
    ]
    components = defaultdict(set)
    for vertex, component in connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect():
        components[component].add(vertex)
    assert sorted(components.values(), key=len) == [set(ring), set(star), set(chain)]


def test_connected_components_without_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    edges = spark.createDataFrame(
        [(1, 2), (2, 3), (3, 4), (4, 5), (8, 9)], "a bigint, b bigint"
    )
    labels = collect_as_map(connected_components(edges), "vertex", "component")
    assert len({labels[vertex] for vertex in range(1, 6)}) == 1
    assert labels[8] == labels[9] != labels[1]


@pytest.mark.parametrize("dead_ends", [0, 3])
def test_pagerank_matches_power_iteration(spark, either_join, dead_ends):
    weights = np.random.default_rng(5).integers(0, 3, (9, 9))
    weights[:, 8], weights[:, 0], weights[:dead_ends] = 0, 1, 0
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(9, 1 / 9) for row in weights]
    )
    expected = np.full(9, 1 / 9)
    for _ in range(7):
        expected = 0.15 / 9 + 0.85 * expected @ transition_matrix
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    nodes = spark.range(9).toDF("node")
    scores = pagerank(
        nodes, spark.createDataFrame(edges, ["source", "target", "weight"]), 7, 0.85
    )
    assert collect_as_map(scores, "node", "score") == pytest.approx(
        dict(enumerate(expected)), rel=1e-12
    )


@pytest.mark.parametrize(
    ("min_shared", "tiling"),
    [(1, {}), (2, {}), (3, {}), (2, {"items_per_block": 9})],
)
def test_jaccard_neighbours_are_exact_with_skewed_items_and_members(
    spark, min_shared, tiling
):
    rng = random.Random(6)
    pairs = [(rng.randrange(40), rng.randrange(90)) for _ in range(350)]
    pairs += [(0, member) for member in range(90)] + [
        (item, member) for item in range(45) for member in (-1, -2)
    ]
    members_by_item = defaultdict(set)
    for item, member in pairs:
        members_by_item[item].add(member)
    expected = Counter()
    for item, members in members_by_item.items():
        overlaps = {
            other: (len(members & other_members), len(members | other_members))
            for other, other_members in members_by_item.items()
        }
        ranked = sorted(
            (-intersection / union, other, intersection)
            for other, (intersection, union) in overlaps.items()
        )
        neighbours = [
            (other, shared, -score)
            for score, other, shared in ranked
            if other != item and shared >= min_shared
        ]
        expected.update(
            (item, rank, *neighbour)
            for rank, neighbour in enumerate(neighbours[:4], start=1)
        )
    memberships = spark.createDataFrame(
        [*pairs, (None, 1), (1, None)], "item bigint, member bigint"
    )
    assert (
        to_multiset(top_jaccard_neighbours(memberships, 4, min_shared, **tiling))
        == expected
    )


def test_jaccard_neighbours_avoid_shuffling_item_pairs(spark):
    num_items, actual = 400, Counter()
    memberships = spark.range(3 * num_items).selectExpr(
        "id div 3 AS item", "id % 3 AS member"
    )
    assert (
        count_rows_shuffled(
            spark,
            lambda: actual.update(
                to_multiset(top_jaccard_neighbours(memberships, 1, 2))
            ),
        )
        < num_items**2 / 10
    )
    assert actual == {(item, 1, int(item == 0), 3, 1.0): 1 for item in range(num_items)}


def test_jaccard_ties_break_by_smaller_id_regardless_of_set_size(spark):
    members_by_item = {9: [1, 2, 3, 4], 5: [1, 2], 3: [1, 2, 3, 7, 8]}
    rows = [
        (item, member)
        for item, members in members_by_item.items()
        for member in members
    ]
    neighbours_df = top_jaccard_neighbours(
        spark.createDataFrame(rows, "item bigint, member bigint"),
        1,
        2,
        items_per_block=1,
    )
    assert to_multiset(neighbours_df) == {
        (9, 1, 3, 3, 0.5): 1,
        (5, 1, 9, 2, 0.5): 1,
        (3, 1, 9, 3, 0.5): 1,
    }
