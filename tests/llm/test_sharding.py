"""Tests that shards are balanced, numbered contiguously, and co-locate linked documents."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from playlake.llm import queries
from playlake.llm.inputs import read_table
from playlake.llm.sharding import assign_balanced_shards
from tests.helpers import collect_as_map
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_empty_corpus,
    make_edge_case_corpus,
)


def run_sharding(spark, sizes, edges, **options):
    nodes = spark.createDataFrame(sizes, "doc_id bigint, size bigint").withColumn(
        "shard", lit("theirs")
    )
    return collect_by_id(
        assign_balanced_shards(
            nodes, spark.createDataFrame(edges, "a bigint, b bigint"), **options
        )
    )


def sum_shard_sizes(assignments):
    rows_by_shard = defaultdict(list)
    for _, row in sorted(assignments.items()):
        rows_by_shard[row.shard].append(row)
    assert all(
        [row.slot for row in rows] == list(range(len(rows)))
        for rows in rows_by_shard.values()
    )
    return {
        shard: sum(row.size for row in rows) for shard, rows in rows_by_shard.items()
    }


def test_assigns_sixteen_balanced_shards_and_colocates_duplicate_texts(spark, samples):
    data_dir = f"{samples}/sf0.01"
    texts = collect_as_map(read_table(spark, data_dir, "documents"), "doc_id", "text")
    assignments = collect_by_id(queries.shard_assignment(spark, data_dir))
    assert {
        doc_id: (row.size, row.text_crc32, row.law, row.grown_shard)
        for doc_id, row in assignments.items()
    } == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts.items()
    }
    sizes = sum_shard_sizes(assignments)
    assert sizes == pytest.approx(
        dict.fromkeys(range(16), sum(sizes.values()) / 16), rel=0.02
    )
    assert len(
        {(text, assignments[doc_id].shard) for doc_id, text in texts.items()}
    ) == len(set(texts.values()))


def test_colocates_communities_when_all_shards_start_at_capacity(spark):
    rng = random.Random(0)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(800)
        for _ in range(5)
    ]
    assignments = run_sharding(
        spark, [(node, 10) for node in range(800)], edges, shards=4, tolerance=0.03
    )
    assert max(sum_shard_sizes(assignments).values()) <= 1.03 * 2000
    assert sum(
        assignments[a].shard != assignments[b].shard for a, b in edges
    ) <= 0.1 * len(edges)


def test_oversized_component_fills_one_shard_without_skew(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assignments = run_sharding(
        spark,
        [(node, 7) for node in range(2400)],
        [(0, node) for node in range(800)],
        shards=8,
    )
    assert sum_shard_sizes(assignments) == pytest.approx(
        dict.fromkeys(range(8), 2100), rel=0.015
    )
    assert (
        Counter(assignments[node].shard for node in range(800))[assignments[0].shard]
        >= 295
    )


def test_handles_edge_case_sizes_and_links(spark):
    sizes = [(1, 5), (1, 9), (2, None), (3, -4), (None, 3)]
    assignments = run_sharding(
        spark, sizes, [(1, 1), (1, None), (2, 99), (2, 3), (3, 2)], shards=1
    )
    assert assignments == {1: (1, 9, 0, 0), 2: (2, 1, 0, 1), 3: (3, 1, 0, 2)}
    with pytest.raises(ValueError, match="shards"):
        run_sharding(spark, sizes, [], shards=0)


def test_handles_edge_case_and_empty_corpora(spark, tmp_path):
    for name, documents, texts in [
        ("odd", make_edge_case_corpus(spark), EDGE_CASE_TEXTS),
        ("empty", make_empty_corpus(spark), {}),
    ]:
        documents.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assignments = collect_by_id(
            queries.shard_assignment(spark, f"{tmp_path}/{name}")
        )
        assert sum(sum_shard_sizes(assignments).values()) == sum(
            len((text or "").encode()) + 1 for text in texts.values()
        )
        assert assignments.keys() == texts.keys()
