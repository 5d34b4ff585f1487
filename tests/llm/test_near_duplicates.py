"""Test near-duplicate clustering against brute-force pairwise comparison."""

from __future__ import annotations

import math
import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from playlake.llm import near_duplicates, queries
from playlake.llm.components import find_connected_components
from playlake.llm.minhash import MinHash
from playlake.llm.near_duplicates import BLOCK_SHINGLES, cluster_near_duplicates
from tests.compare import assert_matches_reference_sql
from tests.helpers import collect_as_map
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_words,
    lower_ascii,
    make_empty_corpus,
    make_edge_case_corpus,
    generate_text,
    table,
    words_of,
)


def cluster_by_brute_force(texts, minhash):
    shingles = {}
    shingle_size = minhash.shingle_words
    threshold = Fraction(str(minhash.similarity))
    for doc_id, text in texts.items():
        words = words_of(lower_ascii(text))
        shingles[doc_id] = {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= threshold * len(
            shingles[a] | shingles[b]
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (doc_id, len(shingles[doc_id]), min(clusters[doc_id]))
        for doc_id in texts
    }


@pytest.mark.parametrize(
    ("minhash", "block_shingles"),
    [(MinHash(), BLOCK_SHINGLES), (MinHash(3, 0.85), 25_000)],
)
def test_clusters_match_brute_force(spark, minhash, block_shingles):
    rng = random.Random(0)
    original = generate_text(1, 120)
    passage = generate_text(2, 80)
    near_threshold = [
        replace_words(original, rng.randrange(7), seed) for seed in range(90)
    ]
    linked_only_to_outliers = [
        replace_words(text, 1, 100 + seed)
        for seed, text in enumerate(near_threshold[:40])
    ]
    chain = [generate_text(3, 100)]
    for seed in range(25):
        chain.append(replace_words(chain[-1], 2, seed))
    shared_passage_texts = [
        f"{passage} {generate_text(10 + seed, seed)}" for seed in range(40)
    ]
    short_texts = [
        "One two",
        "one\tTWO ",
        "one",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
        "",
        "",
        None,
        None,
    ]
    texts = [
        *near_threshold,
        *linked_only_to_outliers,
        *chain,
        *shared_passage_texts,
        *short_texts,
        *[generate_text(4, 30)] * 100,
    ]
    rng.shuffle(texts)
    texts = dict(enumerate(texts))
    clusters = cluster_near_duplicates(table(spark, texts), minhash, block_shingles)
    assert collect_by_id(clusters) == cluster_by_brute_force(texts, minhash)


def test_avoids_quadratic_cost_for_large_groups_of_near_duplicates_and_near_misses(
    spark, monkeypatch
):
    duplicates = {
        n: replace_words(generate_text(1, 200), 1 if n else 9, n) for n in range(1500)
    }
    near_misses = {
        n: f"{generate_text(2, 170)} {generate_text(n, 22)}" for n in range(1500, 3000)
    }
    tile_counts = []
    original_links = near_duplicates._links

    def spy_on_links(tiles, *args):
        tile_counts.append(tiles.count())
        return original_links(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_on_links)
    clusters = cluster_near_duplicates(table(spark, duplicates | near_misses))
    assert collect_as_map(clusters, "doc_id", "component_id") == {
        n: 1 if 0 < n < 1500 else n for n in range(3000)
    }
    within_block_count, cross_block_count = tile_counts
    assert within_block_count < 10 * 3000 and cross_block_count == 0


def test_links_pair_at_exact_similarity_threshold(spark):
    texts = {
        1: generate_text(1, 102),
        2: generate_text(1, 87),
        3: generate_text(2, 102),
        4: generate_text(2, 86),
    }
    clusters = cluster_near_duplicates(table(spark, texts), MinHash(3, 0.85))
    assert collect_as_map(clusters, "doc_id", "component_id") == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


def test_match_threshold_is_highest_within_false_negative_bound():
    def false_negative_rate(min_matches):
        return sum(
            math.comb(64, k) * 0.8**k * 0.2 ** (64 - k) for k in range(min_matches)
        )

    threshold = MinHash().needed_matches()
    assert false_negative_rate(threshold) <= 1e-6 < false_negative_rate(threshold + 1)
    assert MinHash(similarity=1).needed_matches() == 64


def test_component_id_is_min_doc_id_in_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [*pairwise(chain), *((200, leaf) for leaf in range(150, 250)), (300, 300)]
    components = find_connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(range(151, 250), 150)
    assert collect_as_map(components, "doc_id", "component_id") == expected


def test_handles_edge_cases_and_empty_input(spark):
    assert collect_by_id(
        cluster_near_duplicates(make_edge_case_corpus(spark))
    ) == cluster_by_brute_force(EDGE_CASE_TEXTS, MinHash())
    assert cluster_near_duplicates(make_empty_corpus(spark)).count() == 0


def test_query_matches_reference_sql_with_auto_broadcast_disabled(
    spark, samples, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    folder = f"{samples}/sf0.01"
    assert_matches_reference_sql(
        queries.near_duplicates(spark, folder), folder, "llm", "near_duplicates"
    )
