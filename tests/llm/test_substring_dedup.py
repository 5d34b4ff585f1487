"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random

import pytest

from playlake.llm import queries
from playlake.llm.substring_dedup import with_repeats_cut
from tests.compare import assert_matches_reference_sql
from tests.helpers import collect_as_map
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_empty_corpus,
    make_edge_case_corpus,
    generate_text,
    table,
    words_of,
)


def assert_cuts_match_reference(results, texts, window):
    assert results.keys() == texts.keys()
    seen_ngrams = set()
    for doc_id in sorted(texts):
        words, result = words_of(texts[doc_id]), results[doc_id]
        ngrams = [
            " ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        ]
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(window)
        }
        seen_ngrams.update(ngrams)
        assert (result.n_words, result.n_removed) == (len(words), len(removed))
        assert words_of(result.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert [
            i for start, length in result.spans for i in range(start, start + length)
        ] == sorted(removed)


@pytest.mark.parametrize(("window", "doublings"), [(50, 2), (9, 4), (5, 0)])
def test_removed_words_match_brute_force_reference(spark, window, doublings):
    rng = random.Random(window)
    pool = generate_text(1, 400).split()

    def make_text_with_excerpt(seed):
        start = rng.randrange(300)
        length = rng.choice([window - 1, window, window + 1, 2 * window])
        return rng.choice([" ", "\n", " \t"]).join(
            [*generate_text(seed, rng.randrange(4)).split(), *pool[start:][:length]]
        )

    texts = [
        f"{make_text_with_excerpt(seed)} {make_text_with_excerpt(-seed - 1000)}"
        for seed in range(2, 60)
    ]
    texts += [
        replace_words(generate_text(100, 200), seed % 4, seed) for seed in range(30)
    ]
    texts += [" ".join(rng.choices("ab", [9, 1], k=120)) for _ in range(15)]
    texts += ["la " * 70, "la " * 49, "La " * 70, f"{generate_text(101, 60)} " * 2]
    rng.shuffle(texts)
    texts = dict(enumerate(texts))
    results = collect_as_map(
        with_repeats_cut(table(spark, texts), "cut", window, doublings), "doc_id", "cut"
    )
    assert_cuts_match_reference(results, texts, window)


def test_preserves_whitespace_in_remaining_text(spark):
    texts = {1: "a b c", 2: " First\n\na  b\tc\nlast, a b c ", 3: "b c\n"}
    deduped_df = with_repeats_cut(table(spark, texts), "cut", window=3)
    assert collect_as_map(deduped_df, "doc_id", "cut.text") == {
        1: "a b c",
        2: " First\n\nlast, ",
        3: "b c\n",
    }


def test_handles_edge_case_and_empty_corpora(spark):
    deduped_df = with_repeats_cut(make_edge_case_corpus(spark), "score")
    assert sorted(deduped_df.columns) == sorted(make_edge_case_corpus(spark).columns)
    assert_cuts_match_reference(
        collect_as_map(deduped_df, "doc_id", "score"), EDGE_CASE_TEXTS, 50
    )
    assert with_repeats_cut(make_empty_corpus(spark), "cut").collect() == []


def test_query_matches_reference_sql_with_auto_broadcast_disabled(
    spark, samples, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    data_dir = f"{samples}/sf0.01"
    assert_matches_reference_sql(
        queries.substring_removals(spark, data_dir),
        data_dir,
        "llm",
        "substring_removals",
    )
