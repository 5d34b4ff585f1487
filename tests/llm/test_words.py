"""Tests for the array helpers against pure-Python reference implementations."""

from __future__ import annotations

import random
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit, unhex

from playlake.llm.alignment import best_alignment, lcs_prefix_lengths
from playlake.llm.documents import deduplicate_by_id, chunk_batches, select_texts
from playlake.llm.sums import sum_over_partitions
from playlake.llm.words import make_span_hasher, split_words
from tests.helpers import collect_as_map
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_corpus, words_of


def test_word_and_span_hashes_match_iff_values_match():
    rng = random.Random(0)
    fragments = ["a", "b", "\0", "é", "abcdefgh", "\x1c", " ", "\t", "\n"]
    texts = [
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)),
    ]
    words = split_words(pa.array(texts))
    expected_words = [word for text in texts for word in words_of(text)]
    assert words.counts().tolist() == [len(words_of(text)) for text in texts]

    trigrams = list(zip(expected_words, expected_words[1:], expected_words[2:]))
    hashes = words.hashes()
    for values, hashed in [
        (expected_words, hashes),
        (trigrams, make_span_hasher(hashes)(np.arange(len(trigrams)), 3)),
    ]:
        assert (
            len(set(values))
            == len(set(hashed))
            == len(set(zip(values, hashed, strict=True)))
            < len(values)
        )


def test_chunks_preserve_rows_and_stay_near_size_limit():
    texts = ["a" * length for length in (0, 30, 500, 10, 10, 90, 0, 0)]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in chunk_batches([pa.record_batch({"text": texts})], limit=100)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1])) <= 100 for chunk in chunks)


def test_lcs_matches_recursive_reference():
    @cache
    def lcs_length(a, b):
        if not a or not b:
            return 0
        return (
            lcs_length(a[1:], b[1:]) + 1
            if a[0] == b[0]
            else max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        )

    rng = random.Random(1)
    for _ in range(200):
        pattern, text = (
            "".join(rng.choices("abcde", k=rng.randrange(length_limit)))
            for length_limit in (9, 25)
        )
        assert lcs_prefix_lengths(pattern, text) == [
            lcs_length(pattern, text[:end]) for end in range(len(text) + 1)
        ]
        best_length, best_start, best_end = best_alignment(pattern, text, 8)
        assert best_length == max(
            lcs_length(pattern, text[start : start + 8])
            for start in range(len(text) + 1)
        )
        assert lcs_length(pattern, text[best_start:best_end]) == best_length


def test_arrays_are_summed_over_all_partitions(spark):
    def compute_partial_sum(batches):
        return sum(batch["id"].to_numpy().sum() for batch in batches) * np.arange(
            6000
        ).reshape(2, -1)

    total = sum_over_partitions(
        spark.range(5, numPartitions=7), compute_partial_sum, (2, 3000)
    )
    assert (total.ravel() == 10 * np.arange(6000)).all()


def test_deduplicate_by_id_keeps_max_text_and_preserves_schema(spark):
    deduped_df = deduplicate_by_id(make_edge_case_corpus(spark))
    assert deduped_df.dtypes == make_edge_case_corpus(spark).dtypes
    assert collect_as_map(deduped_df, "doc_id", "text") == EDGE_CASE_TEXTS


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt_df = spark.range(1).select(
        col("id").alias("doc_id"), unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert select_texts(corrupt_df).first().text == "a�b"
