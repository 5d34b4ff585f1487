"""Test language identification against a pure-Python reference and on held-out documents."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from playlake.llm import language_id, queries
from playlake.llm.inputs import read_table
from playlake.llm.language_id import filter_by_language, fit_language_profiles
from tests.helpers import to_multiset, collect_as_map
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_empty_corpus,
    make_edge_case_corpus,
    table,
)

EXAMPLES = {
    "en": "The quick brown fox, and then the other thing.",
    "de": "Zwölf Boxer jagen über den großen Deich.",
}


def build_ngram_profile(text, size):
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[n : n + k]
        for word in padded
        for k in (1, 2, 3)
        for n in range(len(word) - k + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [*EXAMPLES.items(), (None, "unlabelled"), ("fr", None)]
    return fit_language_profiles(
        spark.createDataFrame(rows, "lang string, text string"), size=60
    )


@pytest.mark.parametrize("part_length", [4, language_id._PART_LENGTH])
def test_scores_match_out_of_place_distance(spark, profiles, monkeypatch, part_length):
    monkeypatch.setattr(language_id, "_PART_LENGTH", part_length)
    texts = {1: "THE other fox", 2: "über den Deich", 3: "x", 4: "Привет"}
    actual = collect_by_id(
        table(spark, texts).select(
            "doc_id", profiles.identify("text", 25).alias("verdict")
        )
    )
    for doc_id, text in texts.items():
        doc_profile, distances = build_ngram_profile(text, 25), {}
        for language, example in sorted(EXAMPLES.items()):
            lang_profile = build_ngram_profile(example, 60)
            distances[language] = sum(
                abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else 60
                for rank, ngram in enumerate(doc_profile)
            )
        best_language = min(distances, key=distances.get)
        assert actual[doc_id].verdict == (
            best_language,
            True,
            pytest.approx(1 - distances[best_language] / (60 * len(doc_profile))),
        )


def test_filters_out_unknown_scripts_and_unwanted_languages(spark, profiles):
    documents = table(
        spark,
        {1: "the other fox", 2: "über den Deich", 3: "Привет, мир", 4: "42", 5: None},
    )
    assert set(collect_by_id(filter_by_language(documents, profiles))) == {1, 2}
    assert set(collect_by_id(filter_by_language(documents, profiles, ["de"]))) == {2}


def test_identifies_held_out_documents_without_label_leakage(spark, samples, tmp_path):
    documents = read_table(spark, f"{samples}/sf0.01", "documents")
    true_labels = collect_as_map(documents, "doc_id", "lang")
    held_out = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    corrupted_label = when(col("doc_id").isin(held_out), "xx").otherwise(col("lang"))
    documents.withColumn("lang", corrupted_label).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    predictions = collect_by_id(queries.language_predictions(spark, str(tmp_path)))
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == held_out
    assert sum(
        predictions[doc_id].lang_pred == true_labels[doc_id] for doc_id in held_out
    ) >= 0.98 * len(held_out)
    assert all(
        row.lang_pred != "xx" and 0 <= row.score <= 1 for row in predictions.values()
    )


def test_handles_edge_cases_and_empty_input(spark):
    documents = make_edge_case_corpus(spark)
    letter_flags = [
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in EDGE_CASE_ROWS
    ]
    predictions = documents.select(
        "doc_id", fit_language_profiles(documents).identify("text").language
    )
    assert to_multiset(predictions) == Counter(
        (doc_id, "xx" if has_letters else "und") for doc_id, has_letters in letter_flags
    )

    empty_profiles = fit_language_profiles(make_empty_corpus(spark))
    assert to_multiset(documents.select(empty_profiles.identify("text").language)) == {
        ("und",): len(EDGE_CASE_ROWS)
    }
    assert filter_by_language(documents, empty_profiles).count() == sum(
        has_letters for _, has_letters in letter_flags
    )
