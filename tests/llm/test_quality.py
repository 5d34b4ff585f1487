"""Test text statistics against a pure-Python reference, line rules on handwritten cases, and the classifier on held-out rows."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from playlake.llm import queries
from playlake.llm.inputs import read_table
from playlake.llm.quality_classifier import (
    N_FEATURES,
    RandomFourierFeatures,
    fit_quality_classifier,
    fit_isotonic_regression,
    extract_quality_features,
)
from playlake.llm.quality_rules import LineRules
from tests.helpers import to_multiset, collect_as_map
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_empty_corpus,
    make_edge_case_corpus,
    generate_text,
    table,
    words_of,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + offset
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_rule_metrics_match_reference_including_edge_cases(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "é😀 ",
        "#",
        "<|> ",
        "\n",
        "\n",
        "\r\n",
        " \n",
        "\xa0",
        "end. ",
    ]
    random_rows = [(100 + n, "".join(rng.choices(fragments, k=n))) for n in range(250)]
    make_edge_case_corpus(spark).unionByName(
        table(spark, random_rows), True
    ).write.parquet(f"{tmp_path}/documents.parquet")
    verdicts = queries.quality_verdicts(spark, str(tmp_path))
    assert to_multiset(verdicts, *BASE_COLUMNS) == Counter(
        compute_expected_metrics(*row) for row in [*EDGE_CASE_ROWS, *random_rows]
    )
    assert to_multiset(
        verdicts.filter("kept AND (base_failed OR doc_id < 100)"), "doc_id"
    ) == {(-5,): 2, (5,): 1}
    assert make_empty_corpus(spark).select(LineRules().clean("text")).collect() == []


def test_drops_failing_lines_and_rejects_documents_above_removal_threshold(spark):
    first_line = generate_text(1, 30) + "."
    second_line = f'He said: "{generate_text(2, 30)}?"'
    bad_lines = [
        "Home | News | Shop.",
        "Read more...",
        "This site uses cookies.",
        "no sentence",
        "WIN!!! $$$ NOW!!!",
        first_line,
    ]
    texts = {
        1: "\n".join([first_line, *bad_lines, "", second_line]),
        2: f"Yes.\n{generate_text(3, 9)}",
        3: "Yes.\nnope",
        4: None,
        5: " \n",
    }
    actual = collect_as_map(
        table(spark, texts).withColumn("cleaned", LineRules().clean("text")),
        "doc_id",
        "cleaned",
    )
    removed_chars = len("".join(bad_lines))
    assert actual[1] == (
        f"{first_line}\n\n{second_line}",
        2,
        2,
        2,
        removed_chars / (removed_chars + len(first_line + second_line)),
        True,
    )
    assert (actual[2].text, actual[2].accepted) == ("Yes.", False)
    assert actual[3] == ("Yes.", 1, 0, 0, 0.5, True)
    assert (actual[4], actual[5]) == (
        ("", 0, 0, 0, 0.0, False),
        (" \n", 0, 0, 0, 0.0, False),
    )


def test_rules_agree_with_quality_labels(spark, samples):
    folder = f"{samples}/sf0.01"
    labelled_verdicts = queries.quality_verdicts(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(
        labelled_verdicts.filter("NOT base_failed"), "quality", "kept"
    )
    assert (
        confusion_matrix[0, False] > 0
        and confusion_matrix[0, True] + confusion_matrix[1, False]
        <= 0.01 * confusion_matrix.total()
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = RandomFourierFeatures.draw(scales, waves=20_000, seed=1)(
        pa.array(points.tolist())
    )[:, :-1]
    kernel = np.exp(-np.square((points[:, None] - points) / scales).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


def test_isotonic_regression_pools_violators_by_weight():
    assert fit_isotonic_regression(
        [0.1, 0.9, 0.6, 0.0, 1.0], [1, 1, 2, 1, 5]
    ) == pytest.approx([0.1, 0.525, 0.525, 0.525, 1.0])


def test_classifier_learns_circular_boundary_with_calibrated_probabilities(spark):
    rng = np.random.default_rng(2)
    points = np.pad(rng.uniform(-1, 1, (6000, 2)), [(0, 0), (0, N_FEATURES - 2)])
    true_probs = np.where(np.square(points).sum(axis=1) < 0.6, 0.9, 0.2)
    rows = pa.table(
        {
            "doc_id": range(6000),
            "features": points.tolist(),
            "quality": rng.binomial(1, true_probs),
        }
    )
    examples = spark.createDataFrame(rows).repartition(3)
    classifier = fit_quality_classifier(
        examples.drop("quality"), examples.filter("doc_id < 5000")
    )
    scores = collect_as_map(
        examples.withColumn("score", classifier.score("features")), "doc_id", "score"
    )
    assert np.median([abs(scores[n] - true_probs[n]) for n in range(5000, 6000)]) < 0.05


def test_classifies_held_out_documents_without_label_leakage(spark, samples, tmp_path):
    folder = f"{samples}/sf0.01"
    labels = read_table(spark, folder, "labels")
    true_labels = collect_as_map(labels, "doc_id", "quality")
    held_out = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    corrupted_label = when(col("doc_id").isin(held_out), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels.withColumn("quality", corrupted_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_table(spark, folder, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    predictions = collect_by_id(queries.quality_scores(spark, str(tmp_path)))
    assert {
        doc_id for doc_id in true_labels if predictions[doc_id].held_out
    } == held_out
    assert (
        np.mean(
            [
                (predictions[doc_id].score - true_labels[doc_id]) ** 2
                for doc_id in held_out
            ]
        )
        < 0.02
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions.values()
    )


def test_classifier_handles_edge_cases_and_empty_input(spark):
    features = extract_quality_features(make_edge_case_corpus(spark))
    label_rows = [(-5, 1), (-5, 1), (1, 0), (2, None), (3, 7), (None, 0)]
    labels = spark.createDataFrame(label_rows, "doc_id bigint, quality int")

    def fit_and_score(train_features, train_labels):
        return features.select(
            "doc_id",
            fit_quality_classifier(train_features, train_labels).score("features"),
        ).collect()

    scores = fit_and_score(features, labels)
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        dict(scores)[1] == dict(scores)[2] and dict(scores)[-5] == dict(scores)[2**62]
    )
    assert {
        score for _, score in fit_and_score(features, labels.filter("quality = 1"))
    } == {1.0}
    assert {
        score
        for _, score in fit_and_score(
            extract_quality_features(make_empty_corpus(spark)), labels
        )
    } == {0.5}
