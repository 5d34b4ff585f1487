"""Test the masked language model: normalised probabilities, gradient checks, and learning from bidirectional context."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from playlake.llm import queries, subwords
from playlake.llm.inputs import read_table
from playlake.llm.pseudo_likelihood import TrainingConfig, train_masked_model
from playlake.llm.window_network import WindowNetwork
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_empty_corpus,
    make_edge_case_corpus,
    generate_text,
    table,
    words_of,
)

COUNTS = np.array([5, 90, 30, 8, 7, 3, 2, 2, 1])
NETWORK = WindowNetwork.for_counts(COUNTS, classes=4, reach=2, width=5)
WEIGHTS = np.random.default_rng(0).normal(
    size=len(NETWORK.initial_weights(COUNTS, seed=0))
)


def test_conditional_probabilities_sum_to_one():
    contexts = np.repeat([[9], [1], [4], [0]], len(COUNTS), axis=1)
    assert np.exp(
        NETWORK.log_probabilities(WEIGHTS, np.arange(len(COUNTS)), contexts)
    ).sum() == pytest.approx(1)


def test_context_is_bidirectional_and_excludes_target_token_and_other_texts():
    contexts = NETWORK.contexts(np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4]))
    assert contexts.T.tolist() == [
        [9, 9, 2, 3],
        [9, 1, 3, 9],
        [1, 2, 9, 9],
        [9, 9, 9, 9],
    ]


def test_gradient_matches_finite_differences():
    tokens = np.random.default_rng(1).integers(len(COUNTS), size=40)
    contexts = NETWORK.contexts(tokens, np.array([0, 25, 40]))
    gradient = np.zeros_like(WEIGHTS)
    baseline = NETWORK.log_probabilities(WEIGHTS, tokens, contexts, gradient).sum()
    perturbed = [
        NETWORK.log_probabilities(WEIGHTS + step, tokens, contexts).sum()
        for step in 1e-6 * np.eye(len(WEIGHTS))
    ]
    assert gradient == pytest.approx((np.array(perturbed) - baseline) / 1e-6, abs=1e-3)


@pytest.mark.parametrize(
    "scale", [0.5, 60], ids=["small weights", "weights that overflow"]
)
def test_float32_matches_per_token_float64_reference(scale):
    network = WindowNetwork.for_counts(COUNTS, classes=4, reach=2, width=6)
    rng = np.random.default_rng(3)
    weights = rng.normal(
        scale=scale, size=len(network.initial_weights(COUNTS, seed=0))
    ).astype(np.float32)
    tokens = rng.integers(len(COUNTS), size=1500)
    contexts = network.contexts(tokens, np.array([0, 1500]))
    gradient = np.zeros_like(weights)
    bounds = network.class_bounds
    embedding_offsets = np.arange(4) * (len(COUNTS) + 1)

    def compute_reference_log_probs(weights):
        rows = weights.reshape(-1, 6)
        for token, context in zip(tokens, contexts.T):
            logits = rows[4 * (len(COUNTS) + 1) :] @ [
                *np.tanh(rows[embedding_offsets + context].sum(axis=0))[:-1],
                1,
            ]
            class_logits, token_logits = np.split(logits, [len(bounds) - 1])
            class_id = np.searchsorted(bounds, token, side="right") - 1
            log_normaliser = np.logaddexp.reduce(class_logits) + np.logaddexp.reduce(
                token_logits[bounds[class_id] : bounds[class_id + 1]]
            )
            yield class_logits[class_id] + token_logits[token] - log_normaliser

    expected = list(compute_reference_log_probs(weights.astype(np.float64)))
    direction = rng.normal(size=len(weights))
    assert network.log_probabilities(
        weights, tokens, contexts, gradient
    ) == pytest.approx(expected, abs=1e-3)
    directional_derivative = (
        sum(compute_reference_log_probs(weights + 1e-6 * direction)) - sum(expected)
    ) / 1e-6
    assert gradient @ direction == pytest.approx(directional_derivative, rel=1e-3)


def test_held_out_text_has_much_lower_perplexity_than_shuffled_text(spark):
    rng = random.Random(2)

    def generate_random_walk(length):
        steps = np.cumsum([rng.randrange(30), *rng.choices([1, 2], k=length - 1)])
        return [f"w{step % 30}" for step in steps]

    corpus = table(spark, {n: " ".join(generate_random_walk(100)) for n in range(400)})
    model = train_masked_model(corpus, TrainingConfig(classes=6, batch_tokens=128))
    held_out = generate_random_walk(300)
    texts = {
        1: " ".join(held_out),
        2: " ".join(rng.sample(held_out, 300)),
        3: " ".join(held_out).upper(),
        4: "unknown words",
    }
    scores = collect_by_id(
        table(spark, texts)
        .select("doc_id", model.score("text").alias("of"))
        .select("doc_id", "of.*")
    )
    assert scores[1].perplexity < 3 and 30 < scores[2].perplexity < scores[4].perplexity
    assert scores[1].log_likelihood == pytest.approx(
        -300 * math.log(scores[3].perplexity), rel=1e-5
    )


def test_predicts_out_of_vocabulary_words_from_context(spark):
    cycle = generate_text(1, 40).split()
    corpus = table(
        spark,
        {
            n: " ".join(["a b c d"] * 3 + cycle[n % 40 :] + cycle[: n % 40])
            for n in range(200)
        },
    )
    model = train_masked_model(corpus, TrainingConfig(vocabulary=4, batch_tokens=128))
    documents = table(
        spark, {1: " ".join(cycle), 2: " ".join(random.Random(0).sample(cycle, 40))}
    )
    scores = collect_by_id(
        documents.select("doc_id", model.score("text").perplexity.alias("perplexity"))
    )
    assert 2 * scores[1].perplexity < scores[2].perplexity


def test_subword_encoding_is_unique_per_word_and_position_independent(spark):
    config = TrainingConfig(vocabulary=20, pieces=200, epochs=0)
    vocabulary = train_masked_model(
        table(spark, {1: generate_text(1, 500)}), config
    ).subwords
    words = sorted(
        {
            *generate_text(1, 3000).split(),
            "żółć",
            "日本語",
            "\x00",
            "\x00\x00",
            *("x" * n for n in range(1, 99)),
        }
    )
    tokens, offsets = vocabulary.spell(pa.array(words))
    assert len(
        {tuple(encoding) for encoding in np.split(tokens, offsets[1:-1])}
    ) == len(words)
    assert (
        vocabulary.spell(pa.array(["\n\t".join(words)]))[0].tolist() == tokens.tolist()
    )


def test_query_scores_every_word_of_every_document(spark, samples):
    folder = f"{samples}/sf0.001"
    documents = collect_by_id(read_table(spark, folder, "documents"))
    scores = collect_by_id(queries.pseudo_likelihoods(spark, folder))
    assert {doc_id: row.n_tokens for doc_id, row in scores.items()} == {
        doc_id: len(words_of(row.text)) for doc_id, row in documents.items()
    }
    assert all(
        -math.inf < row.log_likelihood < 0 for row in scores.values() if row.n_tokens
    )


def test_handles_edge_cases_and_empty_input(spark):
    documents = make_edge_case_corpus(spark)
    config = TrainingConfig(averagings=1)
    trained, untrained = (
        train_masked_model(corpus, config)
        for corpus in (documents, make_empty_corpus(spark))
    )
    rows = documents.select(
        "text", trained.score("text"), untrained.score("text").perplexity
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, scores, untrained_perplexity in rows:
        if words_of(text):
            assert (
                scores.n_tokens == len(words_of(text))
                and 1 < scores.perplexity < math.inf
            )
            assert untrained_perplexity == pytest.approx(256, rel=1e-4)
        else:
            assert scores == (0, 0.0, None, 0)


def test_subword_encoding_finds_longest_match_without_trying_every_length(monkeypatch):
    pieces = [b"ab", b"abcd", b"abcde", b"c ", b"c a", b"\0\0"]
    keys = pa.array([int.from_bytes(piece + b"\1", "little") for piece in pieces])
    token_bytes = [*(bytes([byte]) for byte in range(subwords.BYTE_TOKENS)), *pieces]
    vocabulary = subwords.SubwordVocabulary(
        keys, pa.array([], pa.uint64()), np.arange(len(token_bytes))
    )
    monkeypatch.setattr(
        subwords, "_piece_keys", lambda _: pytest.fail("tried every length")
    )
    tokens, offsets = vocabulary.spell(pa.array(["Abc\tabcdeabcdx", "", "\0\0\0"]))
    assert [token_bytes[token] for token in tokens] == [
        b"ab",
        b"c ",
        b"abcde",
        b"abcd",
        b"x",
        b" ",
        b"\0\0",
        b"\0",
        b" ",
    ]
    assert offsets.tolist() == [0, 6, 6, 9]
