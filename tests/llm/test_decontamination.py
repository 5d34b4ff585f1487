"""Test benchmark leak detection against brute-force alignment of all item-document pairs. The benchmark is synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from playlake.llm import decontamination, queries
from playlake.llm.alignment import best_alignment, lcs_prefix_lengths
from playlake.llm.decontamination import LeakRules, find_leaks
from playlake.llm.inputs import read_table
from playlake.llm.latent_space import (
    SparseRows,
    TfidfSpace,
    split_passages,
    compute_idf,
    compute_latent_basis,
)
from tests.helpers import to_multiset, collect_as_map
from tests.llm.corpus import (
    LONG_DOC_WORD_COUNT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_words,
    make_empty_corpus,
    make_edge_case_corpus,
    generate_text,
    table,
)


def items(spark, texts):
    return table(spark, texts, key="item_id")


def hash_words_by_key(texts):
    passages = split_passages(pa.array(texts.values()))
    return {key: passages.words_of(index).tolist() for index, key in enumerate(texts)}


def test_randomised_svd_spans_same_subspace_as_exact_svd(spark):
    topics = [generate_text(seed, 30) for seed in range(12)]
    texts = {n: f"{topics[n % 3]} {generate_text(100 + n, 2)}" for n in range(60)}
    corpus = table(spark, texts)
    topic_passages = split_passages(pa.array(topics))
    space = TfidfSpace.telling(topic_passages, compute_idf(corpus))
    basis = compute_latent_basis(corpus, topic_passages, space, rank=3, passes=4)

    passage_sets = (split_passages(pa.array(texts.values())), topic_passages)
    dense = [
        space.vectors(passages).times(np.eye(space.size), len(passages.terms))
        for passages in passage_sets
    ]
    exact_basis = np.linalg.svd(
        np.vstack([matrix / np.linalg.norm(matrix) for matrix in dense])
    ).Vh[:3]
    assert np.linalg.svd(exact_basis @ basis).S == pytest.approx(np.ones(3), abs=1e-3)


@pytest.mark.parametrize("block_bytes", [LeakRules.block_bytes, 20_000])
def test_retrieval_recalls_paraphrases_found_by_brute_force_alignment(
    spark, samples, block_bytes
):
    rng = random.Random(0)
    benchmark = collect_as_map(
        read_table(spark, f"{samples}/sf0.1", "benchmark"), "item_id", "text"
    )
    base_texts = collect_as_map(
        read_table(spark, f"{samples}/sf0.001", "documents"), "doc_id", "text"
    )
    texts = {}
    for (doc_id, base_text), item in zip(base_texts.items(), benchmark.values()):
        words = base_text.split()
        paraphrase = replace_words(
            item, int(len(item.split()) * rng.uniform(0, 0.4)), doc_id
        ).split()
        paraphrase.insert(rng.randrange(len(paraphrase)), "indeed,")
        position = rng.randrange(len(words) + 1)
        texts[doc_id] = " ".join(
            [*words[:position], *(paraphrase if doc_id % 4 else []), *words[position:]]
        )

    words_by_item = hash_words_by_key(benchmark)
    expected = set()
    allowed = set()
    for doc_id, words in hash_words_by_key(texts).items():
        for item_id, item_words in words_by_item.items():
            if (lcs_length := lcs_prefix_lengths(item_words, words)[-1]) >= min(
                0.5 * len(item_words), 13
            ):
                allowed.add((doc_id, item_id))
            if lcs_length >= 0.7 * len(item_words):
                if best_alignment(item_words, words, round(1.5 * len(item_words)))[
                    0
                ] >= 0.7 * len(item_words):
                    expected.add((doc_id, item_id))
    leaks = find_leaks(
        table(spark, texts), items(spark, benchmark), LeakRules(block_bytes=block_bytes)
    )
    actual = set(to_multiset(leaks, "doc_id", "item_id"))
    assert len(expected) > 100 and len(actual & expected) >= 0.98 * len(expected)
    assert actual <= allowed


def test_finds_all_paraphrases_near_overlap_threshold(spark, samples):
    rng = random.Random(1)
    benchmark = collect_as_map(
        read_table(spark, f"{samples}/sf0.1", "benchmark"), "item_id", "text"
    )
    base_texts = collect_as_map(
        read_table(spark, f"{samples}/sf0.001", "documents"), "doc_id", "text"
    ).values()
    word_counts = Counter(" ".join(base_texts).lower().split())
    texts = {}
    injected_leaks = {}
    for base_text, (item_id, item) in zip(base_texts, benchmark.items()):
        words = re.findall(r"[0-9a-z\x80-\uffff]+", item.lower())
        positions, min_kept = range(len(words) - 4), math.ceil(len(words) / 2) - 4
        for strategy, kept_positions in {
            "half at random": rng.sample(positions, min_kept),
            "up to 0.7 at random": rng.sample(
                positions, rng.randint(min_kept, int(0.7 * len(words)) - 4)
            ),
            "every second": positions[::2],
            "the commonest half": sorted(
                positions, key=lambda position: -word_counts[words[position]]
            )[:min_kept],
        }.items():
            # Deliberately corrupt the item for this test, keeping the last four words as the answer.
            paraphrase = [
                words[n] if n in kept_positions else f"new{len(texts)}x{n}"
                for n in positions
            ] + words[-4:]
            injected_leaks[len(texts), item_id] = strategy
            texts[len(texts)] = " ".join(
                [*base_text.split()[:21], *paraphrase, *base_text.split()[21:]]
            )
    actual = to_multiset(
        find_leaks(table(spark, texts), items(spark, benchmark)), "doc_id", "item_id"
    )
    assert len(injected_leaks) == 800
    assert (
        dict(
            Counter(
                strategy
                for pair, strategy in injected_leaks.items()
                if pair not in actual
            )
        )
        == {}
    )


def test_detects_leaks_by_overlap_answer_and_verbatim_rules(spark):
    question = generate_text(1, 20).split()
    long_item = generate_text(2, 80).split()
    paraphrase = " ".join(
        word if n % 5 < 3 else "other" for n, word in enumerate(question)
    )
    texts = {
        1: f"{generate_text(3, 45)} {', '.join(question).upper()}! {generate_text(4, 45)}",
        2: f"{paraphrase}. It is forty-two.",
        3: f"{paraphrase}. Nobody knows.",
        4: f"{generate_text(5, 30)} {' '.join(long_item[30:45])} {generate_text(6, 30)}",
        5: " ".join(reversed(question)),
        6: f"{generate_text(7, 100)} forty two",
    }
    benchmark = items(spark, {10: " ".join(question), 20: " ".join(long_item)})
    leaks = find_leaks(
        table(spark, texts),
        benchmark.withColumn("answer", when(col("item_id") == 10, "Forty two")),
    )
    assert set(to_multiset(leaks.drop("cosine"))) == {
        (1, 10, 1.0, False, 45, 64),
        (2, 10, 0.6, True, 0, 17),
        (4, 20, 15 / 80, False, 30, 44),
    }


def test_short_item_requires_full_match_and_answer(spark, caplog):
    # The questions, answers and documents are made up for this test.
    questions = {
        10: "Who founded Varnholt?",
        20: "蓝石城的第一任市长是谁？",
        30: "Spell quorvex backwards",
        40: "?!",
    }
    answer = when(col("item_id") == 10, "Ida Brenk").when(
        col("item_id") == 20, "林小河"
    )
    texts = {
        1: "A quiz: WHO founded Varnholt? It was Ida Brenk. Who founded Varnholt? Ida Brenk.",
        2: "Nobody knows who founded Varnholt.",
        3: "Ida Brenk founded Varnholt.",
        4: "Quiz 7 有人问蓝石城的第一任市长是谁？答案是林小河。",
        5: "有人问蓝石城的第一任市长是谁？没有人知道。",
        6: "Now “spell quorvex backwards”.",
        7: "Misspell quorvex backwards?!",
    }
    leaks = find_leaks(
        table(spark, texts, partitions=1),
        items(spark, questions).withColumn("answer", answer),
    )
    spans = to_multiset(leaks, "doc_id", "item_id", "first_word", "last_word")
    assert spans == {(1, 10, 2, 4): 1, (4, 20, 2, 2): 1, (6, 30, 1, 3): 1}
    assert "1 benchmark items have no words" in caplog.text


def test_query_flags_only_documents_quoting_a_benchmark_item(spark, samples):
    folder = f"{samples}/sf0.01"

    def read_hashed_texts(table_name, key):
        word_hashes = hash_words_by_key(
            collect_as_map(read_table(spark, folder, table_name), key, "text")
        )
        return {key: " ".join(map(str, hashes)) for key, hashes in word_hashes.items()}

    benchmark = read_hashed_texts("benchmark", "item_id").values()
    texts = read_hashed_texts("documents", "doc_id")
    flagged = {
        doc_id: row.contaminated
        for doc_id, row in collect_by_id(queries.benchmark_leaks(spark, folder)).items()
    }
    assert flagged == {
        doc_id: any(item in text for item in benchmark)
        for doc_id, text in texts.items()
    }
    assert any(flagged.values())


def test_handles_edge_cases_and_empty_input(spark):
    suffix = " ".join(EDGE_CASE_TEXTS[5].split()[-20:])
    benchmark = items(
        spark,
        [
            (1, suffix),
            (1, suffix),
            (2, None),
            (3, ""),
            (4, "12 34 46"),
            (None, EDGE_CASE_TEXTS[7]),
        ],
    )
    leaks = find_leaks(make_edge_case_corpus(spark), benchmark)
    assert to_multiset(leaks, "doc_id", "item_id", "last_word") == {
        (4, 4, 2): 1,
        (5, 1, LONG_DOC_WORD_COUNT + 2): 1,
        (7, None, 9): 1,
    }
    assert find_leaks(make_empty_corpus(spark), benchmark).count() == 0
    assert find_leaks(make_edge_case_corpus(spark), benchmark.limit(0)).count() == 0


def test_sparse_products_match_dense_for_common_and_rare_columns():
    rng = np.random.default_rng(0)
    matrix = (
        rng.random((2000, 300)) * (rng.random((2000, 300)) < 0.5 / np.arange(1, 301))
    ).astype(np.float32)
    sparse = SparseRows(*np.nonzero(matrix), matrix[matrix > 0])
    dense = rng.random((300, 5), np.float32)
    assert sparse.times(dense, len(matrix)) == pytest.approx(matrix @ dense, rel=1e-5)
    sparse.transposed().add_product(matrix @ dense, total := np.ones_like(dense))
    assert total == pytest.approx(1 + matrix.T @ matrix @ dense, rel=1e-5)


def test_skips_alignment_when_region_has_too_few_words(monkeypatch):
    passages = [
        split_passages(pa.array([text])) for text in ("a b c d e f g h i j", "")
    ]
    searcher = decontamination._LeakSearcher(
        [0], *passages, None, None, None, None, LeakRules()
    )
    words = passages[0].words.tolist()
    assert searcher._verified(0, words[4:], 0) == (0.6, True, 0, 5)
    monkeypatch.setattr(
        decontamination, "best_alignment", lambda *_: pytest.fail("aligned in vain")
    )
    assert searcher._verified(0, words[:6], 0) is None
