"""Test sequence packing: exact token ids, pack/unpack round trips, and padding overhead."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from playlake.llm import queries
from playlake.llm.inputs import TOKENIZER_FILE, default_tokenizer, read_table
from playlake.llm.packing import build_sequences, tokenize_into_pieces, pack_pieces
from playlake.llm.packing_plan import non_negative_least_squares, plan_sequences
from playlake.llm.tokens import TokenizerFile
from tests.helpers import collect_as_map
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_empty_corpus,
    make_edge_case_corpus,
    generate_text,
    table,
)

END, PAD = 1, -1


def encode_texts(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {
        key: [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        for key, text in texts.items()
    }


def unpack_documents(documents, window):
    """Pack the documents into padded sequences, then reassemble and return each document's token ids."""
    packed = pack_pieces(
        tokenize_into_pieces(documents, default_tokenizer(), END, window), window
    )
    sequences = build_sequences(packed, PAD, window).collect()
    pieces = []
    documents = defaultdict(list)
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    for sequence in sequences:
        end_offset = 0
        for offset, length, doc_id, start in sequence.pieces:
            assert offset == end_offset
            end_offset += length
            pieces.append((doc_id, start, sequence.ids[offset:end_offset]))
        assert end_offset <= window and sequence.ids[end_offset:] == [PAD] * (
            window - end_offset
        )
    for doc_id, start, ids in sorted(pieces):
        assert start == len(documents[doc_id])
        documents[doc_id] += ids
    return documents


@pytest.mark.parametrize(
    ("name", "is_word_wise"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_whole_text_encoding(name, is_word_wise):
    rng = random.Random(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    characters = "aB.,!?:'s7  \t\n\v\x1c\x85\xa0\u0301\u037eΣİßéÀíǅЖ×😀中|<"
    fragments = [*characters, "'ll", "word", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    tokenizer_file = TokenizerFile.read(path)
    reference_tokenizer = Tokenizer.from_file(path)
    assert tokenizer_file.is_word_wise == is_word_wise
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer_file.load().encode(pa.array(texts)[5:]).to_pylist() == expected[5:]


def test_least_squares_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    for shape in [(8, 30), (30, 8), (20, 20)]:
        matrix = rng.integers(0, 3, shape).astype(float)
        target = rng.uniform(0, 50, shape[0])
        solution = non_negative_least_squares(matrix, target)
        neg_gradient = matrix.T @ (target - matrix @ solution)
        assert (
            (solution >= 0).all()
            and (neg_gradient < 1e-5).all()
            and np.abs(neg_gradient[solution > 0]).max() < 1e-5
        )


def test_least_squares_finds_optimal_plan_missed_by_greedy_packing():
    plan = plan_sequences({51: 600, 27: 600, 26: 600, 22: 600, 37: 1200}, capacity=100)
    assert sorted(plan) == [((37, 37, 26), 600), ((51, 27, 22), 600)]


@pytest.mark.parametrize(("typical", "scale"), [(10, 1), (80, 1), (80, 10**8)])
def test_plan_uses_every_piece_once_with_low_padding(typical, scale):
    length_counts = Counter(
        (
            np.random.default_rng(2).lognormal(np.log(typical), 0.7, 5000).astype(int)
            % 256
            + 1
        ).tolist()
    )
    histogram = {length: count * scale for length, count in length_counts.items()}
    packed_counts = Counter()
    plan = plan_sequences(histogram, capacity=256)
    for pattern, repeats in plan:
        assert sum(pattern) <= 256 and repeats > 0
        for length in pattern:
            packed_counts[length] += repeats
    assert packed_counts == histogram
    assert 256 * sum(repeats for _, repeats in plan) <= 1.01 * sum(
        length * count for length, count in packed_counts.items()
    )


@pytest.mark.parametrize("window", [16, 1000])
def test_packing_round_trip_preserves_token_ids(spark, window):
    boundary_texts = {
        -1 - n: "a " * length
        for n, length in enumerate([window - 2, window - 1, window, 2 * window - 1])
    }
    texts = {n: generate_text(n, n * 7 % 90) for n in range(60)} | boundary_texts
    assert unpack_documents(table(spark, texts), window) == encode_texts(texts)


def test_query_has_correct_checksums_and_low_padding(spark, samples):
    folder = f"{samples}/sf0.01"
    expected = encode_texts(
        collect_as_map(read_table(spark, folder, "documents"), "doc_id", "text")
    )
    pieces = queries.packed_pieces(spark, folder).collect()
    for piece in pieces:
        ids = expected[piece.doc_id]
        checksum = zlib.crc32(np.array(ids[piece.start :][: piece.length], "<u4"))
        assert (piece.ids_crc32, piece.doc_tokens) == (checksum, len(ids))
    total_tokens = sum(map(len, expected.values()))
    assert (
        sum(piece.length for piece in pieces)
        == total_tokens
        >= 0.99 * 2048 * len({piece.sequence_id for piece in pieces})
    )


def test_handles_edge_cases_and_empty_input(spark):
    assert unpack_documents(make_edge_case_corpus(spark), 2048) == encode_texts(
        EDGE_CASE_TEXTS
    )
    assert unpack_documents(make_empty_corpus(spark), 2048) == {}
