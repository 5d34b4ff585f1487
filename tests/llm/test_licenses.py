"""Test license scanning against a brute-force search and on reworded notices."""

from __future__ import annotations

import random
import re

import pytest

from playlake.llm import queries
from playlake.llm.license_templates import NOTICES, Template
from playlake.llm.licenses import scan_licenses
from tests.llm.corpus import (
    LONG_DOC_WORD_COUNT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    lower_ascii,
    make_empty_corpus,
    make_edge_case_corpus,
    generate_text,
    table,
)

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def test_key_phrase_scan_matches_brute_force_search(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "General Public",
        "license",
        "licenses",
        "ALL rights",
        "reserved",
        "é",
        "K",
        "4",
    ]
    separators = [" ", " ", "\n", "_", "", ". ", "\xa0"]
    texts = {
        n: "".join(
            rng.choice(fragments) + rng.choice(separators) for _ in range(n % 40)
        )
        for n in range(200)
    }
    texts[200] = None
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    actual = collect_by_id(queries.license_scan(spark, str(tmp_path)))
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower_ascii(text))
        matches = [
            (position, label)
            for phrase, label in LICENSE_PHRASES.items()
            for position in range(len(words))
            if words[position : position + len(phrase.split())] == phrase.split()
        ]
        starts = [position for position, _ in matches]
        labels = sorted({label for _, label in matches})
        row = actual[doc_id]
        start_bounds = (min(starts, default=None), max(starts, default=None))
        assert row[1:6] == (len(words), len(matches), *start_bounds, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and row.score == (
            1 if row.labels else 0
        )


def test_merges_neighbouring_diagonals_and_ignores_scattered_words(spark):
    notice = generate_text(1, 40).split()
    reworded = [
        *notice[:10],
        "added",
        "words",
        *notice[10:20],
        *notice[23:30],
        "other",
        *notice[31:],
    ]
    texts = {
        1: f"{generate_text(2, 7)} {' '.join(reworded)} {generate_text(3, 9)}",
        2: " ".join(notice * 2),
        3: " ".join(notice[20:] + notice[:20]),
        4: f"{' '.join(notice[:20])} {generate_text(4, 100)} {' '.join(notice[20:])}",
    }
    actual = collect_by_id(
        scan_licenses(table(spark, texts), [Template("own", " ".join(notice), 0.75)])
    )
    assert {
        doc_id: [tuple(match) for match in row.matches]
        for doc_id, row in actual.items()
    } == {
        1: [(7, 45, 0, "own", 36 / 40)],
        2: [(0, 39, 0, "own", 1.0), (40, 79, 0, "own", 1.0)],
        3: [],
        4: [],
    }


def test_detects_standard_notices_with_inserted_word(spark):
    texts = {
        n: "Notice: " + notice.text.replace(" ", " hereby ", 1).upper()
        for n, notice in enumerate(NOTICES)
    }
    actual = collect_by_id(scan_licenses(table(spark, texts), NOTICES))
    assert [[match.label for match in actual[n].matches] for n in texts] == [
        [notice.label] for notice in NOTICES
    ]


def test_handles_edge_cases_and_empty_input(spark):
    actual = collect_by_id(scan_licenses(make_edge_case_corpus(spark)))
    starts = {
        doc_id: [match.first_word for match in row.matches]
        for doc_id, row in actual.items()
    }
    assert starts == {doc_id: [] for doc_id in EDGE_CASE_TEXTS} | {
        5: [LONG_DOC_WORD_COUNT]
    }
    assert [actual[doc_id].n_words for doc_id in range(1, 8)] == [
        0,
        0,
        0,
        3,
        LONG_DOC_WORD_COUNT + 3,
        1,
        10,
    ]
    assert scan_licenses(make_empty_corpus(spark)).count() == 0
    with pytest.raises(ValueError, match="at least one word"):
        scan_licenses(make_empty_corpus(spark), [Template("none", "...")])
