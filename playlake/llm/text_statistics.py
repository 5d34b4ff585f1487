"""Document-level text statistics for quality filtering."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from playlake.llm.arrays import (
    lengths_to_offsets,
    factorize,
    is_first_occurrence,
    parent_indices,
    segment_sums,
)
from playlake.llm.documents import apply_text_udf
from playlake.llm.words import WHITE_SPACE, make_span_hasher, split_words, tag_hashes

SYMBOLS = b"#*$%&|<>"

STATISTICS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a sequence of three that the text has more than once",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_short_words": "words of up to three bytes, which are mostly function words",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_stops": "full stops and commas",
    "n_exclamations": "exclamation and question marks",
}

# UTF-8 leading bytes, excluding ASCII whitespace.
_WORD_CHARACTER_STARTS = bytes(
    byte for byte in range(256) if byte not in WHITE_SPACE and not 0x80 <= byte < 0xC0
)

_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class Lines:
    """The flattened lines of a batch of texts."""

    texts: pa.Array
    bounds: np.ndarray
    has_word: np.ndarray
    is_repeat: np.ndarray
    """Whether the line is non-blank and duplicates an earlier line in the same text."""


def split_lines(texts: pa.Array) -> Lines:
    """Split non-null texts at line feeds."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = lengths_to_offsets(line_lists.value_lengths().to_numpy())
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    return Lines(
        lines,
        offsets,
        has_word,
        has_word
        & ~is_first_occurrence(factorize(lines) * len(texts) + parent_indices(offsets)),
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct with a bigint field for each of `STATISTICS`. All fields are 0 for null or empty text."""
    return apply_text_udf(
        _compute_statistics, ", ".join(f"{name} bigint" for name in STATISTICS), text
    )


def _compute_statistics(texts: pa.Array) -> dict:
    words = split_words(texts)
    lines = split_lines(texts)
    hashes = words.hashes()
    text_indices = parent_indices(words.bounds)
    ngram_starts = np.flatnonzero(words.remaining() >= _REPEAT_NGRAM_SIZE)
    ngram_ids = factorize(
        tag_hashes(
            make_span_hasher(hashes)(ngram_starts, _REPEAT_NGRAM_SIZE),
            text_indices[ngram_starts],
        )
    )
    is_repeated = np.zeros(len(hashes), np.bool_)
    is_repeated[
        ngram_starts[np.bincount(ngram_ids)[ngram_ids] > 1, None]
        + np.arange(_REPEAT_NGRAM_SIZE)
    ] = True
    return {
        "n_words": words.counts(),
        "word_chars": words.count_bytes(_WORD_CHARACTER_STARTS),
        "n_symbols": words.count_bytes(SYMBOLS),
        "n_dup_lines": segment_sums(lines.is_repeat, lines.bounds),
        "n_repeat_words": segment_sums(is_repeated, words.bounds),
        "n_lines": segment_sums(lines.has_word, lines.bounds),
        "n_distinct_words": segment_sums(
            is_first_occurrence(tag_hashes(hashes, text_indices)), words.bounds
        ),
        "n_short_words": segment_sums(words.sizes <= 3, words.bounds),
        "n_capitals": words.count_bytes(string.ascii_uppercase.encode()),
        "n_digits": words.count_bytes(string.digits.encode()),
        "n_stops": words.count_bytes(b".,"),
        "n_exclamations": words.count_bytes(b"!?"),
    }
