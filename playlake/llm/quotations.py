"""Exact-match search for quotations of short questions and their answers.

Matching ignores case and ASCII punctuation. Texts are compared as tokens: words, non-ASCII punctuation marks, and
individual characters of scripts written without spaces, where a quotation can start and end at any character.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlake.llm.arrays import parent_indices
from playlake.llm.words import NOT_ALPHANUMERIC, Words, make_span_hasher, split_words

_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
_SINGLE_CHAR_TOKEN = rf"[{_UNSPACED_SCRIPTS}]|[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class QuotationIndex:
    """A hash index of the questions to search for."""

    questions: dict[int, list[int]]
    """Question indices, keyed by question hash."""
    openings: dict[int, list[int]]
    """First-token hashes, keyed by question length."""
    answers: dict[int, tuple[int, int]]
    """Answer length and hash, keyed by question index. Questions without an answer are omitted."""
    reach: int
    """Maximum number of tokens between a question and its answer, which may precede or follow it."""

    @classmethod
    def of(cls, questions: pa.Array, answers: pa.Array, max_gap: int) -> QuotationIndex:
        """Build an index from non-null questions and their answers. An answer with no words is treated as missing."""
        indices_by_hash = defaultdict(list)
        first_hashes_by_length = defaultdict(list)
        for idx, length, text_hash, first_hash in _iter_text_signatures(questions):
            indices_by_hash[text_hash].append(idx)
            first_hashes_by_length[length].append(first_hash)
        answer_signatures = {
            idx: (length, text_hash)
            for idx, length, text_hash, _ in _iter_text_signatures(answers)
        }
        return cls(
            dict(indices_by_hash),
            dict(first_hashes_by_length),
            answer_signatures,
            max_gap,
        )

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Yield 0-based (text, question, first word, last word) indices for each question's first match per text."""
        tokens = _tokenize(texts)
        words = split_words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)
        hashes = tokens.hashes()
        remaining = tokens.remaining()
        text_indices = parent_indices(tokens.bounds)
        word_indices = (
            np.searchsorted(np.cumsum(words.sizes), np.cumsum(tokens.sizes))
            - words.bounds[text_indices]
        )
        hash_spans = make_span_hasher(hashes)
        question_hashes = list(self.questions)
        seen = set()

        def passes_answer_check(question_idx: int, start: int, end: int) -> bool:
            if question_idx not in self.answers:
                return True
            (length, answer_hash), gaps = self.answers[question_idx], np.arange(
                self.reach + 1
            )
            answer_starts = np.concatenate([start - length - gaps, end + gaps])
            in_bounds = (answer_starts >= tokens.bounds[text_indices[start]]) & (
                answer_starts + length <= start + remaining[start]
            )
            return answer_hash in hash_spans(answer_starts[in_bounds], length).tolist()

        for length, first_hashes in self.openings.items():
            starts = np.flatnonzero(
                _is_in(hashes, first_hashes) & (remaining >= length)
            )
            starts = starts[_is_in(hash_spans(starts, length), question_hashes)]
            for start, text_idx, span_hash in zip(
                starts,
                text_indices[starts].tolist(),
                hash_spans(starts, length).tolist(),
            ):
                for question_idx in self.questions[span_hash]:
                    if (text_idx, question_idx) not in seen and passes_answer_check(
                        question_idx, start, start + length
                    ):
                        seen.add((text_idx, question_idx))
                        yield text_idx, question_idx, int(word_indices[start]), int(
                            word_indices[start + length - 1]
                        )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _SINGLE_CHAR_TOKEN, r" \0 "),
        NOT_ALPHANUMERIC,
    )


def _iter_text_signatures(texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
    """Return (index, token count, text hash, first-token hash) for each text with at least one token."""
    tokens = _tokenize(texts)
    hashes = tokens.hashes()
    indices = np.flatnonzero(tokens.counts())
    starts = tokens.bounds[indices]
    lengths = tokens.counts()[indices]
    text_hashes = make_span_hasher(hashes)(starts, lengths)
    return zip(
        indices.tolist(),
        lengths.tolist(),
        text_hashes.tolist(),
        hashes[starts].tolist(),
    )


def _is_in(hashes: np.ndarray, value_set: list[int]) -> np.ndarray:
    return pc.is_in(hashes, pa.array(value_set, pa.uint64())).to_numpy(
        zero_copy_only=False
    )
