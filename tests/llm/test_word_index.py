"""Tests for the word index against brute-force sliding-window counts."""

from __future__ import annotations

from collections import Counter

import numpy as np

from playlake.llm.arrays import lengths_to_offsets
from playlake.llm.word_index import Pattern, WordIndex


def test_every_window_meeting_overlap_threshold_contains_an_index_hit():
    rng = np.random.default_rng(0)
    patterns = [
        Pattern(n, rng.integers(25, size=n, dtype=np.uint64), (n + 1) // 2, n + 2)
        for n in range(1, 20)
    ]
    texts = [
        rng.integers(40, size=size, dtype=np.uint64) for size in (0, 1, 90, 0, 7, 200)
    ]
    index = WordIndex.of(patterns, lambda words: words % 7)
    hits = set(
        zip(
            *index.windows(
                np.concatenate(texts), lengths_to_offsets([len(text) for text in texts])
            )
        )
    )
    matching_windows = [
        {(text_idx, label, position) for position in range(start, start + width)}
        for text_idx, text in enumerate(texts)
        for label, words, min_overlap, width in patterns
        for start in range(len(text))
        if (Counter(words) & Counter(text[start : start + width])).total()
        >= min_overlap
    ]
    assert len(matching_windows) > 50 and all(
        window & hits for window in matching_windows
    )


def test_overlap_excludes_excess_duplicates_and_words_from_next_text():
    index = WordIndex.of(
        [Pattern(0, np.array([1, 2, 3], np.uint64), 3, 4)], lambda words: words
    )
    assert not len(
        index.windows(np.array([1, 1, 1, 2, 3], np.uint64), np.array([0, 4, 5]))[0]
    )
