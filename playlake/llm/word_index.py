"""Count filtering to find candidate windows that contain enough of a pattern's words.

If a window contains k words of a pattern and any d of the pattern's words are dropped, it still contains at least
k - d of the rest. The most frequent words can therefore be left out of the index without causing false negatives.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlake.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

# Fewer words than this co-occur by chance too often. This only affects the number of false positives.
_SELECTIVE_WORDS = 4


class Pattern(NamedTuple):
    """Hashed `words`, at least `needed` of which must occur within `width` consecutive words of a text."""

    label: int
    words: np.ndarray
    needed: int
    width: int


@dataclass(frozen=True)
class WordIndex:
    """An inverted index from word hashes to patterns."""

    vocabulary: pa.Array
    entries: np.ndarray
    """Three rows: vocabulary index, pattern index, and the word's indexed frequency in that pattern."""
    patterns: np.ndarray
    """Three rows: each pattern's label, minimum hit count and window width."""

    @classmethod
    def of(
        cls, patterns: Sequence[Pattern], rarity: Callable[[np.ndarray], np.ndarray]
    ) -> WordIndex:
        """Build an index from one or more patterns. `rarity` ranks words for pruning and only affects performance."""
        vocabulary, entries, pattern_specs = {}, [], []
        for pattern_id, (label, words, min_hits, width) in enumerate(patterns):
            num_pruned = max(0, min_hits - max(_SELECTIVE_WORDS, min_hits // 3))
            counts = Counter(
                words[np.lexsort((words, rarity(words)))[num_pruned:]].tolist()
            )
            entries += [
                (vocabulary.setdefault(word, len(vocabulary)), pattern_id, n)
                for word, n in counts.items()
            ]
            pattern_specs.append((label, min_hits - num_pruned, width))
        return cls(
            pa.array(list(vocabulary), pa.uint64()),
            np.array(entries).T,
            np.array(pattern_specs).T,
        )

    def windows(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text indices, pattern labels and zero-based word positions of candidates in concatenated texts.

        Every window that matches a pattern contains at least one of the returned positions.
        """
        word_ids = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
        positions = np.flatnonzero(word_ids >= 0)
        text_ids = parent_indices(np.searchsorted(positions, bounds))
        order = np.argsort(
            word_ids[positions].astype(np.min_scalar_type(len(self.vocabulary))),
            kind="stable",
        )
        positions = positions[order]
        before_text = bounds[text_ids[order]] - 1
        counts = np.bincount(word_ids[positions], minlength=len(self.vocabulary))

        entry_word_ids, (labels, min_hits, widths) = self.entries[0], self.patterns
        pattern_ids, max_freq = np.repeat(
            self.entries[1:], counts[entry_word_ids], axis=1
        )
        hits = concat_ranges(
            lengths_to_offsets(counts)[entry_word_ids], counts[entry_word_ids]
        )
        # A hit counts for windows that start in (lower, upper], which excludes repeats beyond `max_freq`.
        prev_pos = np.where(
            concat_ranges(0, counts)[hits] >= max_freq,
            positions.take(hits - max_freq, mode="clip"),
            -1,
        )
        upper = positions[hits]
        lower = np.maximum(
            np.maximum(upper - widths[pattern_ids], prev_pos), before_text[hits]
        )
        stride = len(words) + 1
        pattern_offsets = pattern_ids * stride
        dtype = np.min_scalar_type(-len(labels) * stride)
        starts, ends = (
            np.sort((pattern_offsets + edge).astype(dtype)) for edge in (lower, upper)
        )
        # Both arrays are sorted, so enough intervals overlap at an end if the last one required starts before it.
        last = np.arange(len(ends)) + min_hits[pattern_ids] - 1
        matches = np.flatnonzero(
            (last < len(starts)) & (starts.take(last, mode="clip") < ends)
        )
        match_positions = ends[matches] - pattern_offsets[matches]
        text_ids = np.searchsorted(bounds, match_positions, side="right") - 1
        return (
            text_ids,
            labels[pattern_ids[matches]],
            match_positions - bounds[text_ids],
        )
