"""Task-level steps of near-duplicate detection: computing MinHash sketches and linking documents within a tile."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    factorize,
    is_first_occurrence,
    parent_indices,
)
from playlake.llm.words import mix64, make_span_hasher, split_words

SKETCH_SCHEMA = "n_shingles bigint, digest binary, signature array<bigint>"


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and operations for detecting near-duplicate texts."""

    shingle_words: int = 5
    similarity: float = 0.8
    """Minimum Jaccard similarity between the shingle sets of two near-duplicates."""
    coordinates: int = 64
    miss_chance: float = 1e-6
    """Maximum probability that a pair exactly at the similarity threshold falls short of `needed_matches`."""

    def needed_matches(self) -> int:
        """Return how many signature coordinates must match before two shingle sets are compared exactly."""
        n, p = self.coordinates, self.similarity
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            1, sum(probability <= self.miss_chance for probability in binomial_cdf)
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
        words = split_words(pc.ascii_lower(texts))
        remaining = words.remaining()
        is_start = remaining >= self.shingle_words
        is_start[words.bounds[:-1][words.counts() > 0]] = True
        starts = np.flatnonzero(is_start)
        shingles = make_span_hasher(words.hashes())(
            starts, np.minimum(remaining[starts], self.shingle_words)
        )
        offsets = np.searchsorted(starts, words.bounds)
        for start, end in pairwise(offsets):
            shingles[start:end].sort()
        is_first = np.diff(parent_indices(offsets), prepend=-1) > 0
        is_first[1:] |= shingles[1:] != shingles[:-1]
        return shingles[is_first], lengths_to_offsets(is_first)[offsets]

    def sketch(self, texts: pa.Array) -> dict:
        """Compute the size, digest and MinHash signature of each text's shingle set."""
        shingles, offsets = self.shingle_sets(texts)
        non_empty = np.flatnonzero(np.diff(offsets))
        signatures = np.zeros((len(texts), self.coordinates), np.uint64)
        for coordinate, multiplier in enumerate(
            mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64)) | 1
        ):
            signatures[non_empty, coordinate] = np.minimum.reduceat(
                shingles * multiplier, offsets[non_empty]
            )
        return {
            "n_shingles": np.diff(offsets),
            "digest": [
                hashlib.sha256(shingles[start:end]).digest()[:16]
                for start, end in pairwise(offsets)
            ],
            "signature": to_list_array(
                signatures.view(np.int64).ravel(),
                np.arange(len(texts) + 1) * self.coordinates,
            ),
        }

    def link(self, tile: pa.Table) -> pa.Table:
        """Return edges (a, b) that merge the groups of near-duplicates between a tile's probing and probed documents.

        Each probing document generates candidates from its short (prefix) posting lists only. Its long lists are
        checked only for those candidates, to complete their collision counts. Pairs that are already connected are
        skipped, and each group emits at most one edge, to the smallest group id it was merged with.
        """
        initial_groups = tile["group"].to_numpy()
        groups = tile["group"].to_numpy().copy()
        is_probed = tile["is_probed"].to_numpy().copy()
        min_matches = self.needed_matches()
        postings = tile["postings"].combine_chunks()
        posting_offsets = lengths_to_offsets(postings.value_lengths().to_numpy())
        coordinates, values, is_short = (
            field.to_numpy(False) for field in postings.flatten().flatten()
        )
        signatures = np.zeros((self.coordinates, len(groups)), np.int64)
        signatures[coordinates, parent_indices(posting_offsets)] = values

        shingles, offsets = self.shingle_sets(tile["text"].combine_chunks())
        shingle_ids = np.split(factorize(shingles), offsets[1:-1])
        sizes = np.diff(offsets).tolist()
        in_probe_set = np.zeros(len(shingles), np.bool_)
        threshold_num, threshold_den = Fraction(str(self.similarity)).as_integer_ratio()

        for row in np.flatnonzero(tile["is_probing"].to_numpy()):
            is_probed[row] = False
            span = slice(*posting_offsets[row : row + 2])
            short = coordinates[span][is_short[span]]
            long = coordinates[span][~is_short[span]]
            collisions = (signatures[short] == signatures[short, row, None]).sum(axis=0)
            candidates = np.flatnonzero(
                (collisions > 0) & is_probed & (groups != groups[row])
            )
            matches = collisions[candidates] + (
                signatures[np.ix_(long, candidates)] == signatures[long, row, None]
            ).sum(axis=0)
            in_probe_set[shingle_ids[row]] = True
            for candidate in candidates[
                np.argsort(-matches)[: np.count_nonzero(matches >= min_matches)]
            ].tolist():
                if groups[candidate] == groups[row]:
                    continue
                overlap = np.count_nonzero(in_probe_set[shingle_ids[candidate]])
                if threshold_den * overlap >= threshold_num * (
                    sizes[row] + sizes[candidate] - overlap
                ):
                    min_group, max_group = sorted((groups[row], groups[candidate]))
                    groups[groups == max_group] = min_group
            in_probe_set[shingle_ids[row]] = False
        is_merged = is_first_occurrence(initial_groups) & (initial_groups != groups)
        return pa.table({"a": initial_groups[is_merged], "b": groups[is_merged]})
