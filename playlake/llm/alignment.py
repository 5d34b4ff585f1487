"""Longest common subsequence (LCS) of word sequences, using the bit-vector algorithm of Crochemore et al. (2001)."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from functools import lru_cache
from itertools import repeat


def lcs_prefix_lengths(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> list[int]:
    """Return a list whose entry n is the LCS length of `pattern` and the first n words of `text`."""
    full_mask = unmatched = (1 << len(pattern)) - 1
    lengths = [0]
    for mask in _get_match_masks(pattern, text):
        if matched := unmatched & mask:
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
        lengths.append(len(pattern) - unmatched.bit_count())
    return lengths


def lcs_length(pattern: Sequence[Hashable], text: Sequence[Hashable]) -> int:
    """Return the LCS length of `pattern` and `text`, equal to the last entry of `lcs_prefix_lengths`."""
    return _bit_parallel_lcs_length(_get_match_masks(pattern, text), len(pattern))


def best_alignment(
    pattern: Sequence[Hashable], text: Sequence[Hashable], window_size: int
) -> tuple[int, int, int]:
    """Find the maximum LCS length between `pattern` and any window of `window_size` consecutive words in `text`.

    Returns that length and the start (inclusive) and end (exclusive) indices of the matching span in `text`.
    """
    masks = _get_match_masks(pattern, text)
    best_length = 0
    best_start = 0
    upper_bound = _bit_parallel_lcs_length(masks, len(pattern))
    for start in (start for start, mask in enumerate(masks) if mask):
        if (
            length := _bit_parallel_lcs_length(
                masks[start : start + window_size], len(pattern)
            )
        ) > best_length:
            best_length, best_start = length, start
        if best_length == upper_bound or start + window_size >= len(text):
            break
    end = best_start + lcs_prefix_lengths(
        pattern, text[best_start : best_start + window_size]
    ).index(best_length)
    return (
        best_length,
        end
        - lcs_prefix_lengths(pattern[::-1], text[best_start:end][::-1]).index(
            best_length
        ),
        end,
    )


def _get_match_masks(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> list[int]:
    """Return, for each word in `text`, a bitmask of the positions where it occurs in `pattern`."""
    return list(map(_build_word_masks(tuple(pattern)).get, text, repeat(0)))


@lru_cache(maxsize=512)
def _build_word_masks(pattern: tuple[Hashable, ...]) -> dict[Hashable, int]:
    masks: dict[Hashable, int] = {}
    for position, word in enumerate(pattern):
        masks[word] = masks.get(word, 0) | 1 << position
    return masks


def _bit_parallel_lcs_length(masks: Sequence[int], pattern_length: int) -> int:
    full_mask = unmatched = (1 << pattern_length) - 1
    for mask in filter(None, masks):
        matched = unmatched & mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return pattern_length - unmatched.bit_count()
