"""Vectorised word tokenisation and 64-bit hashing for a batch of texts, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from playlake.llm.arrays import lengths_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The odd constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIXER = 0xBF58476D1CE4E5B9
_SECOND_MIXER = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MIXER
    values = (values ^ (values >> 27)) * _SECOND_MIXER
    return values ^ (values >> 31)


def tag_hashes(hashes: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Salt hashes with small integer tags, so that equal hashes with different tags no longer match."""
    return hashes + tags.astype(np.uint64) * _GOLDEN


@dataclass(frozen=True)
class Words:
    """Tokenised texts in a single buffer, each followed by a space. Word indices are global to the batch."""

    data: bytes
    offsets: np.ndarray
    """Byte offset of each text, plus a final end offset."""
    starts: np.ndarray
    """Byte offset of each word."""
    sizes: np.ndarray
    """Length of each word in bytes."""
    bounds: np.ndarray
    """Index of each text's first word, followed by the total word count."""

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.starts))

    def count_bytes(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes of each text that are in `byte_values`, which must not include the space character."""
        return np.add.reduceat(
            _byte_mask(self.data, byte_values), self.offsets[:-1], dtype=np.int64
        )

    def hashes(self) -> np.ndarray:
        """Hash each word in full, in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_blocks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            return mix64(
                tag_hashes(
                    blocks[starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)],
                    bytes_left,
                )
            )

        hashes = hash_blocks(self.starts, self.sizes)
        long_words = np.flatnonzero(self.sizes > 8)
        num_tail_blocks = (self.sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, num_tail_blocks)
        block_offsets = 8 * concat_ranges(1, num_tail_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_idx] + block_offsets, self.sizes[word_idx] - block_offsets
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(num_tail_blocks)[:-1]
        )
        return hashes


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split non-null texts into words on ASCII `separators`, which must include the space character."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = b" ".join([*encoded, b" " * 8])
    offsets = lengths_to_offsets(
        np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
    )
    edges = np.flatnonzero(np.diff(_byte_mask(data, separators), prepend=True))
    starts = edges[::2].copy()
    return Words(
        data, offsets, starts, edges[1::2] - starts, np.searchsorted(starts, offsets)
    )


def make_span_hasher(
    hashes: np.ndarray, seed: int = 0
) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """Return a function that computes rolling hashes of word spans from their starts and lengths, in O(1) per span."""
    base = (_GOLDEN + 8 * seed * _FIRST_MIXER) % 2**64
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), base, np.uint64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(len(hashes), pow(base, -1, 2**64), np.uint64))
    return lambda starts, lengths: mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def _byte_mask(data: bytes, byte_values: bytes) -> np.ndarray:
    table = bytearray(256)
    for byte in byte_values:
        table[byte] = 1
    return np.frombuffer(data.translate(table), np.bool_)
