"""NumPy helpers for ragged arrays, stored as a flat array of values plus offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + lengths[i])`. A scalar start applies to every range."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list of integers or booleans."""
    return np.diff(lengths_to_offsets(values)[offsets])


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    array = values if isinstance(values, pa.Array) else pa.array(values)
    return array.dictionary_encode().indices.to_numpy().astype(np.int64)


def is_first_occurrence(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each value."""
    return np.diff(np.maximum.accumulate(factorize(values)), prepend=-1) > 0


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
