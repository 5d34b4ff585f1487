"""Subword tokenization that encodes any word, including unseen ones, with a fixed vocabulary.

Words are split on ASCII whitespace, with A to Z lowercased. A frequent word is a single token. Any other word, with
its trailing space, is split into pieces by greedy longest-prefix matching. Every byte is a piece (byte fallback), so
no unknown token is needed and distinct words have distinct encodings.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, octet_length

from playlake.llm.arrays import parent_indices, concat_ranges
from playlake.llm.documents import map_texts, chunk_batches
from playlake.llm.sums import sum_over_partitions
from playlake.llm.words import WHITE_SPACE, Words, split_words
from playlake.runtime.scratch import scratch_scope, materialize

BYTE_TOKENS = 256

# A multi-byte piece's key packs its bytes, with a marker bit above them that encodes the length.
_PIECE_LENGTHS = np.arange(2, 6)
_LENGTH_MARKER_BITS = 1 << 8 * _PIECE_LENGTHS

# Longer words are split into chunks of this size and encoded in parallel, so they take no more steps than short ones.
_CHUNK_BYTES = 32

_COUNT_BATCH_BYTES = 2**22

_WHITESPACE_TO_SPACE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))


@dataclass(frozen=True)
class SubwordVocabulary:
    """The vocabulary learned by `learn_subwords`."""

    pieces: pa.Array
    """Keys of the multi-byte pieces."""
    words: pa.Array
    """Hashes of the words encoded as a single token."""
    tokens: np.ndarray
    """Token id of each vocabulary entry: bytes first, then pieces, then words."""

    def spell(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize non-null texts, returning flattened token ids and per-text offsets with a final end offset."""
        return self.spell_words(split_words(pc.ascii_lower(texts)))

    def spell_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize texts that are already lowercased and split, with the same output as `spell`."""
        word_indices = _lookup_indices(words.hashes(), self.words)
        data = np.frombuffer(words.data.translate(_WHITESPACE_TO_SPACE), np.uint8)
        entries = np.full(len(data), -1, np.int32)
        entries[words.starts] = BYTE_TOKENS + len(self.pieces) + word_indices
        starts, remaining = _chunk_words(words, np.flatnonzero(word_indices < 0))
        while len(starts):
            entries[starts], size = self._longest_pieces(data, starts, remaining)
            unfinished = np.flatnonzero(remaining > size)
            starts = (starts + size)[unfinished]
            remaining = (remaining - size)[unfinished]
        token_starts = np.flatnonzero(entries >= 0)
        return self.tokens.take(entries[token_starts]), np.searchsorted(
            token_starts, words.offsets
        )

    def _longest_pieces(
        self, data: np.ndarray, starts: np.ndarray, remaining: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary entry and size of the longest piece at each start that fits in `remaining` bytes."""
        children, entries, sizes = self._prefix_tree
        nodes = data.take(starts).astype(np.int32)
        deepest_nodes, active = nodes.copy(), np.arange(len(starts))
        for length in _PIECE_LENGTHS.tolist():
            nodes = children.take(nodes * BYTE_TOKENS + data[length - 1 :].take(starts))
            matched = np.flatnonzero((nodes > 0) & (remaining >= length))
            nodes, active, starts, remaining = (
                values.take(matched) for values in (nodes, active, starts, remaining)
            )
            deepest_nodes[active] = nodes
        return entries.take(deepest_nodes), sizes.take(deepest_nodes)

    @cached_property
    def _prefix_tree(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A trie of pieces: each node's children by byte (0 if absent), and the entry and size of its longest match."""
        piece_bytes = [
            key.to_bytes(8, "little")[: key.bit_length() // 8]
            for key in self.pieces.to_pylist()
        ]
        entry_by_piece = {
            piece: n
            for n, piece in enumerate(
                [*(bytes([byte]) for byte in range(BYTE_TOKENS)), *piece_bytes]
            )
        }
        prefixes = dict.fromkeys(
            piece[: last + 1] for piece in entry_by_piece for last in range(len(piece))
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        children = np.zeros((len(nodes), BYTE_TOKENS), np.int32)
        longest_matches = []
        for prefix, node in nodes.items():
            longest_matches.append(
                (entry_by_piece[prefix], len(prefix))
                if prefix in entry_by_piece
                else longest_matches[nodes[prefix[:-1]]]
            )
            if len(prefix) > 1:
                children[nodes[prefix[:-1]], prefix[-1]] = node
        return children, *np.array(longest_matches).T.copy()

    def _token_counts(self, batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        """Count token occurrences, weighting each `text` by its frequency `n`."""
        counts = np.zeros(len(self.tokens))
        for batch in chunk_batches(batches):
            tokens, offsets = self.spell(batch["text"])
            counts += np.bincount(
                tokens, batch["n"].to_numpy()[parent_indices(offsets)], len(counts)
            )
        return counts


def learn_subwords(
    texts: DataFrame, max_words: int, pieces: int
) -> tuple[SubwordVocabulary, np.ndarray]:
    """Learn a vocabulary of all bytes, the top `max_words` words in `texts`, and the top `pieces` pieces of the rest.

    Also returns each token's frequency in the texts. Token ids are assigned in descending order of frequency.
    """
    with scratch_scope(texts.sparkSession):
        word_counts = materialize(
            _sum_counts(
                map_texts(
                    texts, _count_words, "text string, n bigint", _COUNT_BATCH_BYTES
                )
            )
        )
        top_words = _most_frequent(
            word_counts.filter(octet_length("text") <= _CHUNK_BYTES), max_words
        )
        top_word_hashes = pa.array(split_words(top_words).hashes())
        piece_counts = map_texts(
            word_counts,
            lambda batch: _count_pieces(batch, top_word_hashes),
            "key bigint, n bigint",
        )
        piece_keys = _most_frequent(_sum_counts(piece_counts), pieces)
        vocabulary = SubwordVocabulary(
            piece_keys,
            top_word_hashes,
            np.arange(BYTE_TOKENS + len(piece_keys) + len(top_word_hashes)),
        )
        counts = sum_over_partitions(
            word_counts, vocabulary._token_counts, len(vocabulary.tokens)
        )
    order = np.argsort(-counts, kind="stable")
    return replace(vocabulary, tokens=np.argsort(order)), counts[order]


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(counts.columns[0]).agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, size: int) -> pa.Array:
    return (
        counts.orderBy(desc("n"), counts.columns[0])
        .limit(size)
        .toArrow()
        .column(0)
        .combine_chunks()
    )


def _count_words(batch: pa.RecordBatch) -> dict:
    word_counts = pc.value_counts(
        pc.ascii_split_whitespace(pc.ascii_lower(batch["text"])).flatten()
    )
    word_counts = word_counts.filter(pc.not_equal(word_counts.field("values"), ""))
    return {"text": word_counts.field("values"), "n": word_counts.field("counts")}


def _count_pieces(counted: pa.RecordBatch, top_word_hashes: pa.Array) -> dict:
    """Count candidate pieces, weighted by word frequency, in the `counted` words that are not in `top_word_hashes`."""
    words = split_words(counted["text"])
    oov_indices = np.flatnonzero(_lookup_indices(words.hashes(), top_word_hashes) < 0)
    sizes = words.sizes[oov_indices] + 1
    fits = np.repeat(sizes, sizes) - concat_ranges(0, sizes) >= _PIECE_LENGTHS[:, None]
    keys = pa.array(
        _piece_keys(
            _byte_windows(words)[concat_ranges(words.starts[oov_indices], sizes)]
        )[fits]
    ).dictionary_encode()
    counts = np.broadcast_to(
        np.repeat(counted["n"].to_numpy()[oov_indices], sizes), fits.shape
    )[fits]
    return {
        "key": keys.dictionary,
        "n": np.bincount(keys.indices.to_numpy(), counts).astype(np.int64),
    }


def _chunk_words(words: Words, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split the words at `indices`, including trailing spaces, into chunks and return their byte offsets and sizes."""
    sizes = words.sizes[indices] + 1
    chunk_counts = -(-sizes // _CHUNK_BYTES)
    chunk_offsets = _CHUNK_BYTES * concat_ranges(0, chunk_counts)
    remaining = np.repeat(sizes, chunk_counts) - chunk_offsets
    return np.repeat(words.starts[indices], chunk_counts) + chunk_offsets, np.minimum(
        remaining, _CHUNK_BYTES
    )


def _byte_windows(words: Words) -> np.ndarray:
    """Return the 8-byte window at each byte offset as an integer, with whitespace normalized to spaces."""
    return np.ndarray(
        len(words.data) - 7,
        "<i8",
        words.data.translate(_WHITESPACE_TO_SPACE),
        strides=(1,),
    )


def _piece_keys(windows: np.ndarray) -> np.ndarray:
    """Return the key of the piece at the start of each byte window, with one row per piece length."""
    return windows & _LENGTH_MARKER_BITS[:, None] - 1 | _LENGTH_MARKER_BITS[:, None]


def _lookup_indices(values: np.ndarray, value_set: pa.Array) -> np.ndarray:
    return (
        pc.index_in(values.ravel(), value_set)
        .fill_null(-1)
        .to_numpy()
        .reshape(values.shape)
    )
