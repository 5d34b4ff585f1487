"""Compute TF-IDF passage vectors and their latent semantic space using a distributed randomized SVD.

Passages are sliding windows of 32 words with a stride of 16. A passage's terms are its distinct unigrams and bigrams,
hashed into a fixed number of buckets. The SVD uses the Nystrom method from Halko, Martinsson and Tropp (2011): each
task multiplies its passages by a thin test matrix, and only the sum of those products is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from playlake.llm.arrays import concat_ranges
from playlake.llm.documents import chunk_batches
from playlake.llm.sums import sum_over_partitions
from playlake.llm.words import NOT_ALPHANUMERIC, mix64, split_words

PASSAGE_WORDS, PASSAGE_STEP = 32, 16

# Bucket 0 is reserved for padding.
_TERM_BITS = 20
TERM_BUCKETS = 2**_TERM_BITS + 1

_OVERSAMPLING = 8

# Sparse entries per block, sized so the gathered dense rows stay in the CPU cache until they are summed.
_CACHE_BLOCK_ENTRIES = 768


@dataclass(frozen=True)
class Passages:
    """Passages from a chunk of texts, tokenized into lowercase alphanumeric words."""

    words: np.ndarray
    """Word hashes of all texts, concatenated in order."""
    bounds: np.ndarray
    texts: np.ndarray
    """Index of each passage's source text."""
    offsets: np.ndarray
    """Word offset of each passage within its source text."""
    terms: np.ndarray
    """One zero-padded row of distinct term buckets per passage."""

    def words_of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.words[self.bounds[text_index] : self.bounds[text_index + 1]]


def split_passages(texts: pa.Array) -> Passages:
    """Split each text into overlapping passages that cover it fully. Texts with no words produce no passages."""
    words = split_words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)
    hashes, counts = words.hashes(), words.counts()
    num_passages = (counts > 0) * (
        1 + np.maximum(0, -((PASSAGE_WORDS - counts) // PASSAGE_STEP))
    )
    text_indices = np.repeat(np.arange(len(counts)), num_passages)
    offsets = PASSAGE_STEP * concat_ranges(0, num_passages)
    starts = words.bounds[text_indices] + offsets
    remaining_words = counts[text_indices] - offsets
    short_rows = np.flatnonzero(remaining_words < PASSAGE_WORDS)

    def gather_passage_terms(extra_words: int, buckets: np.ndarray) -> np.ndarray:
        width = PASSAGE_WORDS - extra_words
        rows = sliding_window_view(np.pad(buckets, (0, PASSAGE_WORDS)), width)[starts]
        rows[short_rows] *= (
            np.arange(width) < (remaining_words[short_rows] - extra_words)[:, None]
        )
        return rows

    terms = np.hstack(
        [
            gather_passage_terms(i, buckets)
            for i, buckets in enumerate(_compute_term_buckets(hashes))
        ]
    )
    terms.sort(axis=1)
    is_first_occurrence = terms != np.roll(terms, 1)
    is_first_occurrence[:, 0] = True
    terms *= is_first_occurrence
    return Passages(hashes, words.bounds, text_indices, offsets, terms)


def _compute_term_buckets(words: np.ndarray) -> list[np.ndarray]:
    """Return the hash buckets of the unigram and the bigram starting at each word."""
    return [
        (ngrams >> 64 - _TERM_BITS).astype(np.int32) + 1
        for ngrams in (words, mix64(3 * words + np.roll(words, -1)))
    ]


def get_word_weights(weights: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Look up each word hash in the per-bucket `weights`."""
    return weights[_compute_term_buckets(words)[0]]


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each bucket's smoothed IDF weight from the number of passages in `texts` that contain it."""

    def count_partition_terms(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(TERM_BUCKETS, np.int64)
        num_passages = 0
        for chunk in chunk_batches(batches):
            terms = split_passages(chunk["text"]).terms
            np.add.at(counts, terms.ravel(), 1)
            num_passages += len(terms)
        counts[0] = num_passages
        return counts

    counts = sum_over_partitions(
        texts, count_partition_terms, TERM_BUCKETS, single_precision=True
    )
    return np.append(0, 1 + np.log((1 + counts[0]) / (1 + counts[1:]))).astype(
        np.float32
    )


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, dense: np.ndarray, num_rows: int) -> np.ndarray:
        """Multiply by a dense matrix, returning a product with `num_rows` rows."""
        product = np.zeros((num_rows, dense.shape[1]), np.float32)
        self.add_product(dense, product)
        return product

    def add_product(self, dense: np.ndarray, out: np.ndarray) -> None:
        """Add the product with a dense matrix to `out` in place, batching rows with the same number of entries."""
        starts = np.flatnonzero(np.diff(self.rows, prepend=-1))
        lengths = np.diff(starts, append=len(self.rows))
        for length in np.unique(lengths).tolist():
            entries = starts[lengths == length, None] + np.arange(length)
            rows = self.rows[entries[:, 0]]
            columns = self.columns[entries]
            values = self.values[entries][:, None]
            step = 1 + _CACHE_BLOCK_ENTRIES // (length + 2)
            multiply = np.matmul if length > 1 else np.multiply
            for start in range(0, len(entries), step):
                block = slice(start, start + step)
                out[rows[block]] += multiply(
                    values[block], dense.take(columns[block], axis=0)
                )[:, 0]

    def transposed(self) -> SparseRows:
        """Return the transpose."""
        order = np.argsort(self.columns)
        return SparseRows(self.columns[order], self.rows[order], self.values[order])


@dataclass(frozen=True)
class TfidfSpace:
    """A space of TF-IDF vectors that are L2-normalized and then restricted to a vocabulary."""

    weights: np.ndarray
    columns: np.ndarray
    """Vocabulary index of each bucket, or -1 if it is out of vocabulary."""
    size: int

    @classmethod
    def telling(cls, queries: Passages, weights: np.ndarray) -> TfidfSpace:
        """Build the space from the query terms only, since no other term contributes to a dot product with a query."""
        vocabulary = np.setdiff1d(queries.terms, 0)
        columns = np.full(TERM_BUCKETS, -1, np.int32)
        columns[vocabulary] = np.arange(len(vocabulary))
        return cls(weights, columns, len(vocabulary))

    def vectors(self, passages: Passages) -> SparseRows:
        """Return a sparse TF-IDF matrix with one row per passage."""
        weights = self._signed_weights.take(passages.terms)
        norms = np.sqrt(np.einsum("ij,ij->i", weights, weights))
        entries = np.flatnonzero(~np.signbit(weights))
        rows = entries // weights.shape[1]
        return SparseRows(
            rows,
            self.columns.take(passages.terms.take(entries)),
            weights.take(entries) / norms[rows],
        )

    @cached_property
    def _signed_weights(self) -> np.ndarray:
        """Weights negated for out-of-vocabulary buckets, so most terms need one large-table lookup instead of two."""
        return np.where(self.columns >= 0, self.weights, -self.weights)


def compute_latent_basis(
    texts: DataFrame,
    queries: Passages,
    space: TfidfSpace,
    rank: int,
    passes: int = 1,
    seed: int = 0,
) -> np.ndarray:
    """Return up to `rank` leading right singular vectors, as columns, of the stacked corpus and query passages.

    The corpus is scaled down to the weight of the queries, which it would otherwise dominate. The test matrix is a
    random linear combination of the queries, and each of the `passes` over the corpus is one power iteration step.
    """
    query_vectors = space.vectors(queries)
    num_queries = len(queries.terms)
    coefficients = np.random.default_rng(seed).normal(
        size=(num_queries, min(rank + _OVERSAMPLING, num_queries))
    )
    sketch = query_vectors.transposed().times(
        coefficients.astype(np.float32), space.size
    )
    for _ in range(passes):
        test_matrix = np.ascontiguousarray(np.linalg.qr(sketch).Q, np.float32)
        corpus_sketch, squared_norm = _compute_gram_product(texts, space, test_matrix)
        scale = min(
            1.0, np.square(query_vectors.values).sum() / max(squared_norm, 1e-9)
        )
        sketch = (
            query_vectors.transposed().times(
                query_vectors.times(test_matrix, num_queries), space.size
            )
            + scale * corpus_sketch
        )
    eigvals, eigvecs = np.linalg.eigh(test_matrix.T @ sketch)
    is_significant = eigvals > 1e-5 * eigvals[-1]
    basis = np.linalg.svd(
        sketch @ (eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant])),
        full_matrices=False,
    ).U
    return np.ascontiguousarray(basis[:, :rank], np.float32)


def _compute_gram_product(
    texts: DataFrame, space: TfidfSpace, test_matrix: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return `A.T @ A @ test_matrix` and the squared Frobenius norm of A, the TF-IDF matrix of all passages."""

    def compute_partition_product(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        product = np.zeros_like(test_matrix)
        squared_norm = 0.0
        for chunk in chunk_batches(batches):
            passages = split_passages(chunk["text"])
            vectors = space.vectors(passages)
            vectors.transposed().add_product(
                vectors.times(test_matrix, len(passages.terms)), product
            )
            squared_norm += float(np.square(vectors.values).sum())
        return np.append(product, squared_norm)

    total = sum_over_partitions(
        texts, compute_partition_product, test_matrix.size + 1, single_precision=True
    )
    return total[:-1].reshape(test_matrix.shape).astype(np.float64), float(total[-1])
