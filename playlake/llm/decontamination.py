"""Detect copied or paraphrased benchmark items in a corpus using latent semantic retrieval.

Every corpus passage is compared with the benchmark passages by cosine similarity in a latent space. A paraphrase
that keeps only an item's common words can have any similarity, so windows with enough word overlap are also
candidates. The document region around each candidate is then aligned with the full item. The benchmark is split into
size-bounded blocks, each with its own latent space, and shipped to the tasks, so the search does not shuffle the corpus.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from playlake.llm.alignment import best_alignment, lcs_length
from playlake.llm.documents import (
    map_texts,
    deduplicate_by_id,
    sanitize_text,
    select_texts,
)
from playlake.llm.latent_space import (
    PASSAGE_STEP,
    PASSAGE_WORDS,
    Passages,
    TfidfSpace,
    split_passages,
    compute_idf,
    compute_latent_basis,
    get_word_weights,
)
from playlake.llm.quotations import QuotationIndex
from playlake.llm.word_index import Pattern, WordIndex
from playlake.runtime.scratch import materialize, materialize_with_cleanup
from playlake.runtime.sizing import FIELD_BYTES

log = logging.getLogger(__name__)

_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
    }
)

# Number of passages scored against a block at a time, which bounds the size of the similarity matrix.
_SEARCH_BATCH_ROWS = 2048


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for candidate retrieval and leak verification.

    *Overlap* is the fraction of an item's words that appear in order within a window of `stretch` times its length.
    An item has leaked if the overlap reaches `min_overlap`, if it reaches `min_overlap_with_answer` and the answer
    appears verbatim, or if `verbatim_words` consecutive words match. Leaks are detected even if no passage reaches
    `min_cosine`.
    """

    rank: int = 128
    min_cosine: float = 0.2
    stretch: float = 1.5
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    verbatim_words: int = 13
    closing_words: int = 4
    """Number of trailing words used as the answer when an item has none."""
    min_item_words: int = 8
    """Shorter items could partially match by chance, so they must match in full, with the answer (if any) nearby."""
    block_bytes: int = 2**17
    """Approximate size of each benchmark block that is collected to the driver and searched for."""


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document and `benchmark` item (item_id, text, optional answer) that leaked into it.

    Each row describes the best match: `doc_id`, `item_id`, `cosine`, `overlap`, `has_answer`, and the zero-based
    `first_word` and `last_word`. Ties go to the earliest match. Case and ASCII punctuation are ignored.

    Null and empty texts in either table never match, and long texts are not truncated. Null and duplicate document
    IDs are handled by `deduplicate_by_id`. Duplicate items count once, and items without an ID are reported with a
    null `item_id`. The result is empty if either table is empty. Only items with no words are skipped; their count
    is logged as a warning.
    """
    texts = select_texts(deduplicate_by_id(documents))
    answer = sanitize_text("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("bigint"),
        sanitize_text("text").alias("text"),
        answer.alias("answer"),
    )
    return materialize_with_cleanup(
        documents.sparkSession, lambda: _search_leaks(texts, items, rules)
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Deduplicate documents by ID and drop those flagged by `find_leaks`, preserving all columns."""
    deduplicated = deduplicate_by_id(documents)
    leaks = find_leaks(documents, benchmark, rules)
    return deduplicated.join(
        leaks, deduplicated["doc_id"] == leaks["doc_id"], "left_anti"
    )


def _search_leaks(texts: DataFrame, items: DataFrame, rules: LeakRules) -> DataFrame:
    total_bytes = (
        items.agg(
            F.sum(octet_length("text") + octet_length("answer") + FIELD_BYTES)
        ).first()[0]
        or 0
    )
    num_blocks = math.ceil(total_bytes / rules.block_bytes)
    weights = compute_idf(texts)
    leaks = texts.sparkSession.createDataFrame(_LEAK_SCHEMA.empty_table())
    num_empty_items = 0
    for block_id in range(num_blocks):
        block = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id)
            .distinct()
            .toArrow()
        )
        block = block.sort_by([(name, "ascending") for name in block.column_names])
        lengths = np.diff(_split_column_passages(block, "text").bounds)
        num_empty_items += np.count_nonzero(lengths == 0)
        block, is_short = (
            block.filter(lengths > 0),
            lengths[lengths > 0] < rules.min_item_words,
        )
        if not is_short.all():
            searcher = _LeakSearcher.prepare(
                texts, block.filter(~is_short), weights, rules
            )
            leaks = leaks.union(
                materialize(map_texts(texts, searcher.leaks, leaks.schema))
            )
        if is_short.any():
            leaks = leaks.union(
                materialize(
                    map_texts(
                        texts,
                        _build_exact_matcher(block.filter(is_short)),
                        leaks.schema,
                    )
                )
            )
    if num_empty_items:
        log.warning(
            "%d benchmark items have no words and were not searched for",
            num_empty_items,
        )
    return leaks


def _build_exact_matcher(block: pa.Table) -> Callable[[pa.RecordBatch], dict]:
    """Build a function that finds exact matches of the block's items in a chunk of documents."""
    item_ids = block["item_id"].to_pylist()
    quotation_index = QuotationIndex.of(
        block["text"].combine_chunks(), block["answer"].combine_chunks(), PASSAGE_WORDS
    )

    def find_exact_matches(chunk: pa.RecordBatch) -> dict:
        doc_ids = chunk["doc_id"].to_pylist()
        matches = quotation_index.find(chunk["text"])
        return _rows_to_columns(
            [
                (doc_ids[doc], item_ids[item], 1.0, 1.0, True, *span)
                for doc, item, *span in matches
            ]
        )

    return find_exact_matches


def _rows_to_columns(rows: list[tuple]) -> dict:
    return {
        field.name: pa.array([row[i] for row in rows], field.type)
        for i, field in enumerate(_LEAK_SCHEMA)
    }


def _split_column_passages(block: pa.Table, column: str) -> Passages:
    return split_passages(block[column].combine_chunks())


def _build_candidate_patterns(items: Passages, rules: LeakRules) -> Iterator[Pattern]:
    """Yield search patterns for each item, such that every leak matches at least one."""
    # Any verbatim match fully contains one of the item's consecutive segments of half that length.
    min_overlap = min(rules.min_overlap, rules.min_overlap_with_answer)
    segment_len = (rules.verbatim_words + 1) // 2
    for item, words in enumerate(np.split(items.words, items.bounds[1:-1])):
        yield Pattern(
            item,
            words,
            math.floor(min_overlap * len(words)),
            round(rules.stretch * len(words)),
        )
        for start in range(0, len(words) - segment_len + 1, segment_len):
            yield Pattern(
                item, words[start : start + segment_len], segment_len, segment_len
            )


@dataclass(frozen=True)
class _LeakSearcher:
    """Searches documents for the items in one benchmark block."""

    item_ids: list[int | None]
    items: Passages
    answers: Passages
    space: TfidfSpace
    basis: np.ndarray
    probes: np.ndarray
    """One query vector per item passage. Its dot product with a latent passage estimates their cosine similarity."""
    index: WordIndex
    rules: LeakRules

    @classmethod
    def prepare(
        cls, texts: DataFrame, block: pa.Table, weights: np.ndarray, rules: LeakRules
    ) -> _LeakSearcher:
        items = _split_column_passages(block, "text")
        space = TfidfSpace.telling(items, weights)
        basis = compute_latent_basis(texts, items, space, rules.rank)
        latent = space.vectors(items).times(basis, len(items.terms))
        # Projection shrinks vector norms, so rescale to make an exact copy of a passage score 1.
        probes = latent / np.maximum(np.square(latent).sum(axis=1, keepdims=True), 1e-6)
        index = WordIndex.of(
            list(_build_candidate_patterns(items, rules)),
            partial(get_word_weights, weights),
        )
        return cls(
            block["item_id"].to_pylist(),
            items,
            _split_column_passages(block, "answer"),
            space,
            basis,
            probes,
            index,
            rules,
        )

    def leaks(self, chunk: pa.RecordBatch) -> dict:
        passages = split_passages(chunk["text"])
        doc_ids = chunk["doc_id"].to_pylist()
        rows = []
        for (doc, item), candidates in self._candidates(passages).items():
            length, words = len(self.items.words_of(item)), passages.words_of(doc)
            matches = [
                (cosine, *match)
                for start, end, cosine in _merge_candidate_regions(
                    candidates, round(self.rules.stretch * length)
                )
                if (match := self._verified(item, words[start:end].tolist(), start))
            ]
            if matches:
                rows.append(
                    (
                        doc_ids[doc],
                        self.item_ids[item],
                        *max(matches, key=lambda match: match[1]),
                    )
                )
        return _rows_to_columns(rows)

    def _candidates(
        self, passages: Passages
    ) -> dict[tuple[int, int], list[tuple[int, float]]]:
        """Map each (document, item) index pair to its candidates as (approximate start, cosine similarity)."""
        latent = self.space.vectors(passages).times(self.basis, len(passages.terms))
        # By the Cauchy-Schwarz inequality, a vector with a smaller norm cannot reach the threshold for any probe.
        min_norm = self.rules.min_cosine / np.linalg.norm(self.probes, axis=1).max()
        eligible_rows = np.flatnonzero(
            np.einsum("ij,ij->i", latent, latent) >= min_norm**2
        )
        candidates = defaultdict(list)
        for rows in np.array_split(
            eligible_rows, 1 + len(eligible_rows) // _SEARCH_BATCH_ROWS
        ):
            cosines = latent[rows] @ self.probes.T
            for row, probe in zip(
                *np.divmod(
                    np.flatnonzero(cosines >= self.rules.min_cosine), len(self.probes)
                )
            ):
                start = int(passages.offsets[rows[row]] - self.items.offsets[probe])
                cosine = min(1.0, float(cosines[row, probe]))
                candidates[passages.texts[rows[row]], self.items.texts[probe]].append(
                    (start, cosine)
                )
        for doc, item, start, cosine in self._counted_places(passages, latent):
            candidates[doc, item].append((start, cosine))
        return candidates

    def _counted_places(
        self, passages: Passages, latent: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (document, item, start, cosine) for the earliest and latest possible leak around each index hit."""
        docs, items, positions = self.index.windows(passages.words, passages.bounds)
        rows = np.searchsorted(passages.texts, docs) + np.maximum(
            positions // PASSAGE_STEP - 1, 0
        )
        starts, ends = np.searchsorted(self.items.texts, [items, items + 1])
        lengths = np.diff(self.items.bounds).tolist()

        @cache
        def get_max_cosine(row: int, start: int, end: int) -> float:
            return min(1.0, max((self.probes[start:end] @ latent[row]).tolist()))

        for doc, item, pos, row, start, end in np.column_stack(
            [docs, items, positions, rows, starts, ends]
        ).tolist():
            cosine = get_max_cosine(row, start, end)
            yield doc, item, pos - round(self.rules.stretch * lengths[item]), cosine
            yield doc, item, pos, cosine

    def _verified(
        self, item: int, region: list[int], offset: int
    ) -> tuple[float, bool, int, int] | None:
        """Return (overlap, has_answer, first_word, last_word) if the item leaked into the region, otherwise None."""
        rules = self.rules
        item_words = self.items.words_of(item).tolist()
        min_overlap = min(rules.min_overlap, rules.min_overlap_with_answer)
        region_lcs = lcs_length(item_words, region)
        if region_lcs < min(min_overlap * len(item_words), rules.verbatim_words):
            return None
        answer = (
            self.answers.words_of(item).tolist() or item_words[-rules.closing_words :]
        )
        has_answer = _has_common_ngram(answer, region, len(answer))
        threshold = min_overlap if has_answer else rules.min_overlap
        if region_lcs >= rules.verbatim_words and _has_common_ngram(
            item_words, region, rules.verbatim_words
        ):
            threshold = 0
        # The region's LCS length is an upper bound for any window in it, so most candidates can skip alignment.
        if region_lcs / len(item_words) < threshold:
            return None
        num_matched, start, end = best_alignment(
            item_words, region, round(rules.stretch * len(item_words))
        )
        if (overlap := num_matched / len(item_words)) >= threshold:
            return overlap, has_answer, offset + start, offset + end - 1
        return None


def _merge_candidate_regions(
    candidates: list[tuple[int, float]], length: int
) -> list[tuple[int, int, float]]:
    """Expand candidate starts into padded regions and merge overlaps, keeping each region's highest cosine."""
    regions: list[tuple[int, int, float]] = []
    for start, cosine in sorted(candidates):
        region_start = max(0, start - PASSAGE_WORDS)
        region_end = start + length + PASSAGE_WORDS
        if regions and region_start <= regions[-1][1]:
            region_start, _, previous_cosine = regions.pop()
            cosine = max(cosine, previous_cosine)
        regions.append((region_start, region_end, cosine))
    return regions


def _has_common_ngram(one: list[int], other: list[int], length: int) -> bool:
    def iter_ngrams(words: list[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(words[shift:] for shift in range(length)))

    return not set(iter_ngrams(one)).isdisjoint(iter_ngrams(other))
