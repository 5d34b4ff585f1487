"""Substring deduplication: remove passages that occur in an earlier document, doubling the match length per level.

A window can be a duplicate only if all its n-grams are. Each window is first represented by its *anchor* (minimizer):
the quarter-length n-gram with the smallest hash. Identical windows select identical anchors, and adjacent windows
usually share one, so a single row represents a whole *run* of windows with no false negatives. At each level:

* runs whose anchor occurs in no other document are pruned;
* runs that occur in full in an earlier document are confirmed: all their windows are duplicates;
* the anchors of the remaining runs are doubled in length.

The search stops when no runs remain, at the latest when anchors span the full window. Per-key aggregates are
materialized before being joined back, which lets Spark split partitions skewed by a very common passage.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, struct

from playlake.llm.arrays import to_list_array, concat_ranges, segment_sums
from playlake.llm.documents import (
    map_texts,
    deduplicate_by_id,
    apply_text_udf,
    select_texts,
)
from playlake.llm.words import Words, make_span_hasher, split_words
from playlake.runtime.scratch import materialize, materialize_with_cleanup

_RUN_SCHEMA = (
    "anchor bigint, content bigint, doc_id bigint, first bigint, length bigint"
)
_DEDUP_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, spans array<struct<first: bigint, length: bigint>>"


def with_repeats_cut(
    documents: DataFrame, output_col: str, window: int = 50, doublings: int = 2
) -> DataFrame:
    """Add the struct column `output_col`, holding each text without the passages found in an earlier document.

    A word is removed if it is among `window` consecutive words that also occur in a document with a lower id. Words
    are split on ASCII whitespace and compared exactly; repeats within a document are kept. The struct holds the
    remaining `text` with its original spacing, the input's `n_words`, `n_removed`, and the removed `spans` in words.

    Null text is treated as empty. Texts are never truncated, and those shorter than a window are unchanged. Null
    and duplicate ids are handled by `deduplicate_by_id`, and empty input returns no rows. Other columns pass through,
    except that an existing `output_col` is replaced.
    """
    unique_docs = deduplicate_by_id(documents).drop(output_col)
    lengths = sorted({-(-window // 2**level) for level in range(doublings + 1)})
    duplicate_spans = materialize_with_cleanup(
        documents.sparkSession,
        lambda: _find_duplicate_spans(select_texts(unique_docs), lengths),
    ).toDF("doc_id", output_col)
    joined = unique_docs.join(
        duplicate_spans, unique_docs["doc_id"] == duplicate_spans["doc_id"], "left"
    ).drop(duplicate_spans["doc_id"])
    return joined.withColumn(
        output_col,
        apply_text_udf(_remove_spans, _DEDUP_RESULT_SCHEMA, "text", col(output_col)),
    )


def _find_duplicate_spans(texts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return the duplicate word spans of each document that has any. Spans may overlap."""
    window = lengths[-1]
    candidates = texts
    confirmed = []
    for level, length in enumerate(lengths):
        runs = materialize(
            map_texts(
                candidates,
                partial(_find_anchor_runs, lengths=lengths[: level + 1], window=window),
                _RUN_SCHEMA,
            )
        )
        if length < window:
            runs = materialize(
                runs.join(_shared(runs, "anchor"), "anchor", "left_semi")
            )
        with_earliest = runs.join(
            _shared(runs, "anchor", "content"), ["anchor", "content"], "left"
        )
        is_duplicate = coalesce(col("earliest") < col("doc_id"), lit(False))
        runs = materialize(
            with_earliest.select(
                "doc_id", "first", "length", is_duplicate.alias("is_repeat")
            )
        )
        confirmed.append(runs.filter("is_repeat"))

        unresolved = runs.filter(~col("is_repeat"))
        if length == window or unresolved.isEmpty():
            break
        candidate_runs = unresolved.groupBy("doc_id").agg(
            _collect_runs(col("length")).alias("alive")
        )
        candidates = materialize(
            candidates.select("doc_id", "text").join(candidate_runs, "doc_id")
        )
    return (
        reduce(DataFrame.union, confirmed)
        .groupBy("doc_id")
        .agg(_collect_runs(col("length") + window - 1).alias("spans"))
    )


def _shared(runs: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur in multiple documents, each with its lowest document id as `earliest`."""
    id_ranges = runs.groupBy(*keys).agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    return materialize(id_ranges.filter(col("earliest") < col("latest")).drop("latest"))


def _collect_runs(length: Column) -> Column:
    """Collect a document's runs into a list, whose size is bounded by the text length."""
    return collect_list(struct("first", length.alias("length")))


def _find_anchor_runs(
    batch: pa.RecordBatch, lengths: Sequence[int], window: int
) -> dict:
    """Return runs of candidate windows sharing an anchor of `lengths[-1]` words, with anchor and content hashes."""
    words = split_words(batch["text"])
    hashes = words.hashes()
    hash_spans = make_span_hasher(hashes)
    if "alive" in batch.column_names:
        starts = np.sort(concat_ranges(*_flatten_spans(batch["alive"], words)))
    else:
        starts = np.flatnonzero(words.remaining() >= window)

    ngram_hashes = hash_spans(np.arange(len(hashes) - lengths[0] + 1), lengths[0])
    anchors = _sliding_argmin(ngram_hashes, window - lengths[0] + 1)[starts]
    for shorter, longer in pairwise(lengths):
        can_extend_right = anchors + longer <= starts + window
        anchors = np.where(
            can_extend_right, anchors, np.maximum(starts, anchors + shorter - longer)
        )

    run_offsets = np.flatnonzero(
        (np.diff(anchors, prepend=-1) != 0) | (np.diff(starts, prepend=-1) != 1)
    )
    run_starts = starts[run_offsets]
    run_lengths = np.diff(run_offsets, append=len(starts))
    rows = np.searchsorted(words.bounds, run_starts, side="right") - 1
    return {
        "anchor": hash_spans(anchors[run_offsets], lengths[-1]).view(np.int64),
        "content": make_span_hasher(hashes, seed=1)(
            run_starts, run_lengths + window - 1
        ).view(np.int64),
        "doc_id": batch["doc_id"].take(rows),
        "first": run_starts - words.bounds[rows],
        "length": run_lengths,
    }


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of `width` hashes, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _flatten_spans(
    span_lists: pa.ListArray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-text span lists into batch-relative start word indices and lengths."""
    starts, lengths = (field.to_numpy() for field in span_lists.flatten().flatten())
    return (
        starts
        + np.repeat(
            words.bounds[:-1], span_lists.value_lengths().fill_null(0).to_numpy()
        ),
        lengths,
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> dict:
    words = split_words(texts)
    starts, lengths = _flatten_spans(spans, words)
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    is_new_span = (np.diff(rows, prepend=-1) > 0) | (starts > np.roll(ends, 1))
    rows = rows[is_new_span]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))

    # Remove each span together with its trailing whitespace.
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.offsets[rows + 1] - 1
    )
    removed_ranges = np.column_stack([words.starts[starts], byte_ends])
    cleaned_texts = []
    for (text_start, next_text_start), (first_span, end_span) in zip(
        pairwise(words.offsets), pairwise(span_offsets)
    ):
        boundaries = [
            text_start,
            *removed_ranges[first_span:end_span].ravel(),
            next_text_start - 1,
        ]
        cleaned_texts.append(
            b"".join(words.data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2]))
        )
    merged_spans = pa.StructArray.from_arrays(
        [starts - words.bounds[rows], ends - starts], ["first", "length"]
    )
    return {
        "text": pa.array(cleaned_texts, pa.string()),
        "n_words": words.counts(),
        "n_removed": segment_sums(ends - starts, span_offsets),
        "spans": to_list_array(merged_spans, span_offsets),
    }
