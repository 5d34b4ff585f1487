"""Detect license text in documents using diagonal voting.

Each document's word n-grams are joined to an index of template n-grams. Every hit votes for its *diagonal*: its
position in the document minus its position in the template. An exact copy puts all votes on one diagonal, while each
inserted or deleted word shifts later votes to an adjacent one. Nearby diagonals are therefore merged, and the span
they cover is aligned with the template word by word. Only the votes are shuffled, never the full texts.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    max_by,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from playlake.llm.alignment import best_alignment
from playlake.llm.documents import deduplicate_by_id, select_texts
from playlake.llm.license_templates import TEMPLATES, Template
from playlake.runtime.scratch import materialize

# Matches a word in ASCII-lowercased text: a run of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Bounds the broadcast template index, which has up to one row per template word.
MAX_TEMPLATE_WORDS = 500_000


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_words` and `matches`, all template matches sorted by position.

    Each match has zero-based `first_word` and `last_word` positions, the `template` index, its `label`, and a
    `similarity`: the number of words the span and template share in order, divided by the length of the longer one.
    Matches may overlap.

    Null and empty texts have no words and no matches, and long texts are not truncated. Null and duplicate IDs are
    handled by `deduplicate_by_id`. Empty input produces an empty result.
    """
    template_words = [
        re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        for template in templates
    ]
    if (
        not template_words
        or not all(template_words)
        or sum(map(len, template_words)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"give templates of at least one word each, and at most {MAX_TEMPLATE_WORDS} in all"
        )
    template_index = _build_template_index(
        documents.sparkSession, templates, template_words, ngram_size
    )
    ngram_sizes = sorted({min(ngram_size, len(words)) for words in template_words})
    votes = materialize(
        _count_diagonal_votes(
            select_texts(deduplicate_by_id(documents)), template_index, ngram_sizes
        )
    )

    spans = _merge_diagonals(votes.filter(col("template").isNotNull()))
    start, best = col("start"), col("best")
    bounds = [
        (start + best["first"]).alias("first_word"),
        (start + best["end"] - 1).alias("last_word"),
    ]
    match = when(
        best.similarity >= col("needed"),
        struct(*bounds, "template", "label", "best.similarity"),
    )
    aligned = spans.withColumn("best", _align_to_template(template_words))
    matches = aligned.groupBy("doc_id").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    word_counts = votes.select("doc_id", "n_words").distinct()
    return word_counts.join(matches, "doc_id", "left").withColumn(
        "matches", coalesce("matches", array())
    )


def _build_template_index(
    spark: SparkSession,
    templates: Sequence[Template],
    template_words: Sequence[list[str]],
    ngram_size: int,
) -> DataFrame:
    """Build a lookup table with one row per template n-gram. `slack` is the number of words a match may differ by."""
    rows = [
        (template_id, template.label, float(template.similarity), words)
        for template_id, (template, words) in enumerate(zip(templates, template_words))
    ]
    length = size("words")
    width = least(size("words"), lit(ngram_size))
    ngrams = array(*[_ngram_hash(n) for n in range(1, ngram_size + 1)])
    return (
        spark.createDataFrame(
            rows, "template int, label string, needed double, words array<string>"
        )
        .withColumn("place", explode(sequence(lit(0), length - width)))
        .select(
            element_at(ngrams, width).alias("gram"),
            col("place").alias("template_place"),
            width.alias("width"),
            "template",
            "label",
            "needed",
            length.alias("length"),
            floor(length / col("needed") - length).cast("int").alias("slack"),
        )
    )


def _ngram_hash(width: int) -> Column:
    """Hash the `width` words starting at the `place` column, or return null if too few words remain."""
    pos = col("place")
    return when(
        pos + width <= size("words"),
        xxhash64(*[get("words", pos + i) for i in range(width)]),
    )


def _count_diagonal_votes(
    texts: DataFrame, template_index: DataFrame, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Count the votes on each diagonal and attach the surrounding words as context.

    Every document gets at least one row, with a null `template` if it has no hits.
    """
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    ngrams = (
        texts.select(
            "doc_id",
            regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0).alias("words"),
        )
        .withColumn(
            "place", explode(sequence(lit(0), greatest(size("words") - 1, lit(0))))
        )
        .withColumn("gram", explode(array(*map(_ngram_hash, ngram_sizes))))
    )
    pos, slack = col("place"), col("slack")
    hits = ngrams.join(broadcast(template_index), "gram", "left").filter(
        col("template").isNotNull() | (pos == 0)
    )
    diagonal = pos - col("template_place")
    context_start = greatest(diagonal - slack, lit(0))
    context = array_join(
        F.slice("words", context_start + 1, col("length") + 2 * slack), " "
    )
    group_keys = ["doc_id", "template", "label", "needed", "length", "slack"]
    return (
        hits.select(
            *group_keys,
            size("words").cast("bigint").alias("n_words"),
            diagonal.alias("diagonal"),
            context_start.alias("context_start"),
            context.alias("context"),
            "place",
            "width",
        )
        .groupBy(
            *group_keys, "n_words", "diagonal", "context_start", "context", "width"
        )
        .agg(
            count("*").alias("votes"),
            F.min(pos).alias("start"),
            F.max(pos + col("width")).alias("end"),
        )
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge consecutive diagonals that are at most `slack` apart, and return each group's candidate span."""
    diagonal_window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    starts_new_group = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "slack"
    )
    top_voted_context = max_by(
        struct("context_start", "context"), struct("votes", "diagonal")
    )
    groups = (
        votes.withColumn("is_apart", starts_new_group)
        .withColumn("run", count_if("is_apart").over(diagonal_window))
        .groupBy(
            "doc_id", "template", "run", "label", "needed", "length", "slack", "width"
        )
        .agg(
            F.sum("votes").alias("votes"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            top_voted_context.alias("strongest"),
            max_by("diagonal", struct("votes", "diagonal")).alias("diagonal"),
        )
    )
    # Prune groups with too few votes to match: each edited word removes at most `width` votes.
    candidates = groups.filter(
        col("votes") > col("length") - col("width") * (col("slack") + 1)
    )
    words = split("strongest.context", " ")
    offset = col("strongest.context_start")
    diagonal = col("diagonal")
    start = greatest(least("start", diagonal), offset)
    end = least(greatest("end", diagonal + col("length")), offset + size(words))
    span = F.slice(words, start - offset + 1, end - start)
    return candidates.select(
        "doc_id",
        "template",
        "label",
        "needed",
        start.alias("start"),
        span.alias("span"),
    )


def _align_to_template(template_words: Sequence[list[str]]) -> Column:
    """Align `span` with its template and return the best match's `first`, `end` (exclusive) and `similarity`."""

    @arrow_udf("first bigint, end bigint, similarity double")
    def align_batch(template_ids: pa.Array, spans: pa.Array) -> pa.Array:
        def align_span(words: list[str], span: list[str]) -> dict:
            num_matched, start, end = best_alignment(words, span, len(span))
            return {
                "first": start,
                "end": end,
                "similarity": num_matched / max(len(words), end - start),
            }

        result_type = pa.struct(
            {"first": pa.int64(), "end": pa.int64(), "similarity": pa.float64()}
        )
        batch_templates = (
            template_words[template_id] for template_id in template_ids.to_pylist()
        )
        return pa.array(
            map(align_span, batch_templates, spans.to_pylist()), result_type
        )

    return align_batch("template", "span")
