"""Queries that run each operator with production settings on a directory of `documents`, `labels` and `benchmark`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    struct,
    trim,
    unhex,
)

from playlake.llm.decontamination import find_leaks
from playlake.llm.documents import deduplicate_by_id, select_texts
from playlake.llm.inputs import END_OF_DOCUMENT, default_tokenizer, read_table
from playlake.llm.language_id import fit_language_profiles
from playlake.llm.license_templates import KEY_PHRASES
from playlake.llm.licenses import scan_licenses
from playlake.llm.minhash import MinHash
from playlake.llm.near_duplicates import cluster_near_duplicates
from playlake.llm.packing import tokenize_into_pieces, pack_pieces
from playlake.llm.pseudo_likelihood import train_masked_model
from playlake.llm.quality_classifier import (
    fit_quality_classifier,
    extract_quality_features,
)
from playlake.llm.quality_rules import LineRules
from playlake.llm.sharding import assign_balanced_shards, build_star_edges
from playlake.llm.substring_dedup import with_repeats_cut
from playlake.llm.text_statistics import text_statistics
from playlake.runtime.scratch import materialize

# Hard filters: the minimum word count and the maximum percentage of words in repeated n-grams.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes.

    `n_base`, `first_word`, `last_word` and `base_labels` summarize the key phrase matches and their start positions.
    `labels` covers all matching templates, and `score` is the similarity of the best match, or 0 if there is none.
    """

    def concat_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    matches = col("matches")
    base_matches = F.filter(matches, lambda match: match.template < len(KEY_PHRASES))
    return scan_licenses(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        concat_labels(base_matches).alias("base_labels"),
        concat_labels(matches).alias("labels"),
        coalesce(array_max(matches["similarity"]), lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicates at 0.85 similarity on three-word shingles. The lowest id in each cluster is `kept`."""
    clusters = cluster_near_duplicates(
        read_table(spark, input_dir, "documents"),
        MinHash(shingle_words=3, similarity=0.85),
    )
    return clusters.withColumn("kept", col("doc_id") == col("component_id"))


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. One of four folds is `held_out` when fitting the language profiles."""
    documents = read_table(spark, input_dir, "documents")
    held_out = _in_fold(2, folds=4)
    prediction = fit_language_profiles(documents.filter(~held_out)).identify("text")
    return documents.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction.language.alias("lang_pred"),
        prediction.score.alias("score"),
    )


def shard_assignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign 16 shards balanced by byte size, co-locating identical texts. Sizes include one terminator byte."""
    text = col("text")
    doc_stats = materialize(
        select_texts(
            deduplicate_by_id(read_table(spark, input_dir, "documents"))
        ).select(
            "doc_id",
            (octet_length(text).cast("bigint") + 1).alias("size"),
            crc32(text).alias("text_crc32"),
            unhex(sha2(text, 256)).alias("digest"),
        )
    )
    assignments = assign_balanced_shards(
        doc_stats, build_star_edges(doc_stats, "digest"), shards=16
    )
    return assignments.join(doc_stats.select("doc_id", "text_crc32"), "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def substring_removals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 50-word windows found in earlier documents; return word counts and a digest of the remaining words."""
    deduplicated = with_repeats_cut(
        select_texts(read_table(spark, input_dir, "documents")), "cut", window=50
    )
    normalized_text = trim(
        regexp_replace("cut.text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "cut.n_words",
        "cut.n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def pseudo_likelihoods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on all documents."""
    documents = read_table(spark, input_dir, "documents")
    scored = documents.select(
        "doc_id", train_masked_model(documents).score("text").alias("scores")
    )
    return scored.select("doc_id", "scores.*")


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag `contaminated` documents, with the number of leaked items and the evidence for the highest-overlap one."""
    documents = read_table(spark, input_dir, "documents")
    evidence = struct(
        "overlap", "cosine", "has_answer", "item_id", "first_word", "last_word"
    )
    leaks = find_leaks(documents, read_table(spark, input_dir, "benchmark"))
    leak_summary = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.max(evidence).alias("worst")
    )
    joined = (
        documents.select("doc_id")
        .dropna()
        .distinct()
        .join(leak_summary, "doc_id", "left")
    )
    flagged = joined.select(
        "doc_id", col("n_items").isNotNull().alias("contaminated"), "n_items", "worst.*"
    )
    return flagged.fillna(
        {"n_items": 0, "overlap": 0.0, "cosine": 0.0, "has_answer": False}
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. One of three folds is `held_out` from training."""
    features = materialize(
        extract_quality_features(read_table(spark, input_dir, "documents"))
    )
    held_out = _in_fold(1, folds=3)
    classifier = fit_quality_classifier(
        features, read_table(spark, input_dir, "labels").filter(~held_out)
    )
    scored = features.select(
        "doc_id",
        held_out.alias("held_out"),
        classifier.score("features").alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack document pieces into 2048-token sequences; return each piece's position and a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read_table(spark, input_dir, "documents"),
        tokenizer_path or default_tokenizer(),
        END_OF_DOCUMENT,
    )
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mark each document as `kept` if it passes the length, repetition and line-level quality filters."""
    metrics = read_table(spark, input_dir, "documents").select(
        "doc_id",
        text_statistics("text").alias("counts"),
        LineRules().clean("text").alias("lines"),
    )
    n_words = col("counts.n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("counts.n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return metrics.select(
        "doc_id",
        *[
            f"counts.{name}"
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ],
        base_failed.alias("base_failed"),
        (~base_failed & col("lines.accepted")).alias("kept"),
        *[
            f"lines.n_{rule}_lines"
            for rule in ("punctuation", "navigation", "boilerplate")
        ],
        "lines.lost_share",
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` as a string, modulo `folds`, equals `fold`. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
