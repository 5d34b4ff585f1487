"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the source table directory. All stages except
the last preserve their input columns, regardless of column names. Empty input produces empty output at every stage,
and texts of any length are processed without truncation.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, explode, length, when

from playlake.llm.decontamination import decontaminate
from playlake.llm.documents import get_temp_column_name
from playlake.llm.inputs import END_OF_DOCUMENT, default_tokenizer, read_table
from playlake.llm.language_id import filter_by_language, fit_language_profiles
from playlake.llm.minhash import MinHash
from playlake.llm.near_duplicates import remove_near_duplicates
from playlake.llm.packing import tokenize_into_pieces, pack_pieces
from playlake.llm.substring_dedup import with_repeats_cut
from playlake.runtime.scratch import materialize_with_cleanup


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the labelled rows and drop documents that match no profile.

    Null texts and texts with no letters are dropped. Classification uses only the text, so rows with a null `lang`
    or `doc_id` can be kept, and duplicate rows are either all kept or all dropped.
    """
    return filter_by_language(docs, fit_language_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with MinHash (five-word shingles, 0.8 similarity), keeping the smallest id in each cluster.

    Null and empty texts are never treated as duplicates. Rows with a null id are dropped, and duplicate ids are
    resolved by keeping the maximum text value.
    """
    return remove_near_duplicates(docs, MinHash(shingle_words=5, similarity=0.8))


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also appear in a document with a smaller id.

    Documents that lose all their words are dropped, and `n_chars` is updated to match the new text. Rows with nothing
    removed, including null and empty texts, are unchanged. Rows with a null id are dropped, and duplicate ids are
    resolved by keeping the maximum text value.
    """
    temp_col = get_temp_column_name(docs)
    deduped = col(temp_col)
    is_modified = deduped.n_removed > 0
    new_values = {"text": deduped.text, "n_chars": length(deduped.text)}
    updates = {
        name: when(is_modified, value).otherwise(col(name))
        for name, value in new_values.items()
        if name in docs.columns
    }
    # Use explode instead of a filter: predicate pushdown would evaluate the passage removal twice.
    retained = explode(
        when(~is_modified | (deduped.n_removed < deduped.n_words), array(deduped))
    )
    return (
        with_repeats_cut(docs, temp_col, window=50)
        .withColumn(temp_col, retained)
        .withColumns(updates)
        .drop(temp_col)
    )


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased item from the `benchmark` table in `sf_dir`.

    Null and empty texts are kept. Rows with a null id are dropped, and duplicate ids are resolved by keeping the
    maximum text value.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and return their token ids, checksums and positions in 2048-token sequences.

    A null or empty text yields only the end-of-document token. Rows with a null id are dropped, and duplicate ids
    are resolved by keeping the maximum text value. Use `playlake.llm.packing.build_sequences` to convert the pieces
    into padded arrays.
    """
    pieces = tokenize_into_pieces(docs, default_tokenizer(), END_OF_DOCUMENT)
    packed = pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", filter_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_duplicate_passages),
    ("decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
