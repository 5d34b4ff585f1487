"""Helpers to deduplicate and sanitize documents, and to process their text in size-bounded Arrow chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    xxhash64,
)

# Small enough for a chunk's arrays to fit in the CPU cache.
MAX_CHUNK_BYTES = 2**19

# Added to each row's text size, which also bounds the number of rows per chunk.
_ROW_OVERHEAD_BYTES = 16


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, preserving all columns.

    Rows with a null ID are dropped because results could not reference them. Among duplicates, the row whose text
    sorts last is kept. Text is shuffled only if duplicate IDs exist.
    """
    valid_docs = documents.filter(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return valid_docs
    row = struct("*")
    ranked = valid_docs.select(
        "doc_id", row.alias("row"), struct("text", xxhash64(to_json(row))).alias("rank")
    )
    return (
        ranked.groupBy("doc_id").agg(max_by("row", "rank").alias("row")).select("row.*")
    )


def sanitize_text(text: Column | str) -> Column:
    """Cast to string, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` as a bigint and the sanitized `text`."""
    return documents.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text("text").alias("text"),
    )


def get_temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    return "_" * max(map(len, df.columns)) + "work"


def chunk_batches(
    batches: Iterable[pa.RecordBatch], limit: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of at most `limit` bytes of `text`, not counting the last row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        chunk_ids = (np.cumsum(row_sizes) - row_sizes) // limit
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    limit: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of `df`, whose `text` column must already be sanitized.

    `func` returns a dict of columns by name and may produce any number of rows.
    """

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(func(chunk)) for chunk in chunk_batches(batches, limit))

    return df.mapInArrow(process_batches, schema)


def apply_text_udf(
    func: Callable[..., dict], schema: str, text: Column | str, *extra_columns: Column
) -> Column:
    """Apply `func` as an Arrow UDF and return a struct column with the given `schema`.

    `func` receives chunks of the sanitized text and `extra_columns`, and returns a dict of arrays by field name.
    """

    @arrow_udf(schema)
    def process_batch(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arrays), ["text", *map(str, range(1, len(arrays)))]
        )
        results = (
            pa.record_batch(func(*chunk.columns)) for chunk in chunk_batches([batch])
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    return process_batch(sanitize_text(text), *extra_columns)
