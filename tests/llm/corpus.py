"""Small test corpora and helpers. All texts in these tests are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, length, lit, when, xxhash64

# Names that collide with the operators' output and intermediate columns, or that need special quoting.
CONFLICTING_COLUMNS = (
    "n_words",
    "score",
    "kept",
    "start",
    "length",
    "component_id",
    "words",
    "row",
    "count",
    "a.b",
    "_work",
)

LONG_DOC_WORD_COUNT = 150_000


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of random words. Texts from different seeds share almost no words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 11)))
        for _ in range(n_words)
    )


def replace_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace `n_replacements` randomly chosen words with new ones."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_replacements):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def table(
    spark: SparkSession,
    rows: dict | list[tuple],
    partitions: int = 3,
    key: str = "doc_id",
) -> DataFrame:
    """Create a repartitioned DataFrame from an id-to-text dict or a list of (id, text) pairs."""
    pairs = list(rows.items()) if isinstance(rows, dict) else rows
    ids = pa.array([pair[0] for pair in pairs], pa.int64())
    texts = pa.array([pair[1] for pair in pairs], pa.string())
    return spark.createDataFrame(pa.table({key: ids, "text": texts})).repartition(
        partitions
    )


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by `doc_id`, asserting that the ids are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


EDGE_CASE_TEXTS = {
    -5: generate_text(1, 60) + ".",
    1: None,
    2: "",
    3: " \t\n\v\f\r",
    4: "12 + 34 = 46",
    5: generate_text(2, LONG_DOC_WORD_COUNT) + ". All rights reserved.",
    6: "x" * 300_000,
    7: "z is the greater of two texts with this id.",
    8: "Żółć\xa0gęślą 😀 \x00 jaźń\x85İ",
    2**62: generate_text(1, 60) + ".",
}
"""The expected documents after deduplicating `EDGE_CASE_ROWS` by id and dropping null ids."""

EDGE_CASE_ROWS = [
    *EDGE_CASE_TEXTS.items(),
    (-5, EDGE_CASE_TEXTS[-5]),
    (7, "a lesser text"),
    (7, None),
    (None, "no id"),
    (None, None),
]


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Build a corpus from `EDGE_CASE_ROWS`, adding partly null metadata columns and `CONFLICTING_COLUMNS`."""
    metadata_columns = {
        "lang": when(col("doc_id") < 6, "xx"),
        "source": lit(None).cast("string"),
    }
    documents = table(spark, EDGE_CASE_ROWS).withColumns(
        {**metadata_columns, "n_chars": length("text").cast("bigint")}
    )
    return documents.select(
        "*", *[lit("theirs").alias(name) for name in CONFLICTING_COLUMNS]
    )


def make_empty_corpus(spark: SparkSession) -> DataFrame:
    """Build an empty DataFrame with the schema of the edge-case corpus."""
    return make_edge_case_corpus(spark).filter(xxhash64("doc_id") == 0)
