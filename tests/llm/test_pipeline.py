"""Test the corpus pipeline on synthetic cases, both stage by stage and end to end."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import coalesce, col, length, lit, when

import corpus_pipeline
from tests.helpers import to_multiset, collect_as_map
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    replace_words,
    make_empty_corpus,
    make_edge_case_corpus,
    generate_text,
    table,
)

BENCHMARK_ITEM = generate_text(99, 25)


@pytest.fixture
def folder(spark, tmp_path):
    table(spark, {1: BENCHMARK_ITEM}, key="item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(
    spark, folder
):
    original = generate_text(1, 200)
    passage = generate_text(2, 60)
    other_passage = generate_text(3, 60)
    clean = {
        1: original,
        2: f"{generate_text(4, 80)}\n{passage}",
        3: f"{other_passage}  {generate_text(5, 80)}",
    }
    unknown_language = {10: "12345 !!!", 11: "Привет, это совсем другой язык", 12: None}
    duplicates = {20: original, 21: replace_words(original, 2, 0).upper()}
    substring_duplicates = {
        30: f"{generate_text(6, 70)}\n{passage}\nThe end.",
        31: f"{passage} {other_passage}",
    }
    contaminated = {
        40: f"{generate_text(7, 50)} {replace_words(BENCHMARK_ITEM, 3, 0)} {generate_text(8, 50)}"
    }
    deduplicated = {30: f"{generate_text(6, 70)}\nThe end."}
    remaining_by_stage = [
        duplicates | substring_duplicates | contaminated,
        substring_duplicates | contaminated,
        deduplicated | contaminated,
        deduplicated,
    ]
    expected = [clean | remaining for remaining in remaining_by_stage]

    docs = table(
        spark,
        clean | unknown_language | duplicates | substring_duplicates | contaminated,
    )
    docs = docs.withColumns(
        {
            "lang": when(col("doc_id") < 3, "xx"),
            "n_chars": length("text").cast("bigint"),
        }
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    input_dtypes = docs.dtypes
    for (name, stage), expected_texts in zip(
        corpus_pipeline.STAGES[:-1], expected, strict=True
    ):
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert (docs.dtypes, collect_as_map(docs, "doc_id", "text")) == (
            input_dtypes,
            expected_texts,
        )
    assert collect_as_map(docs, "doc_id", "n_chars") == {
        doc_id: len(text) for doc_id, text in expected[-1].items()
    }
    assert to_multiset(corpus_pipeline.run(spark, folder)) == to_multiset(
        corpus_pipeline.pack_sequences(spark, docs, folder)
    )


@pytest.mark.parametrize(
    ("name", "remaining"),
    [
        ("language_id", {None, *EDGE_CASE_TEXTS} - {1, 2, 3, 4}),
        ("near_dedup", {*EDGE_CASE_TEXTS} - {2**62}),
        ("substring_dedup", {*EDGE_CASE_TEXTS} - {2**62}),
        ("decontamination", {*EDGE_CASE_TEXTS}),
        ("packing", {*EDGE_CASE_TEXTS}),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name, remaining):
    stage = dict(corpus_pipeline.STAGES)[name]
    documents = make_edge_case_corpus(spark)
    if name == "language_id":
        documents = documents.withColumn(
            "lang", coalesce(col("doc_id").cast("string"), lit("none"))
        )
    result = stage(spark, documents, folder)
    rows = result.collect()
    assert {row.doc_id for row in rows} == remaining
    if name != "packing":
        assert result.dtypes == documents.dtypes and set(rows) <= set(
            documents.collect()
        )
        assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {
            "theirs"
        }
    empty_result = stage(spark, make_empty_corpus(spark), folder)
    assert (empty_result.dtypes, empty_result.collect()) == (result.dtypes, [])
