"""Test each stage in isolation on nulls, empty texts, duplicate rows and a conflicting column name."""

from __future__ import annotations

import pytest

import corpus_pipeline

# Synthetic text: reversing the word order keeps the same letters but leaves no shingle in common.
FORWARD_TEXT = "seven quiet herons waded past the broken mill before any baker woke"
REVERSED_TEXT = " ".join(reversed(FORWARD_TEXT.split()))


@pytest.fixture
def documents(spark):
    rows = [
        (1, None, "en", "null"),
        (2, "", "en", "empty"),
        (3, FORWARD_TEXT, "en", "twice"),
        (3, FORWARD_TEXT, "en", "twice"),
        (None, REVERSED_TEXT, None, "unnamed"),
    ]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, doc string"
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.language_id, ["twice", "twice", "unnamed"]),
        (corpus_pipeline.line_dedup, ["empty", "null", "twice", "twice", "unnamed"]),
        (corpus_pipeline.near_dedup, ["empty", "null", "twice", "unnamed"]),
        (
            corpus_pipeline.decontamination,
            ["empty", "null", "twice", "twice", "unnamed"],
        ),
    ],
)
def test_filter_stage_returns_retained_rows_unchanged(
    spark, documents, typical_dir, stage, kept
):
    rows_by_label = {row.doc: row for row in documents.collect()}
    result = stage(spark, documents, typical_dir)
    assert result.columns == documents.columns
    assert sorted(result.collect(), key=lambda row: row.doc) == [
        rows_by_label[label] for label in kept
    ]


def test_null_or_empty_text_is_packed_as_one_token(spark, documents, typical_dir):
    pieces_df = corpus_pipeline.packing(spark, documents, typical_dir).filter(
        "doc_id < 3"
    )
    sizes = pieces_df.select("doc_id", "length", "doc_tokens").collect()
    assert sorted(map(tuple, sizes)) == [(1, 1, 1), (2, 1, 1)]
