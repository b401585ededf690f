"""Tests for the language and quality classifiers, using held-out documents and synthetic rows."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter
from math import exp, log
from random import Random
from unittest.mock import patch
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm import language_id, quality, queries
from docketry.llm.additive_model import BoostingConfig, fit_additive_model
from docketry.llm.language_id import (
    NgramHasher,
    identify_language,
    filter_identified,
    train_language_model,
)
from docketry.llm.quality import score_quality, train_quality_model
from docketry.llm.text_features import FEATURES, text_features
from tests.llm.samples import (
    BLANK_ROWS,
    assert_columns_preserved,
    make_documents_df,
    random_text,
)
from tests.support import assert_rows_equal, read_rows, collect_sorted_rows

EXAMPLES = [
    ("x", "Abba ab, ba!"),
    ("x", "baba é"),
    ("y", "cab 12 cé"),
    (None, "zz"),
    ("z", "42"),
]


def is_held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 3 == 1


def ngrams(text: str) -> list[str]:
    text = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return [
        text[n : n + size] for size in (1, 2, 3) for n in range(len(text) - size + 1)
    ]


def naive_bayes(text: str) -> tuple[str, float]:
    counts = {"x": Counter(), "y": Counter()}
    for language, example in EXAMPLES[:3]:
        counts[language].update(ngrams(example))
    vocab = counts["x"] + counts["y"]
    known_ngrams = [gram for gram in ngrams(text) if gram in vocab]
    scores = {
        name: prior
        * exp(
            sum(
                log((c[g] + 0.1) / (c.total() + 0.1 * len(vocab))) for g in known_ngrams
            )
        )
        for (name, c), prior in zip(counts.items(), (2, 1))
    }
    best = max(scores, key=scores.get)
    return best, scores[best] / sum(scores.values()) * len(known_ngrams) / len(
        ngrams(text)
    )


@pytest.fixture(scope="module")
def model(spark):
    examples_df = spark.createDataFrame(
        [*EXAMPLES, ("z", None)], "lang string, text string"
    )
    return train_language_model(examples_df, NgramHasher(bits=22))


def test_hashed_model_matches_reference_naive_bayes(spark, model):
    texts = ["ab", "AB c", "é", "ca-ba", "b", "привет"]
    result_df = identify_language(make_documents_df(spark, enumerate(texts)), model)
    for text, language, score in collect_sorted_rows(
        result_df, "text", "lang_pred", "score"
    ):
        assert (language, score) == pytest.approx(naive_bayes(text), abs=1e-4)


def test_rejects_text_without_letters_or_in_unknown_script(spark, model):
    valid_rows = [(1, "abba " * 400_000), (None, "cab"), (None, "cab")]
    input_df = make_documents_df(
        spark, [*valid_rows, (2, "12 … 😀"), (3, "привет"), *BLANK_ROWS]
    )
    undetermined_df = identify_language(input_df, model).filter("lang_pred = 'und'")
    assert_rows_equal(
        undetermined_df.select("doc_id", "score"),
        [(n, 0.0) for n in (2, *dict(BLANK_ROWS))],
    )
    assert_rows_equal(
        filter_identified(input_df, model).select("doc_id", "text"), valid_rows
    )
    assert_columns_preserved(filter_identified(input_df, model), input_df)


def test_language_is_undetermined_without_training_examples(spark):
    model = train_language_model(spark.createDataFrame([], "lang string, text string"))
    input_df = make_documents_df(spark, [(1, "abc"), (2, None)])
    assert_rows_equal(
        identify_language(input_df, model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_rows_equal(filter_identified(input_df, model).select("doc_id"), [(1,)])
    assert identify_language(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("job", "table", "label", "predicted", "wrong"),
    [
        (queries.document_languages, "documents", "lang", "lang_pred", "xx"),
        (queries.quality_scores, "labels", "quality", "predicted", 0),
    ],
)
def test_held_out_rows_are_predicted_accurately_without_label_leakage(
    spark, typical_dir, tmp_path, job, table, label, predicted, wrong
):
    rows = read_rows(f"{typical_dir}/{table}.parquet")
    result = job(spark, typical_dir).toArrow()
    predictions = {row["doc_id"]: row for row in result.to_pylist()}
    assert all(
        r["held_out"] == is_held_out(n) and 0 <= r["score"] <= 1
        for n, r in predictions.items()
    )
    held_out_rows = [row for row in rows if is_held_out(row["doc_id"])]
    assert (
        np.mean(
            [
                predictions[row["doc_id"]][predicted] == row[label]
                for row in held_out_rows
            ]
        )
        > 0.97
    )

    for row in held_out_rows:
        row[label] = wrong
    documents = pq.read_table(f"{typical_dir}/documents.parquet")
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{table}.parquet")
    assert_rows_equal(job(spark, str(tmp_path)), result)


def test_text_features_match_hand_computed_values():
    features = text_features(pa.array([None, "Él va.\n\nÉl va.\n7 #, ya!", ""]))
    assert not features[0].any() and not features[2].any()
    expected = [
        23,
        7,
        3,
        16 / 7,
        7 / 3,
        7 / 3,
        10 / 23,
        2 / 10,
        *np.array([1, 7, 2, 1, 1, 1]) / 23,
    ]
    expected += [5 / 7, 2 / 7, 5 / 6, 2 / 6, 1, 2 / 3, 1]
    assert dict(zip(FEATURES, features[1])) == pytest.approx(
        dict(zip(FEATURES, expected, strict=True))
    )


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).normal(size=(6000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)
    models = [
        fit_additive_model(features[:4000], labels[:4000], BoostingConfig(n_pairs=n))
        for n in (0, 1)
    ]
    base_accuracy, pair_accuracy = (
        np.mean(m.probabilities(features[4000:]).round() == labels[4000:])
        for m in models
    )
    assert (
        base_accuracy < 0.6
        and pair_accuracy > 0.95
        and models[1].terms[-1].features == (1, 3)
    )


def test_lookup_table_recovers_nonlinear_feature_effect():
    rng = np.random.default_rng(1)
    features = rng.uniform(-2, 2, (20_000, 2))
    effect = 2 * np.cos(2 * features[:, 0])
    labels = (rng.logistic(size=len(features)) < effect).astype(float)
    model = fit_additive_model(features, labels, BoostingConfig(n_pairs=0))
    assert np.corrcoef(model.log_odds(features), effect)[0, 1] > 0.98
    assert np.std(model.terms[1].table) < 0.1


def test_quality_model_trains_on_bounded_sample_and_scores_edge_cases(
    spark, monkeypatch
):
    rng, sample_sizes = Random(9), []

    def fit_spy(features, *args):
        sample_sizes.append(len(features))
        return fit_additive_model(features, *args)

    monkeypatch.setattr(quality, "fit_additive_model", fit_spy)
    rows = [(n, random_text(rng, 30) if n % 2 else "BUY!! " * 30) for n in range(200)]
    rows += [rows[0], (None, random_text(rng, 200_000)), *BLANK_ROWS]
    label_rows = [(n, n % 2) for n in range(400)] + [
        (None, 0),
        (3, None),
        (5, 0),
        (901, 0),
    ]
    input_df = make_documents_df(spark, rows)
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    model = train_quality_model(input_df, labels_df, max_examples=80)
    scored_rows = collect_sorted_rows(score_quality(input_df, model), "doc_id", "score")
    scores = dict(scored_rows)
    assert (
        sample_sizes == [80]
        and len(scored_rows) == len(rows)
        and scores[901] == scores[903]
    )
    assert [round(scores[n]) for n in (*range(200), None)] == [0, 1] * 100 + [1]


def test_quality_score_is_one_half_without_labels(spark):
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    model = train_quality_model(make_documents_df(spark, []), labels_df)
    assert_rows_equal(
        score_quality(make_documents_df(spark, [(1, "a")]), model).select("score"),
        [(0.5,)],
    )
    assert score_quality(make_documents_df(spark, []), model).isEmpty()


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abÉ日𝒳 ,1", max_size=30), min_size=1),
    st.integers(1, 9),
)
def test_ngram_counts_are_independent_of_chunk_size(texts, chunk_bytes):
    hasher = NgramHasher(bits=10)
    texts = pa.array(texts, pa.string())
    expected = hasher.counts(texts)
    with patch.object(language_id, "PIECE_BYTES", chunk_bytes):
        assert all(map(np.array_equal, hasher.counts(texts), expected))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.text("aAÉ𝒳1#.!  \t\n", max_size=60), min_size=1),
    st.integers(1, 9),
)
def test_text_features_are_independent_of_chunk_size(texts, chunk_bytes):
    texts = pa.array(["skipped", *texts], pa.string())[1:]
    expected = text_features(texts)
    with patch("docketry.llm.text_features.PIECE_BYTES", chunk_bytes):
        assert np.array_equal(text_features(texts), expected)


def test_text_features_peak_memory_is_bounded_for_long_text():
    text = pa.array([f"{random_text(Random(1), 1000)}\n" * 1500])
    tracemalloc.start()
    try:
        text_features(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * text.nbytes


def test_many_languages_fit_model_size_limit_and_ties_resolve_to_first(
    spark, monkeypatch
):
    monkeypatch.setattr(language_id, "MAX_MODEL_CELLS", 1 << 23)
    texts = [chr(0x4E00 + n) * 9 for n in range(300)]
    examples = [*((f"l{n}", text) for n, text in enumerate(texts)), ("twin", texts[7])]
    model = train_language_model(
        spark.createDataFrame(examples, "lang string, text string")
    )
    assert model.log_likelihoods.size <= 1 << 23
    result_df = identify_language(make_documents_df(spark, enumerate(texts)), model)
    assert_rows_equal(
        result_df["doc_id", "lang_pred"], [(n, f"l{n}") for n in range(300)]
    )


def test_lookup_tables_match_reference_boosted_stumps():
    rng = np.random.default_rng(3)
    features = rng.integers(0, 5, (300, 3)).astype(np.float32)
    labels = (features @ [1, -0.6, 0.3] + rng.normal(size=300) > 1).astype(float)
    scores = np.full(300, log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    for column in [*features.T] * 4:
        probs = 1 / (1 + np.exp(-scores))
        residuals, hessians, stumps = labels - probs, probs * (1 - probs), []
        for threshold in range(5):
            leaves = column <= threshold, column > threshold
            leaf_values = [
                residuals[leaf].sum() / (hessians[leaf].sum() + 5) for leaf in leaves
            ]
            stumps.append(np.select(leaves, leaf_values))
        scores += 0.1 * max(stumps, key=residuals.dot)
    model = fit_additive_model(
        features, labels, BoostingConfig(n_rounds=4, n_leaves=2, n_pairs=0)
    )
    assert np.allclose(model.log_odds(features), scores)
