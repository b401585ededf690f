"""Score text quality with an additive model whose per-feature tables explain low scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, make_valid_utf8, xxhash64

from docketry.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from docketry.llm.arrays import apply_in_slices
from docketry.llm.corpus import broadcast_if_fits
from docketry.llm.scratch import Scratch
from docketry.llm.text_features import FEATURES, text_features

DEFAULT_BOOSTING = BoostingConfig()


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    boosting: BoostingConfig = DEFAULT_BOOSTING,
) -> AdditiveModel:
    """Train a model on full-text features, using ``labels`` of ``doc_id`` and ``quality`` (0 or 1).

    The model is fitted in memory on at most ``max_examples`` labelled documents, sampled by a hash
    of their id. Null labels and labels with no matching document are ignored, and multiple labels
    for one id are averaged. Duplicate training rows count once.
    """
    doc_labels = labels.select("doc_id", "quality").dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    doc_labels = doc_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample_key = xxhash64("doc_id")

    def compute_feature_vectors(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * len(FEATURES)
        return pa.ListArray.from_arrays(offsets, text_features(texts).ravel())

    @arrow_udf("array<float>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return apply_in_slices(compute_feature_vectors, texts)

    with Scratch(documents.sparkSession) as scratch:
        sampled_labels = scratch.write(
            doc_labels.orderBy(sample_key, "doc_id").limit(max_examples), "examples"
        )
        texts = documents.select("doc_id", "text").join(
            broadcast_if_fits(sampled_labels), "doc_id"
        )
        examples = texts.select(
            "doc_id", "label", features_udf(make_valid_utf8("text")).alias("row")
        )
        examples = (
            examples.distinct()
            .orderBy(sample_key, "doc_id", "row")
            .limit(max_examples)
            .toArrow()
        )
    feature_matrix = (
        examples["row"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, examples["label"].to_numpy(), boosting)


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, replacing any existing one.

    The score depends only on ``text``, with null treated as an empty string, so identical texts get
    identical scores. Empty input gives empty output. Very long texts are processed in chunks
    without truncation, using 16 bytes of memory per word. No shuffle is required.
    """

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return apply_in_slices(
            lambda batch: pa.array(model.probabilities(text_features(batch))), texts
        )

    return documents.withColumn("score", score_udf(make_valid_utf8("text")))
