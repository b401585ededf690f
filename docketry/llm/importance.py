"""Sample documents that resemble a target dataset using importance resampling (Xie et al., 2023).

The corpus and target are each modelled by counts of hashed unigrams and, optionally, bigrams. A
document's weight is its log-likelihood ratio of target to corpus. Adding Gumbel noise and taking
the top scores samples without replacement, in proportion to the likelihood ratio.

Weights are fixed-point integers in thousandths, so their sums are exact and order-independent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    desc,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    substring,
    when,
)

from docketry.llm.arrays import with_memory_release
from docketry.llm.corpus import semi_join_documents, document_key, from_sortable_id
from docketry.llm.hashed_features import Vocabulary, find_frequent_features
from docketry.llm.prefix_sums import compute_global_running_totals
from docketry.llm.scratch import Scratch
from docketry.workspace import materialize

# The per-bucket log ratios are held on the driver and broadcast; this caps them at 32 MB.
MAX_BUCKETS = 1 << 22
_FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class ImportanceModel:
    """The broadcast fields of a ``Vocabulary`` and each bucket's log-probability ratio (``gains``)."""

    vocabulary: Broadcast
    gains: np.ndarray


def fit_importance_model(
    documents: DataFrame,
    target: DataFrame,
    max_order: int = 2,
    n_buckets: int = 10_000,
    head_size: int = 1 << 15,
    head_sample_size: int = 5000,
) -> ImportanceModel:
    """Fit a model from hashed n-gram counts, up to ``max_order``, in the ``text`` of both inputs.

    A bucket's gain is the log ratio of its probability in the target to that in the corpus. Both use
    add-one smoothing, so either input may be empty. Null texts have no features, and duplicate rows
    are counted each time.

    Counts cover all rows. Only the vocabulary head, at most ``head_size`` features, is chosen from a
    sample of about ``head_sample_size`` documents; it speeds up hashing and does not affect counts.
    """
    if max_order not in (1, 2) or not 0 < n_buckets <= MAX_BUCKETS:
        raise ValueError(
            f"max_order must be 1 or 2, and n_buckets from 1 to {MAX_BUCKETS}"
        )
    corpus, target = (df.select(_text_bytes()) for df in (documents, target))
    sample = corpus.sample(min(1.0, head_sample_size / max(corpus.count(), 1)), seed=0)
    head = Vocabulary.of(
        find_frequent_features(sample, max_order, head_size), max_order, n_buckets
    )
    vocabulary = documents.sparkSession.sparkContext.broadcast(tuple(head))

    corpus_counts, target_counts = (
        _count_features_by_bucket(df, vocabulary, n_buckets) for df in (corpus, target)
    )
    corpus_total, target_total = (
        float(n.sum() + n_buckets) for n in (corpus_counts, target_counts)
    )
    ratios = (
        (target_counts + 1.0) * corpus_total / ((corpus_counts + 1.0) * target_total)
    )
    return ImportanceModel(
        vocabulary,
        np.array([floor(_FIXED_POINT_SCALE * log(r)) for r in ratios.tolist()]),
    )


def sample_by_importance(
    documents: DataFrame,
    model: ImportanceModel,
    share: float = 0.1,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words`` per row.

    Samples the fraction ``share`` of rows with at least ``min_words`` words, rounded down. ``rank``
    orders sampled rows by descending score and is null for the rest. Ties are broken by ascending
    id, nulls last. The noise depends only on ``seed`` and the id; a null id hashes as an empty string.

    Null or empty texts have weight 0. Long texts are processed in full, in 1 MB chunks. Duplicate
    rows are ranked separately, other columns are ignored, and empty input returns no rows.
    """
    vocabulary = model.vocabulary
    log_ratios = documents.sparkSession.sparkContext.broadcast(model.gains)

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, weights = np.zeros((3, len(batch)), np.int64)
            for order, rows, buckets in Vocabulary(*vocabulary.value).features(
                batch["text"]
            ):
                feature_counts = np.bincount(rows, minlength=len(batch))
                n_features += feature_counts
                n_words += feature_counts * (order == 1)
                np.add.at(weights, rows, log_ratios.value[buckets])
            columns = {"n_words": n_words, "n_features": n_features, "weight": weights}
            yield pa.record_batch({"doc": batch["doc"], **columns})

    texts = documents.select(document_key().alias("doc"), _text_bytes())
    schema = (
        "doc struct<id: long, digest: long>, n_words long, n_features long, weight long"
    )
    is_long_enough = col("n_words") >= min_words
    with Scratch(documents.sparkSession) as scratch:
        weighted = texts.mapInArrow(with_memory_release(compute_weights), schema)
        scored = weighted.withColumn("score", col("weight") + _gumbel_noise(seed))
        scored = scratch.write(
            scored.withColumn("row", monotonically_increasing_id()), "scores"
        )
        sample_size = floor(
            Fraction(str(share)) * scored.filter(is_long_enough).count()
        )
        sort_keys = [desc("score"), "doc", "row"]
        ranked = compute_global_running_totals(
            scored, sort_keys, scratch, rank=is_long_enough.cast("long")
        )
        result = ranked.select(
            from_sortable_id("doc.id").alias("doc_id"),
            "n_features",
            "weight",
            "score",
            when(is_long_enough & (col("rank") <= sample_size), col("rank")).alias(
                "rank"
            ),
            "n_words",
            "doc",
        )
        return materialize(result, "importance")


def select_sampled_documents(documents: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return the rows ranked by ``sample_by_importance``, unchanged.

    Duplicate rows are either all kept or all dropped.
    """
    return semi_join_documents(documents, ranking.dropna(subset="rank"))


def _count_features_by_bucket(
    texts: DataFrame, vocabulary: Broadcast, n_buckets: int
) -> np.ndarray:
    """Count features per bucket, pre-aggregating each partition so only totals are shuffled."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for features in Vocabulary(*vocabulary.value).features(batch["text"]):
                totals += np.bincount(features.buckets, minlength=n_buckets)
        nonempty_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": totals[nonempty_buckets]}
        )

    partial_counts = texts.mapInArrow(
        with_memory_release(count_partition), "bucket long, n long"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(n_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def _gumbel_noise(seed: int) -> Column:
    hash_key = concat_ws("", lit(f"{seed}:"), from_sortable_id("doc.id").cast("string"))
    uniform = (
        conv(substring(sha2(hash_key, 256), 1, 8), 16, 10).cast("double") + 0.5
    ) / 2.0**32
    return F.floor(-_FIXED_POINT_SCALE * ln(-ln(uniform)))


def _text_bytes() -> Column:
    return col("text").cast("binary").alias("text")
