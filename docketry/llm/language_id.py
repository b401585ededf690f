"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from codecs import iterdecode
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull, make_valid_utf8

from docketry.llm.arrays import (
    pad_with_spaces,
    apply_in_slices,
    get_bytes_and_offsets,
    run_start_mask,
    map_characters,
    with_memory_release,
    run_offsets,
    iter_slices,
)
from docketry.llm.corpus import add_derived_columns

UNDETERMINED = "und"

# The model has one cell per (language, bucket) pair, so this caps the broadcast size at 256 MB.
MAX_MODEL_CELLS = 1 << 26
MAX_LANGUAGES = 1 << 16
PIECE_BYTES = 1 << 20

_WORD_SEPARATOR = ord(" ")
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of 1 to ``max_order`` characters into ``2 ** bits`` buckets and counts them.

    Text is lowercased, and each run of non-letters is collapsed to a single space.
    """

    max_order: int = 3
    bits: int = 18

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse text-by-bucket count matrix in COO format: rows, columns and counts."""
        if len(get_bytes_and_offsets(texts)[0]) <= PIECE_BYTES:
            return self._counts_at_once(texts)
        row_counts = [
            self._counts_in_pieces(texts[row : row + 1]) for row in range(len(texts))
        ]
        rows = np.repeat(
            np.arange(len(texts)), [len(buckets) for buckets, _ in row_counts]
        )
        return rows, *map(np.concatenate, zip(*row_counts))

    def _counts_in_pieces(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one text's non-empty buckets and their counts, chunking it to bound memory use."""
        data = get_bytes_and_offsets(text)[0]
        totals = np.zeros(1 << self.bits, np.int64)
        if len(data) <= PIECE_BYTES:
            return self._counts_at_once(text)[1:]
        chunks = (
            data[i:][:PIECE_BYTES].tobytes() for i in range(0, len(data), PIECE_BYTES)
        )
        overlap = np.zeros(0, np.uint32)
        for chunk in chain(" ", iterdecode(chunks, "utf-8"), " "):
            chars = np.concatenate(
                [overlap, map_characters(pa.array([chunk]), _fold_character)[0]]
            )
            chars = chars[run_start_mask(chars) | (chars != _WORD_SEPARATOR)]
            for lag, buckets in enumerate(self._buckets(chars)):
                totals += np.bincount(
                    buckets[max(len(overlap) - lag, 0) :], minlength=len(totals)
                )
            overlap = chars[-self.max_order :]
        return np.flatnonzero(totals), totals[totals > 0]

    def _buckets(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the bucket indices of all n-grams, one array per order from 1 to ``max_order``."""
        hashes = np.zeros(len(chars) + 1, np.uint32)
        for lag in range(self.max_order):
            hashes = (hashes[:-1] ^ hashes[:-1] >> 15 ^ chars[lag:]) * _HASH_MULTIPLIER
            yield hashes >> (32 - self.bits)

    def _counts_at_once(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chars, offsets = map_characters(pad_with_spaces(texts), _fold_character)
        dtype = np.promote_types(np.uint32, np.min_scalar_type(len(texts) << self.bits))
        rows = np.repeat(
            np.arange(len(texts), dtype=dtype) << self.bits, np.diff(offsets)
        )
        keep_mask = (chars != _WORD_SEPARATOR) | (np.roll(chars, 1) != _WORD_SEPARATOR)
        keep_mask[offsets[:-1]] = True
        chars, rows = chars[keep_mask], rows[keep_mask]

        cells = []
        for lag, buckets in enumerate(self._buckets(chars)):
            is_same_text = rows[lag:] == rows[: len(buckets)]
            cells.append((rows[lag:] | buckets)[is_same_text])
        cells = np.sort(np.concatenate(cells))
        run_bounds = run_offsets(cells)
        nonzero = cells[run_bounds[:-1]].astype(np.int64)
        return (
            nonzero >> self.bits,
            nonzero & ((1 << self.bits) - 1),
            np.diff(run_bounds),
        )


DEFAULT_HASHER = NgramHasher()


@dataclass(frozen=True)
class LanguageModel:
    """Language log priors and per-language bucket log likelihoods (0 for unseen buckets)."""

    hasher: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    seen: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        best_indices = np.zeros(len(texts), int)
        scores = np.zeros(len(texts))
        if self.languages:
            rows, buckets, counts = self.hasher.counts(texts)
            starts, counts = run_offsets(rows)[:-1], counts.astype(float)
            text_log_likelihoods = np.column_stack(
                [
                    np.add.reduceat(row[buckets] * counts, starts)
                    for row in self.log_likelihoods
                ]
            )
            logits = text_log_likelihoods + self.log_priors
            best_indices = logits.argmax(axis=1)
            posterior = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            n_seen = np.add.reduceat(self.seen[buckets] * counts, starts)
            scores = posterior * n_seen / np.add.reduceat(counts, starts)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        labels = pa.array(self.languages or [UNDETERMINED]).take(best_indices)
        columns = [
            pc.if_else(has_letter, labels, UNDETERMINED),
            pc.if_else(has_letter, scores, 0.0),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def train_language_model(
    examples: DataFrame, hasher: NgramHasher = DEFAULT_HASHER, smoothing: float = 0.1
) -> LanguageModel:
    """Train a naive Bayes model on the n-grams of each full ``text``, labelled by ``lang``.

    Rows with a null language or no letters are ignored, and duplicate rows count each time.
    Each task pre-aggregates its counts, so only model-sized tables are shuffled and collected.
    The number of buckets per language is reduced if the model would exceed ``MAX_MODEL_CELLS``.
    """
    examples = examples.select("lang", make_valid_utf8("text").alias("text"))
    examples = examples.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    doc_counts = dict(examples.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, more than there are languages"
        )
    languages = sorted(doc_counts)
    cells_per_language = MAX_MODEL_CELLS // max(len(languages), 1)
    hasher = replace(hasher, bits=min(hasher.bits, cells_per_language.bit_length() - 1))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) << hasher.bits, np.int64)
        for batch in batches:
            lang_ids = pc.index_in(
                batch["lang"], pa.array(languages, pa.string())
            ).to_numpy()
            for row_slice in iter_slices(batch["text"]):
                rows, buckets, counts = hasher.counts(batch["text"][row_slice])
                np.add.at(
                    totals, lang_ids[row_slice][rows] << hasher.bits | buckets, counts
                )
        nonzero = np.flatnonzero(totals)
        yield pa.record_batch({"cell": nonzero, "n": totals[nonzero]})

    partial_counts = examples.mapInArrow(
        with_memory_release(count_ngrams), "cell long, n long"
    )
    cell_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), 1 << hasher.bits), np.float32)
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    seen = counts.any(axis=0)
    for row in counts:
        smoothed = row[seen].astype(float) + smoothing
        row[seen] = np.log(smoothed / smoothed.sum())
    class_sizes = np.array([doc_counts[language] for language in languages])
    return LanguageModel(
        hasher, tuple(languages), np.log(class_sizes / class_sizes.sum()), counts, seen
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, without a shuffle.

    The score is the language's posterior probability times the fraction of the text's n-grams seen
    in training, so text in an unknown script scores low. Null texts and texts without letters get
    ``und`` with score 0, as do all texts if the model has no languages. Ties go to the first
    language in code point order. Long texts are processed in 1 MB chunks without truncation, and
    empty input gives empty output.
    """
    prediction = _predict_language(documents.sparkSession, model)
    names = ("lang_pred", "score")
    return add_derived_columns(
        documents, prediction, lambda result: {name: result[name] for name in names}
    )


def filter_identified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that satisfy ``is_identified``, unchanged."""
    return documents.filter(is_identified(documents.sparkSession, model, min_score))


def is_identified(
    spark: SparkSession, model: LanguageModel, min_score: float = 0.5
) -> Column:
    """Return a non-null predicate: the language score of ``text`` is at least ``min_score``.

    A model with no languages cannot score texts, so it rejects only those without letters.
    """
    if not model.languages:
        return col("text").rlike(r"\p{L}").eqNullSafe(True)
    return _predict_language(spark, model)["score"] >= min_score


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    params = spark.sparkContext.broadcast(
        (model.log_priors, model.log_likelihoods, model.seen)
    )
    hasher, languages = model.hasher, model.languages

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return apply_in_slices(
            LanguageModel(hasher, languages, *params.value).predict, texts
        )

    return predict(make_valid_utf8("text"))


def _fold_character(character: str) -> int:
    return (
        ord(character.lower()[0]) if category(character)[0] in "LM" else _WORD_SEPARATOR
    )
