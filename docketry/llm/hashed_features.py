"""Hash unigrams and bigrams into CRC-32 buckets, with precomputed hashes for frequent features.

A few words account for most of any text. This head of the vocabulary is broadcast with each word's
CRC state and each frequent bigram's bucket. Tail features are hashed directly, with bigrams resuming
from their first word's state. Both paths give the same bucket, so results never depend on the head.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, length

from docketry.llm.arrays import get_bytes_and_offsets, with_memory_release

# Together with the limit on feature count, this bounds the size of the vocabulary head.
MAX_HEAD_FEATURE_BYTES = 64
RUN_BYTES = 1 << 20

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_SEPARATOR = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
_CASE_FOLD_TABLE = _SEPARATOR.sub(b"\0", bytes(range(256)).lower())

_UINT32_MASK = 0xFFFFFFFF
_CRC_TABLE = np.array(
    [crc32(bytes([n]), _UINT32_MASK) ^ _UINT32_MASK for n in range(256)], np.uint32
)
_FEW_WORDS = 64


class FeatureBatch(NamedTuple):
    """A batch of n-grams of length ``order``, with the source row index and hash bucket of each."""

    order: int
    rows: np.ndarray
    buckets: np.ndarray


class Vocabulary(NamedTuple):
    """Feature hashing settings, plus precomputed CRC ``states`` and bigram buckets for the head.

    ``pairs`` encodes each bigram as ``first_word_id * len(words) + second_word_id``.
    """

    max_order: int
    n_buckets: int
    words: pa.Array
    states: np.ndarray
    pairs: pa.Array
    pair_buckets: np.ndarray

    @classmethod
    def of(cls, head: list[bytes], max_order: int, n_buckets: int) -> Vocabulary:
        """Build a vocabulary from the ``head`` features, including both words of each bigram."""
        words = sorted({word for feature in head for word in feature.split(b" ")})
        word_ids = {word: word_id for word_id, word in enumerate(words)}
        bigrams = [feature.split(b" ") for feature in head if b" " in feature]
        return cls(
            max_order,
            n_buckets,
            pa.array(words, pa.large_binary()),
            np.array([crc32(word) for word in words], np.uint32),
            pa.array(
                [word_ids[a] * len(words) + word_ids[b] for a, b in bigrams], pa.int64()
            ),
            np.array(
                [crc32(b" ".join(bigram)) % n_buckets for bigram in bigrams], np.uint32
            ),
        )

    def features(self, texts: pa.Array) -> Iterator[FeatureBatch]:
        """Yield the hashed features of ``texts`` in bounded batches, regardless of text length."""
        carry = np.full(1, -1), np.full(1, -1), np.zeros(1, np.uint32)
        for rows, words in iter_word_batches(texts):
            word_ids = _lookup_indices(self.words, words)
            in_tail = word_ids < 0
            states = np.zeros(len(words), np.uint32)
            states[~in_tail] = self.states[word_ids[~in_tail]]
            states[in_tail] = update_crc32(states[in_tail], words.filter(in_tail))
            yield FeatureBatch(1, rows, states % self.n_buckets)
            if self.max_order == 2:
                current = rows, word_ids, states
                prev_rows, *prev_ids_and_states = (
                    np.concatenate([a, b[:-1]]) for a, b in zip(carry, current)
                )
                buckets = self._pairs(*prev_ids_and_states, word_ids, words)
                same_row = prev_rows == rows
                yield FeatureBatch(2, rows[same_row], buckets[same_row])
                carry = [values[-1:] for values in current]

    def _pairs(
        self,
        first_ids: np.ndarray,
        first_states: np.ndarray,
        second_ids: np.ndarray,
        words: pa.Array,
    ) -> np.ndarray:
        keys = np.where(
            np.minimum(first_ids, second_ids) < 0,
            -1,
            first_ids * len(self.words) + second_ids,
        )
        bigram_ids = _lookup_indices(self.pairs, pa.array(keys))
        in_tail = bigram_ids < 0
        buckets = np.zeros(len(words), np.uint32)
        buckets[~in_tail] = self.pair_buckets[bigram_ids[~in_tail]]
        states_after_space = ~_crc_step(~first_states[in_tail], ord(" "))
        buckets[in_tail] = (
            update_crc32(states_after_space, words.filter(in_tail)) % self.n_buckets
        )
        return buckets


def find_frequent_features(texts: DataFrame, max_order: int, most: int) -> list[bytes]:
    """Return the most frequent n-grams in the ``text`` column, up to a limit of ``most``."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space = pa.scalar(b" ", pa.large_binary())
        for batch in batches:
            for _, words in iter_word_batches(batch["text"]):
                for order in range(1, max_order + 1):
                    shifted = (
                        words[shift : len(words) - order + shift + 1]
                        for shift in range(order)
                    )
                    ngrams, n = (
                        pc.binary_join_element_wise(*shifted, space)
                        .value_counts()
                        .flatten()
                    )
                    yield pa.record_batch({"feature": ngrams.cast(pa.binary()), "n": n})

    counts = texts.mapInArrow(
        with_memory_release(count_ngrams), "feature binary, n long"
    )
    counts = counts.filter(length("feature") <= MAX_HEAD_FEATURE_BYTES)
    totals = counts.groupBy("feature").agg(F.sum("n").alias("n")).filter("n > 1")
    return (
        totals.orderBy(desc("n"), "feature")
        .limit(most)
        .toArrow()["feature"]
        .to_pylist()
    )


def iter_word_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Tokenize ``texts`` and yield batches of (row indices, words), lowercasing ASCII only."""
    data, text_offsets = get_bytes_and_offsets(texts)
    start = 0
    while start < len(data):
        end = min(start + RUN_BYTES, len(data))
        end_of_text = int(text_offsets[np.searchsorted(text_offsets, end)])
        separator = _SEPARATOR.search(data, end, end_of_text)
        end = separator.start() if separator else end_of_text

        folded = np.frombuffer(
            data[start:end].tobytes().translate(_CASE_FOLD_TABLE), np.uint8
        )
        in_word = folded != 0
        at_boundary = np.concatenate([[True], ~in_word[:-1]])
        at_boundary[
            text_offsets[(start < text_offsets) & (text_offsets < end)] - start
        ] = True
        starts_word = in_word & at_boundary
        if len(word_starts := np.flatnonzero(starts_word)):
            word_bytes = folded[in_word]
            word_offsets = np.append(
                np.flatnonzero(starts_word[in_word]), len(word_bytes)
            )
            buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
            words = pa.Array.from_buffers(pa.large_binary(), len(word_starts), buffers)
            yield np.searchsorted(text_offsets, word_starts + start, "right") - 1, words
        start = end


def update_crc32(states: np.ndarray, words: pa.Array) -> np.ndarray:
    """Update each CRC-32 state with its word, vectorized byte by byte until few words remain."""
    data, offsets = get_bytes_and_offsets(words)
    registers = ~states
    positions = offsets[:-1]
    active = np.arange(len(words))
    while len(active) > _FEW_WORDS:
        registers[active] = _crc_step(registers[active], data[positions])
        has_more = positions + 1 < offsets[active + 1]
        positions = positions[has_more] + 1
        active = active[has_more]
    states = ~registers
    for index, position in zip(active.tolist(), positions.tolist()):
        states[index] = crc32(data[position : offsets[index + 1]], int(states[index]))
    return states


def _crc_step(registers: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    return _CRC_TABLE[(registers ^ byte) & 0xFF] ^ (registers >> 8)


def _lookup_indices(value_set: pa.Array, values: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)
