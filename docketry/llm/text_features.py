"""Language-agnostic text features: lengths, character class ratios and repetition."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docketry.llm.arrays import (
    get_bytes_and_offsets,
    run_start_mask,
    hash_words,
    map_characters,
    splitmix64,
    run_offsets,
    offsets_to_segment_ids,
)

PIECE_BYTES = 1 << 18

FEATURES = (
    "n_characters",
    "n_words",
    "n_lines",
    "characters_per_word",
    "words_per_line",
    "words_per_sentence",
    "letter_share",
    "capital_share",
    "digit_share",
    "space_share",
    "full_stop_share",
    "exclamation_share",
    "punctuation_share",
    "symbol_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "top_pair_share",
    "distinct_five_word_share",
    "distinct_line_share",
    "finished_line_share",
)

_N_CLASSES = 8
_SMALL, _CAPITAL, _DIGIT, _SPACE, _STOP, _EXCLAMATION, _PUNCTUATION, _SYMBOL = range(
    _N_CLASSES
)
_PUNCTUATION_CLASSES = (
    dict.fromkeys(".。…", _STOP)
    | dict.fromkeys("!?！？¡¿", _EXCLAMATION)
    | dict.fromkeys("#%&*@/\\_[]{}", _SYMBOL)
)
_HASH_BITS = 48
_HASH_MASK = (1 << _HASH_BITS) - 1
_NGRAM_SIZES = (1, 2, 5)
_CHARACTER_START, _WORD_END, _LINE_END = map(
    re.compile, (rb"[^\x80-\xbf]", rb"[ \t-\r]", rb"\n")
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text in a slice. Null and empty texts give all zeros.

    Very long texts are processed in chunks with the same result. Only the word and line hashes
    are kept in memory for the entire text.
    """
    texts = texts.fill_null("")
    is_long = pc.greater(pc.binary_length(texts), PIECE_BYTES)
    stats = _compute_text_stats(pc.if_else(is_long, "", texts))
    for row in pc.indices_nonzero(is_long).to_pylist():
        stats[:, row] = _compute_text_stats_chunked(texts[row : row + 1])

    class_counts = stats[:_N_CLASSES]
    n_words, n_lines, n_terminated, *repetition = stats[_N_CLASSES:]
    n_characters = class_counts.sum(axis=0)
    n_letters = class_counts[_SMALL] + class_counts[_CAPITAL]
    columns = [
        n_characters,
        n_words,
        n_lines,
        _safe_ratio(n_characters - class_counts[_SPACE], n_words),
        _safe_ratio(n_words, n_lines),
        _safe_ratio(n_words, class_counts[_STOP] + class_counts[_EXCLAMATION]),
        _safe_ratio(n_letters, n_characters),
        _safe_ratio(class_counts[_CAPITAL], n_letters),
        *_safe_ratio(class_counts[_DIGIT:], n_characters),
        *repetition,
        _safe_ratio(n_terminated, n_lines),
    ]
    return np.column_stack(columns).astype(np.float32)


def _compute_text_stats(texts: pa.Array) -> np.ndarray:
    """Return one column of statistics per text.

    The rows are the counts of characters by class, words, lines and lines with terminal
    punctuation, followed by the repetition ratios.
    """
    n_texts, (words, bounds) = len(texts), _hash_words(texts)
    rows = offsets_to_segment_ids(bounds)

    def compute_ngram_stats(n: int) -> tuple[np.ndarray, np.ndarray]:
        ngrams = _hash_ngrams(words, n)
        last_rows = rows[n - 1 :]
        in_same_text = last_rows == rows[: len(ngrams)]
        return _compute_repetition(
            ngrams[in_same_text], last_rows[in_same_text], n_texts
        )

    unigram_stats, bigram_stats, fivegram_stats = map(compute_ngram_stats, _NGRAM_SIZES)
    lines, line_rows, is_terminated = _split_lines(texts)
    line_counts = (
        np.bincount(row_ids, minlength=n_texts)
        for row_ids in (line_rows, line_rows[is_terminated])
    )
    line_stats = _compute_repetition(
        lines.indices.to_numpy().astype(np.uint64), line_rows, n_texts
    )
    counts = [*_count_char_classes(texts), np.diff(bounds), *line_counts]
    return np.vstack(
        [*counts, *unigram_stats, *bigram_stats, fivegram_stats[0], line_stats[0]]
    )


def _compute_text_stats_chunked(text: pa.Array) -> list[float]:
    """Chunked version of ``_compute_text_stats`` for a single non-empty text."""
    class_counts = sum(
        _count_char_classes(chunk)[:, 0]
        for chunk in _split_into_chunks(text, _CHARACTER_START)
    )
    line_hashes, n_terminated = [], 0
    for lines, _, is_terminated in map(
        _split_lines, _split_into_chunks(text, _LINE_END)
    ):
        hashes = np.array(
            [hash(line) for line in lines.dictionary.to_pylist()], np.int64
        )
        line_hashes.append(hashes[lines.indices.to_numpy()])
        n_terminated += is_terminated.sum()
    line_hashes = np.concatenate(line_hashes)
    words = np.concatenate(
        [_hash_words(chunk)[0] for chunk in _split_into_chunks(text, _WORD_END)]
    )

    def compute_ngram_stats(n: int) -> tuple[float, float]:
        ngrams = np.empty(max(len(words) - n + 1, 0), np.uint64)
        for start in range(0, len(ngrams), PIECE_BYTES):
            end = start + PIECE_BYTES
            ngrams[start:end] = _hash_ngrams(words[start : end + n - 1], n) & _HASH_MASK
        return _compute_repetition_in_place(ngrams)

    unigram_stats, bigram_stats, fivegram_stats = map(compute_ngram_stats, _NGRAM_SIZES)
    counts = [*class_counts, len(words), len(line_hashes), n_terminated]
    return [
        *counts,
        *unigram_stats,
        *bigram_stats,
        fivegram_stats[0],
        _compute_repetition_in_place(line_hashes)[0],
    ]


def _split_into_chunks(text: pa.Array, boundary: re.Pattern) -> Iterator[pa.Array]:
    """Yield zero-copy chunks of a text, each ending at the first boundary after ``PIECE_BYTES``."""
    data = get_bytes_and_offsets(text)[0]
    while len(data):
        end = (
            match.start()
            if (match := boundary.search(data, PIECE_BYTES))
            else len(data)
        )
        offsets = pa.py_buffer(np.array([0, end], np.int32))
        yield pa.StringArray.from_buffers(1, offsets, pa.py_buffer(data[:end]))
        data = data[end:]


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    classes, bounds = map_characters(texts, _classify_char)
    bin_ids = offsets_to_segment_ids(bounds) * _N_CLASSES + classes
    return (
        np.bincount(bin_ids, minlength=len(texts) * _N_CLASSES)
        .reshape(-1, _N_CLASSES)
        .T
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(pc.ascii_lower(texts), b" \t\n\v\f\r")


def _hash_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    ngrams = words
    for offset in range(1, n):
        ngrams = splitmix64(ngrams[:-1]) + words[offset:]
    return ngrams


def _split_lines(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return the trimmed non-blank lines, their row indices, and whether each ends a sentence."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(line_lists.flatten())
    is_nonempty = pc.not_equal(lines, "")
    lines = lines.filter(is_nonempty)
    rows = line_lists.value_parent_indices().filter(is_nonempty).to_numpy()
    is_terminated = pc.match_substring_regex(
        lines, r"""[.!?。…！？]["')»”]?$"""
    ).to_numpy(False)
    return lines.dictionary_encode(), rows, is_terminated


def _classify_char(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character.isupper():
        return _CAPITAL
    class_by_category = {"L": _SMALL, "M": _SMALL, "N": _DIGIT, "P": _PUNCTUATION}
    return _PUNCTUATION_CLASSES.get(
        character, class_by_category.get(category(character)[0], _SYMBOL)
    )


def _compute_repetition(
    codes: np.ndarray, rows: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of distinct items and the share of the most frequent item."""
    keys = np.sort(rows.astype(np.uint64) << _HASH_BITS | codes & _HASH_MASK)
    runs = run_offsets(keys)
    run_rows = (keys[runs[:-1]] >> _HASH_BITS).view(np.int64)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, run_rows, np.diff(runs))
    n_items = np.bincount(rows, minlength=n_texts)
    return _safe_ratio(np.bincount(run_rows, minlength=n_texts), n_items), _safe_ratio(
        max_counts, n_items
    )


def _compute_repetition_in_place(codes: np.ndarray) -> tuple[float, float]:
    """Single-text version of ``_compute_repetition``. Sorts ``codes`` in place to avoid a copy."""

    def no_run_exceeds(length: int) -> bool:
        return not (codes[length:] == codes[: len(codes) - length]).any()

    codes.sort()
    max_count = bisect_left(range(len(codes)), True, key=no_run_exceeds)
    return _safe_ratio(
        np.count_nonzero(run_start_mask(codes)), len(codes)
    ), _safe_ratio(max_count, len(codes))


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
