"""Compute hashed word shingle sets and the overlap between two sets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docketry.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    hash_words,
    splitmix64,
    hash_multipliers,
)

_WHITESPACE = b" \t\n\v\f\r"


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's word shingles, and the per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words yields one shingle of all its words, and a text with no words yields none.
    """
    word_hashes, offsets = hash_words(pc.ascii_lower(texts), _WHITESPACE)
    n_words = np.diff(offsets)
    n_remaining = np.repeat(offsets[1:], n_words) - np.arange(len(word_hashes))
    padded = np.concatenate([word_hashes, np.zeros(shingle_size, np.uint64)])
    weights = hash_multipliers(shingle_size)
    sums = sum(
        padded[i : i + len(word_hashes)] * weights[i] for i in range(shingle_size)
    )
    is_shingle_start = n_remaining >= shingle_size
    for start in offsets[:-1][(0 < n_words) & (n_words < shingle_size)]:
        sums[start] = (
            word_hashes[start : start + n_remaining[start]]
            @ weights[: n_remaining[start]]
        )
        is_shingle_start[start] = True

    hashes = splitmix64(sums[is_shingle_start])
    offsets = sizes_to_offsets(np.maximum(n_words - shingle_size + 1, n_words > 0))
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = run_start_mask(hashes)
    is_first[offsets[:-1][n_words > 0]] = True
    distinct_indices = np.flatnonzero(is_first)
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def overlap_if_at_least(
    one: np.ndarray, other: np.ndarray, needed: int, depth: int = 2
) -> int:
    """Return the overlap of two sorted sets, or 0 if the suffix filter proves it below ``needed``."""
    if _overlap_upper_bound(one, other, depth) < needed:
        return 0
    return int(
        np.count_nonzero(other.take(other.searchsorted(one), mode="clip") == one)
    )


def _overlap_upper_bound(one: np.ndarray, other: np.ndarray, depth: int) -> int:
    """Bound the overlap by recursively splitting at a pivot and taking the smaller size per side."""
    if not depth or not len(one) or not len(other):
        return min(len(one), len(other))
    mid = len(one) // 2
    split = int(other.searchsorted(one[mid]))
    pivot_match = int(split < len(other) and other[split] == one[mid])
    left_bound = _overlap_upper_bound(one[:mid], other[:split], depth - 1)
    return (
        left_bound
        + pivot_match
        + _overlap_upper_bound(one[mid + 1 :], other[split + pivot_match :], depth - 1)
    )
