"""Suffix records and sort keys for the difference-cover (DC3) algorithm.

A string is a matrix with one big-endian symbol per row. The symbol 0 terminates a text, and a
suffix only gets a record if it has the required number of symbols before the next terminator.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from docketry.llm.arrays import sizes_to_offsets, run_start_mask, splitmix64

# Difference cover {1, 2} modulo 3: a common shift of 0, 1 or 2 moves any two positions into it.
# A suffix's kind indexes these tuples: its position modulo 3, and its shifts into the cover.
_RESIDUES = (1, 2, 0)
_SHIFTS = ((0, 1), (0, 2), (1, 2))


def get_sample_positions(length: int) -> np.ndarray:
    """Return the positions in the cover, ordered so that consecutive triples are adjacent."""
    return np.concatenate([np.arange(1, length, 3), np.arange(2, length, 3)])


def has_full_prefix(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return a mask of the positions that start ``depth`` symbols with no terminator."""
    is_terminator = np.ones(len(symbols) + depth, bool)
    for column in symbols.T:
        is_terminator[: len(symbols)] &= column == 0
    terminator_counts = sizes_to_offsets(is_terminator)
    return terminator_counts[depth:-1] == terminator_counts[: len(symbols)]


def read(symbols: np.ndarray, positions: np.ndarray, count: int = 1) -> np.ndarray:
    """Gather the bytes of ``count`` symbols starting at each position, one row per position."""
    width = symbols.shape[1]
    if not len(positions):
        return np.zeros((0, count * width), np.uint8)
    windows = np.ndarray(
        len(symbols) - count + 1, f"V{count * width}", symbols, strides=width
    )
    return windows[positions].view(np.uint8).reshape(len(positions), -1)


def encode_symbols(numbers: np.ndarray, width: int) -> np.ndarray:
    """Encode integers as big-endian symbols of ``width`` bytes."""
    return np.ascontiguousarray(
        numbers.astype(">u8").view(np.uint8).reshape(-1, 8)[:, -width:]
    )


def decode_symbols(symbols: np.ndarray) -> np.ndarray:
    """Decode big-endian symbols of up to eight bytes into integers."""
    padded = np.zeros((len(symbols), 8), np.uint8)
    padded[:, -symbols.shape[1] :] = symbols
    return padded.view(">u8").ravel().astype(np.uint64)


@dataclass(frozen=True)
class PrefixOrder:
    """Orders suffixes directly by their first ``depth`` symbols. All records have the same kind."""

    width: int
    depth: int
    sampled: bool = False
    n_kinds = 1

    @property
    def record_width(self) -> int:
        """The record size in bytes."""
        return self.width * self.depth

    def places(self, symbols: np.ndarray) -> tuple[int, list[np.ndarray]]:
        """Return the length of the rank string and the indices in it that have a record."""
        has_record = has_full_prefix(symbols, self.depth)
        has_record = (
            has_record[get_sample_positions(len(symbols))]
            if self.sampled
            else has_record
        )
        return len(has_record), [np.flatnonzero(has_record)]

    def records(
        self, strings: list[np.ndarray], places: np.ndarray, kind: int
    ) -> np.ndarray:
        """Build the records at the indices in ``places``."""
        (symbols,) = strings
        positions = (
            get_sample_positions(len(symbols))[places] if self.sampled else places
        )
        return read(symbols, positions, self.depth)

    def keys(self, records: np.ndarray, kind: int, other_kind: int) -> np.ndarray:
        """Return the comparison key bytes of each record."""
        return np.ascontiguousarray(records[:, : self.record_width])


@dataclass(frozen=True)
class MergeOrder:
    """Orders all suffixes by exactly ``depth`` symbols, given the ranks of the sampled ones.

    A record holds a suffix's first two symbols, the ranks of the two sampled suffixes that start
    within its first three, and the trailing symbols that those ranks do not cover.
    """

    width: int
    rank_width: int
    depth: int
    n_kinds = 3

    @staticmethod
    def sample_depth(depth: int) -> int:
        """Return the number of triples by which the sampled suffixes must be ranked."""
        return (depth - 2) // 3

    @property
    def record_width(self) -> int:
        """The record size in bytes."""
        return (2 + self.depth - self._reach) * self.width + 2 * self.rank_width

    @property
    def _reach(self) -> int:
        return 3 * self.sample_depth(self.depth)

    def places(self, symbols: np.ndarray) -> tuple[int, list[np.ndarray]]:
        """Return the length of the rank string and, per kind, the indices that have a record."""
        has_record = has_full_prefix(symbols, self.depth)
        return len(has_record), [
            3 * np.flatnonzero(has_record[residue::3]) + residue
            for residue in _RESIDUES
        ]

    def records(
        self, strings: list[np.ndarray], places: np.ndarray, kind: int
    ) -> np.ndarray:
        """Build the records of one kind at the indices in ``places``."""
        symbols, ranks = strings
        parts = [read(symbols, places, 2)]
        for shift in _SHIFTS[kind]:
            rank_offset = (
                (len(symbols) + 1) // 3 if (_RESIDUES[kind] + shift) % 3 == 2 else 0
            )
            parts.append(read(ranks, rank_offset + (places + shift) // 3))
        return np.hstack(
            [*parts, read(symbols, places + self._reach, self.depth - self._reach)]
        )

    def keys(self, records: np.ndarray, kind: int, other_kind: int) -> np.ndarray:
        """Return the key bytes for comparing ``kind`` with ``other_kind``, which may be equal."""
        shift = min(set(_SHIFTS[kind]) & set(_SHIFTS[other_kind]))
        rank_start = 2 * self.width + _SHIFTS[kind].index(shift) * self.rank_width
        tail_start = (2 + shift) * self.width + 2 * self.rank_width
        byte_ranges = (
            (0, shift * self.width),
            (rank_start, rank_start + self.rank_width),
            (tail_start, self.record_width),
        )
        return np.hstack([records[:, start:end] for start, end in byte_ranges])


SuffixOrder = PrefixOrder | MergeOrder


def to_sort_keys(keys: np.ndarray) -> np.ndarray:
    """View rows of bytes as fixed-width strings that NumPy compares lexicographically."""
    return keys.view(f"S{keys.shape[1]}").ravel()


def deduplicate_records(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by hash and return one record per run of duplicates, plus each input's run ID."""
    if not len(records):
        return records, np.zeros(0, np.intp)
    padded = (
        np.pad(records, [(0, 0), (0, 8 - records.shape[1])])
        if records.shape[1] < 8
        else records
    )
    last_offset = padded.shape[1] - 8
    words = [
        np.ndarray(len(padded), np.uint64, padded, offset, padded.shape[1]).copy()
        for offset in (*range(0, last_offset, 8), last_offset)
    ]
    hashes = splitmix64(words[0])
    for word in words[1:]:
        hashes = splitmix64(hashes + word)
    indexed_hashes = np.sort(hashes << 32 | np.arange(len(padded), dtype=np.uint64))
    order = (indexed_hashes & 0xFFFFFFFF).view(np.int64)
    is_run_start = np.logical_or.reduce([run_start_mask(word[order]) for word in words])
    run_ids = np.empty(len(padded), np.intp)
    run_ids[order] = np.cumsum(is_run_start) - 1
    return read(records, order[is_run_start]), run_ids


def compute_merged_ranks(
    order: SuffixOrder, records_by_kind: list[np.ndarray]
) -> list[np.ndarray]:
    """Rank each kind's records by the number of records of any kind with a smaller prefix.

    Each kind is sorted, then each pair of kinds is merged using their common shift. Adjacent
    prefixes are compared so that ties get the same rank.
    """
    sort_indices = [
        _argsort(order.keys(records, kind, kind))
        for kind, records in enumerate(records_by_kind)
    ]
    records_by_kind = [
        read(records, indices)
        for records, indices in zip(records_by_kind, sort_indices)
    ]
    kind_ranks = [
        _find_run_starts(to_sort_keys(order.keys(rows, kind, kind)))
        for kind, rows in enumerate(records_by_kind)
    ]
    merged_ranks = [ranks.copy() for ranks in kind_ranks]
    for left, right in combinations(range(order.n_kinds), 2):
        keys = [
            order.keys(records_by_kind[left], left, right),
            order.keys(records_by_kind[right], right, left),
        ]
        keys = to_sort_keys(np.vstack(keys))
        merge_indices = np.argsort(keys, kind="stable")
        pair_ranks = _restore_order(
            _find_run_starts(keys[merge_indices]), merge_indices
        )
        merged_ranks[left] += pair_ranks[: len(kind_ranks[left])] - kind_ranks[left]
        merged_ranks[right] += pair_ranks[len(kind_ranks[left]) :] - kind_ranks[right]
    return list(map(_restore_order, merged_ranks, sort_indices))


def _argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort keys, presorting the leading bytes as integers to speed up the slow string sort."""
    presort_indices = np.argsort(decode_symbols(keys[:, :8]))
    return presort_indices[
        np.argsort(to_sort_keys(keys)[presort_indices], kind="stable")
    ]


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(values)) * run_start_mask(values))


def _restore_order(values: np.ndarray, sorting: np.ndarray) -> np.ndarray:
    restored = np.empty_like(values)
    restored[sorting] = values
    return restored
