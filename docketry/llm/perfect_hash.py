"""Multi-level minimal perfect hashing of 128-bit digests (BBHash; Limasset et al., 2017)."""

from __future__ import annotations

import numpy as np

from docketry.llm.arrays import run_start_mask, splitmix64

_CELLS_PER_KEY = 2


class MinimalPerfectHash:
    """Maps ``n`` distinct digests to slots 0 to ``n - 1``. Each digest is a row of two integers.

    Each level hashes the remaining digests into an array of cells. Digests without a collision are
    assigned there, and the rest move to the next level. A slot is the rank of its cell among all
    occupied cells. ``digests`` stores each slot's digest and is used to verify every lookup.
    """

    def __init__(self, digests: np.ndarray) -> None:
        ordered = digests[np.lexsort(digests.T)]
        distinct = pending = ordered[
            run_start_mask(ordered[:, 0]) | run_start_mask(ordered[:, 1])
        ]
        self._levels: list[np.ndarray] = []
        while len(pending):
            n_cells = _CELLS_PER_KEY * len(pending)
            cells = _hash_to_cells(pending, len(self._levels), n_cells)
            self._levels.append(np.bincount(cells, minlength=n_cells) == 1)
            pending = pending[~self._levels[-1][cells]]
        self.digests = np.zeros_like(distinct)
        self.digests[self._ranks(distinct)] = distinct

    def __len__(self) -> int:
        return len(self.digests)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return the slot of each digest, raising ``KeyError`` if any digest is unknown."""
        slots = self._ranks(digests)
        if (slots < 0).any() or (self.digests[slots] != digests).any():
            raise KeyError("a digest has no slot of its own")
        return slots

    def _ranks(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), -1)
        pending = np.arange(len(digests))
        rank_offset = 0
        for level, occupied in enumerate(self._levels):
            cells = _hash_to_cells(digests[pending], level, len(occupied))
            ranks = np.cumsum(occupied) + rank_offset
            found = occupied[cells]
            slots[pending[found]] = ranks[cells[found]] - 1
            pending, rank_offset = pending[~found], ranks[-1]
        return slots


def _hash_to_cells(digests: np.ndarray, level: int, n_cells: int) -> np.ndarray:
    return (
        splitmix64(splitmix64(digests[:, 0] + level) ^ digests[:, 1]) % n_cells
    ).view(np.int64)
