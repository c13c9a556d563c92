"""A minimal perfect hash of 128-bit digests, built inside a task."""

import numpy as np

from catalogflow.llm.arrays import GOLDEN_GAMMA, mix64, counts_to_offsets

# With two positions per digest, about 60% of digests are collision-free at each level.
POSITIONS_PER_DIGEST = 2


class PerfectHash:
    """Map n distinct digests, each a row of two 64-bit integers, to slots 0 to n - 1.

    Digests are hashed to positions in one bitmap per level. Collision-free digests set their bit, and colliding ones
    are rehashed into a smaller level. A digest's slot is its rank: the number of set bits before its own.
    """

    def __init__(self, digests: np.ndarray):
        ordered = digests[np.lexsort(digests.T)]
        distinct = pending = np.concatenate(
            (ordered[:1], ordered[1:][(ordered[1:] != ordered[:-1]).any(axis=1)])
        )
        self._owned: list[np.ndarray] = []
        while len(pending):
            n_positions = POSITIONS_PER_DIGEST * len(pending)
            positions = _places(pending, len(self._owned), n_positions)
            self._owned.append(np.bincount(positions, minlength=n_positions) == 1)
            pending = pending[~self._owned[-1][positions]]
        self.digests = np.empty_like(distinct)
        self.digests[self._unverified_slots(distinct)] = distinct

    def __len__(self) -> int:
        return len(self.digests)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot, or -1 if absent. Unknown digests can hash to any slot, so hits are verified."""
        slots = self._unverified_slots(digests)
        hit_idx = np.flatnonzero(slots >= 0)
        slots[
            hit_idx[(self.digests[slots[hit_idx]] != digests[hit_idx]).any(axis=1)]
        ] = -1
        return slots

    def _unverified_slots(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), -1)
        pending = np.arange(len(digests))
        slot_offset = 0
        for level, bitmap in enumerate(self._owned):
            positions = _places(digests[pending], level, len(bitmap))
            ranks = counts_to_offsets(bitmap) + slot_offset
            is_hit = bitmap[positions]
            slots[pending[is_hit]] = ranks[positions[is_hit]]
            pending, slot_offset = pending[~is_hit], ranks[-1]
        return slots


def _places(digests: np.ndarray, level: int, n_positions: int) -> np.ndarray:
    high, low = digests.astype(np.uint64).T
    return (
        mix64(mix64(high + np.full_like(high, level + 1) * GOLDEN_GAMMA) ^ low)
        % n_positions
    ).astype(np.int64)
