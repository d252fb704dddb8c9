"""A minimal perfect hash function over 128-bit keys (Limasset et al., 2017).

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are
rehashed into a smaller array at the next level. A key's slot is the rank of its bit. The structure
uses under four bits per key and does not store the keys.
"""

from dataclasses import dataclass

import numpy as np

from shopweave.llm.arrays import RankedBits, lengths_to_offsets, mix64

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps a fixed set of n keys to 0..n-1. Each key is a row of two uint64 values."""

    level_sizes: np.ndarray
    bits: RankedBits

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash over ``keys``, which must be distinct."""
        levels: list[np.ndarray] = []
        while len(keys):
            size = max(64, _BITS_PER_KEY * len(keys))
            positions = _hash_to_slots(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            colliding_keys = keys[~levels[-1][positions]]
            if len(colliding_keys) == len(keys) and len(np.unique(keys, axis=0)) < len(
                keys
            ):
                raise ValueError("A perfect hash needs distinct keys.")
            keys = colliding_keys
        sizes = np.array([len(level) for level in levels], np.int64)
        return cls(sizes, RankedBits.of(np.concatenate([np.zeros(0, bool), *levels])))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offsets = lengths_to_offsets(self.level_sizes)
        for level, size in enumerate(self.level_sizes.tolist()):
            positions = level_offsets[level] + _hash_to_slots(
                keys[pending], level, size
            )
            is_set = self.bits.test(positions)
            slots[pending[is_set]] = self.bits.rank(positions[is_set])
            pending = pending[~is_set]
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + level) ^ keys[:, 1]) % size).astype(np.int64)
