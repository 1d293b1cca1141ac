"""A minimal perfect hash function using about three bits per key (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into one bit array per level. A key with no collision sets its bit, and colliding keys move on to the
next, smaller level. A key's slot is its bit's rank (the number of set bits before it), so n keys map to 0 to n - 1.
"""

import math
from dataclasses import dataclass

import numpy as np

from tabassay.llm.bit_vector import BitVector, pack_bits
from tabassay.llm.words import mix64

BITS_PER_UNPLACED_KEY = 1.5


@dataclass(frozen=True)
class PerfectHash:
    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function over uint64 keys, ignoring duplicates."""
        remaining, levels = np.unique(keys), []
        while len(remaining):
            size = 64 * math.ceil(BITS_PER_UNPLACED_KEY * len(remaining) / 64)
            positions = _places(remaining, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            remaining = remaining[~levels[-1][positions]]
        return cls([len(level) for level in levels], b"".join(map(pack_bits, levels)))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key that was not indexed maps to -1 or to another key's slot."""
        bits = BitVector(self.bits)
        slots = np.full(len(keys), -1)
        remaining = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes):
            positions = level_start + _places(keys[remaining], level, size)
            is_set = bits.get(positions)
            slots[remaining[is_set]] = bits.rank(positions[is_set])
            remaining = remaining[~is_set]
            level_start = level_start + size
        return slots


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(mix64(keys) + np.uint64(level)) % np.uint64(size)).astype(np.int64)
