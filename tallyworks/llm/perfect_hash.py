"""A minimal perfect hash function for 128-bit digests, using about three bits per key (Limasset et al., 2017).

Keys are hashed into one bit array per level. Keys without a collision set their bit, and colliding
keys move on to the next level. A key's slot is the rank of its bit: the number of set bits before it.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallyworks.llm.batches import mix64, sizes_to_offsets

_BITS_PER_KEY = 2


def _hash_to_slot(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix64(digests[:, 0] ^ mix64(digests[:, 1] + np.uint64(level))) % np.uint64(size)
    ).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash, stored as each level's size in bits and all levels' bits packed into 64-bit words."""

    level_sizes: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, digests: np.ndarray) -> "PerfectHash":
        """Build the hash from one or more distinct digests, each a row of two unsigned 64-bit integers."""
        levels = []
        while len(digests):
            size = -(-_BITS_PER_KEY * len(digests) // 64) * 64
            positions = _hash_to_slot(digests, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            digests = digests[~levels[-1][positions]]
        words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls(np.array([len(level) for level in levels], "<i8"), words)

    @cached_property
    def _set_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.words))

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each key's unique slot, numbered consecutively from 0. Unknown digests get an arbitrary slot or -1."""
        slots = np.full(len(digests), -1)
        unresolved = np.arange(len(digests))
        for level, (start, size) in enumerate(
            zip(sizes_to_offsets(self.level_sizes), self.level_sizes)
        ):
            positions = start + _hash_to_slot(digests[unresolved], level, size)
            words = self.words[positions >> 6]
            bit_masks = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = words & bit_masks > 0
            slots[unresolved[is_set]] = (
                self._set_before[positions >> 6]
                + np.bitwise_count(words & bit_masks - 1)
            )[is_set]
            unresolved = unresolved[~is_set]
        return slots
