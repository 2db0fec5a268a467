"""A minimal perfect hash function over 128-bit keys, based on Limasset, Rizk, Chikhi and Peterlongo (2017).

Each level is a bit array. A key that hashes to a bit without colliding sets it; colliding keys move to the next,
smaller level. A key's slot is the rank of its bit, i.e. the number of set bits before it. This uses about 3.3 bits per
key, and the keys are not stored.
"""

from collections.abc import Sequence

import numpy as np

from wakeline.llm.arrays import lengths_to_offsets, mix64

_BITS_PER_KEY = 2


class PerfectHash:
    """Maps a fixed set of n keys, each given as two unsigned 64-bit halves, to unique slots 0 ... n - 1."""

    def __init__(self, level_sizes: Sequence[int], bits: bytes):
        self.level_sizes = list(level_sizes)
        self.bits = bits
        self._words = np.frombuffer(bits, "<u8")
        self._set_before = lengths_to_offsets(np.bitwise_count(self._words))

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        """Build the hash function for the given keys, which must be distinct."""
        level_sizes, levels = [], []
        while len(high):
            size = -(-len(high) * _BITS_PER_KEY // 64) * 64
            positions = _places(high, low, len(levels), size)
            is_singleton = np.bincount(positions, minlength=size) == 1
            if not is_singleton.any() and len(set(zip(high, low))) < len(high):
                raise ValueError("The keys of a perfect hash function must be distinct")
            level_sizes.append(size)
            levels.append(np.packbits(is_singleton, bitorder="little").tobytes())
            high = high[~is_singleton[positions]]
            low = low[~is_singleton[positions]]
        return cls(level_sizes, b"".join(levels))

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys map to -1 or another key's slot, so callers must check fingerprints."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        level_start = 0
        for level, size in enumerate(self.level_sizes):
            word, bit = np.divmod(
                level_start + _places(high[pending], low[pending], level, size), 64
            )
            prefix_bits = self._words[word] << (63 - bit).view(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                self._set_before[word] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
            level_start = level_start + size
        return slots


def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(high ^ mix64(low + np.uint64(level))) % np.uint64(size)).view(
        np.int64
    )
