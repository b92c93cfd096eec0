"""A minimal perfect hash over known keys, a few bits each.

Keys are hashed into a bit array. Those that land alone keep their bit, the others go on to the
next, smaller array. A key's slot is the number of bits set before its own, so n keys get the slots
0 to n - 1. A key that was never added gets some slot or none: its stored fingerprint tells.
"""

from __future__ import annotations

import numpy as np

GAMMA = 1.5


def _position(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    """Place of each 128-bit key in the array of ``level``."""
    x = first ^ (second * np.uint64(2 * level + 1))
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return ((x ^ (x >> np.uint64(33))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Slots for keys given as two arrays of unsigned 64-bit hashes; the pairs must differ."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray) -> None:
        self.sizes, self.bits = sizes, bits
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def build(cls, first: np.ndarray, second: np.ndarray) -> PerfectHash:
        sizes, arrays = [], []
        while len(first):
            size = (int(len(first) * GAMMA) // 64 + 1) * 64
            at = _position(first, second, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            arrays.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = ~alone[at]
            first, second = first[left], second[left]
            if len(sizes) > 200:
                raise ValueError("two keys have the same hashes")
        return cls(np.array(sizes, np.int64), np.concatenate([np.empty(0, "<u8"), *arrays]))

    def slots(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 where the key is surely unknown."""
        found = np.full(len(first), -1, np.int64)
        left, base = np.arange(len(first)), 0
        for level, size in enumerate(self.sizes):
            at = _position(first[left], second[left], level, int(size)) + base
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            is_set = (self.bits[word] >> bit) & np.uint64(1) == 1
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            rank = self._before[word] + np.bitwise_count(below)
            found[left[is_set]] = rank[is_set]
            left, base = left[~is_set], base + int(size)
        return found
