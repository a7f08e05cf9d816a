"""A Bloom filter over 64-bit hashes."""

from __future__ import annotations

import numpy as np

from vidlake.llm import arrays

_PROBE_SEEDS = arrays.odd_seeds(6)


class BloomFilter:
    """A fixed-size set with no false negatives and a false positive rate that rises as it fills."""

    def __init__(self, n_bytes: int):
        self.bits = np.zeros(n_bytes, np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for seed in _PROBE_SEEDS:
            np.bitwise_or.at(self.bits, *self._byte_and_bit(hashes * seed))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may have been added."""
        indices = np.arange(len(hashes))
        for seed in _PROBE_SEEDS:
            byte_index, bit_mask = self._byte_and_bit(hashes[indices] * seed)
            indices = indices[(self.bits[byte_index] & bit_mask) > 0]
        return indices

    def _byte_and_bit(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        byte_index = (hashes >> 32) % len(self.bits)
        bit_mask = 1 << (hashes >> 29 & 7)
        return byte_index.astype(np.intp), bit_mask.astype(np.uint8)
