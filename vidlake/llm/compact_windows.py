"""Compact windows: all passages of a text, grouped by their min-hashes (Peng, Wang, Deng, 2023).

The Cartesian tree of a text's shingle hashes has the minimum hash at its root, with subtrees built
from the hashes to its left and right. Every passage that lies within a node's subtree and includes
the node has that node's hash as its min-hash. Only about one node in 24 is wide enough for a
50-word passage, so those nodes are enough to represent all passages.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from vidlake.llm import arrays

_POSITION_MASK = np.uint64(2**32 - 1)
_PASSAGE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class PassageConfig:
    """Similarity threshold and candidate search settings for duplicate passages.

    Two passages of ``words`` words match if their shingle sets have a Jaccard similarity of at
    least ``percent`` percent. A passage is a candidate if at least ``min_hashes`` of its ``hashes``
    min-hashes occur earlier.
    """

    words: int = 50
    shingle_words: int = 5
    percent: int = 80
    hashes: int = 4
    min_hashes: int = 2

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.words
            and 1 <= self.min_hashes <= self.hashes
        ):
            raise ValueError(
                "a passage needs a shingle, and min_hashes must be from 1 to hashes"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.shingle_words + 1


class Windows(NamedTuple):
    """Ranges of passage starts, ``first`` to ``last``, whose min-hash shingle is at ``centre``."""

    minhash: np.ndarray
    centre: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, selection: np.ndarray) -> Windows:
        return Windows(*(column[selection] for column in self))

    def starts(self) -> np.ndarray:
        return arrays.ranges(self.first, self.last - self.first + 1)


def compact_windows(
    shingles: np.ndarray, offsets: np.ndarray, config: PassageConfig
) -> Windows:
    """Return the Cartesian tree nodes wide enough for a passage, per text and hash function.

    Each such node is the lowest common ancestor, and therefore the minimum, of some passage. Range
    minima are computed by doubling, so the number of steps is independent of the tree's shape.
    Ties go to the leftmost hash. Windows are sorted by min-hash, then by position.
    """
    starts = arrays.ranges(
        offsets[:-1], (np.diff(offsets) - config.width + 1).clip(min=0)
    )
    positions = np.arange(len(shingles), dtype=np.uint64)
    windows_per_seed = []
    for seed in arrays.odd_seeds(config.hashes):
        minima = (shingles * seed) & ~_POSITION_MASK | positions
        range_size = 1
        while step := min(range_size, config.width - range_size):
            minima = np.minimum(minima[:-step], minima[step:])
            range_size = range_size + step
        centres = (minima[starts] & _POSITION_MASK).view(np.int64)
        first, last = arrays.find_runs(centres)
        minhash = (shingles[centres[first]] * seed).view(np.int64)
        windows_per_seed.append([minhash, centres[first], starts[first], starts[last]])
    windows = Windows(*np.hstack(windows_per_seed))
    return windows.take(np.argsort(windows.minhash, kind="stable"))


def fingerprint_passages(shingles: np.ndarray, width: int) -> np.ndarray:
    """Return a rolling hash of the ``width`` shingles at each start position."""
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), shingles.cumsum()])
    return (prefix_sums[width:] - prefix_sums[:-width]).view(np.int64)


def are_similar(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    config: PassageConfig,
) -> np.ndarray:
    """Return whether each pair of passages from ``left`` and ``right`` meets the Jaccard threshold."""

    def count_distinct(rows: np.ndarray) -> np.ndarray:
        return 1 + np.count_nonzero(np.diff(np.sort(rows)), axis=1)

    is_similar = np.zeros(len(left_starts), bool)
    for start in range(0, len(left_starts), _PASSAGE_BATCH_SIZE):
        batch = slice(start, start + _PASSAGE_BATCH_SIZE)
        left_rows = sliding_window_view(left, config.width)[left_starts[batch]]
        right_rows = sliding_window_view(right, config.width)[right_starts[batch]]
        union = count_distinct(np.hstack([left_rows, right_rows]))
        is_similar[batch] = (
            100 * (count_distinct(left_rows) + count_distinct(right_rows) - union)
            >= config.percent * union
        )
    return is_similar
