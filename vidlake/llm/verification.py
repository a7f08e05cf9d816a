"""Verifying the passages of one document against excerpts of earlier ones, inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from vidlake.llm import arrays
from vidlake.llm.compact_windows import (
    PassageConfig,
    Windows,
    are_similar,
    compact_windows,
    fingerprint_passages,
)

# Intervals of shingles, each with the id of the document that it repeats.
Repeats = list[tuple[int, int, int]]
# The intervals in which a variant's passages start that are not wholly cut, whose first word is not
# cut, whose last word is not, and that were not part of any repeat before it was trimmed.
_STATES = ("open", "head", "tail", "unmatched")
VARIANT_POSITION_FIELDS = (
    "window",
    "centre",
    *(f"{s}_{side}" for s in _STATES for side in ("from", "to")),
)


class Text(NamedTuple):
    """The hashes of some words, and of the shingles that begin with them."""

    words: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of(cls, parts: Iterable[bytes], shingle_words: int) -> Text:
        """Packed word hashes, one part after the other. Shingles hash as in ``Words.shingles``."""
        words = np.frombuffer(b"".join(parts), np.uint64)
        rolled = words
        for step in range(1, shingle_words):
            rolled = rolled[:-1] * arrays.GOLDEN_GAMMA + words[step:]
        return cls(words, arrays.mix64(rolled))

    def part(self, start: int, end: int) -> Text:
        """The words from ``start`` up to ``end``, with the shingles that lie within them."""
        overhang = len(self.words) - len(self.shingles)
        return Text(self.words[start:end], self.shingles[start : end - overhang])


class Excerpts(NamedTuple):
    """Word hashes of some sources, with the ``centres`` of the windows that ``keys`` asked for.

    Source i has the keys from ``offsets[i]`` to ``offsets[i + 1]``. Its id is None for min-hashes
    that recur within the first document that has them.
    """

    source_ids: list[int | None]
    words: list[bytes]
    offsets: np.ndarray
    keys: np.ndarray
    centres: np.ndarray


class Candidate:
    """A document's text, and what the excerpts so far have shown about each of its passages.

    With each window, ``margin`` more passages on either side of it are verified.
    """

    def __init__(self, text: Text, passages: PassageConfig, margin: int = 0):
        self.text, shingles = text, text.shingles
        self.shingles = shingles
        self.passages = passages
        self.margin = margin
        self.windows = compact_windows(shingles, np.array([0, len(shingles)]), passages)
        self.prints = fingerprint_passages(shingles, passages.width)
        self.distinct, first_uses = np.unique(shingles, return_index=True)
        self.is_first_use = np.zeros(len(shingles), bool)
        self.is_first_use[first_uses] = True
        # Per passage: how many min-hashes came earlier, whether it did itself, and if it lies in a
        # repeat before and after trimming.
        self.seen_before = np.zeros(len(self.prints), np.int64)
        self.copied, self.matched, self.cut = np.zeros((3, len(self.prints)), bool)
        # The numbers of the windows whose min-hash came earlier.
        self.known = np.zeros(0, np.int64)

    def match_minhashes(self, excerpts: Excerpts) -> Repeats:
        """What repeats some excerpts whose keys are min-hashes."""
        minhashes = self.windows.minhash
        sources = arrays.offsets_to_segment_ids(excerpts.offsets)
        is_own = np.array([source_id is None for source_id in excerpts.source_ids])[
            sources
        ]
        first = np.searchsorted(minhashes, excerpts.keys) + is_own
        counts = np.searchsorted(minhashes, excerpts.keys, "right") - first
        numbers = arrays.ranges(first, counts)
        centres = np.repeat(excerpts.centres, counts)
        starts = self.windows.take(numbers).starts()
        self.seen_before += np.bincount(starts, minlength=len(self.prints))
        self.known = numbers
        offsets = arrays.lengths_to_offsets(counts)[excerpts.offsets]
        return self.match_windows(
            excerpts._replace(offsets=offsets, keys=numbers, centres=centres)
        )

    def match_windows(self, excerpts: Excerpts) -> Repeats:
        """What repeats some excerpts whose keys are the numbers of this document's windows."""
        source_ids, words, offsets, numbers, centres = excerpts
        sent = Text.of(words, self.passages.shingle_words)
        places = pairwise(arrays.lengths_to_offsets([len(data) // 8 for data in words]))
        return [
            (*interval, source_id)
            for source_id, place, (first, end) in zip(
                source_ids, places, pairwise(offsets)
            )
            if source_id is not None
            for interval in self._verify(
                numbers[first:end], centres[first:end], sent.part(*place)
            )
        ]

    def possible_copies(self) -> np.ndarray:
        """The starts of the passages whose min-hashes all came earlier, but that no excerpt had."""
        return np.flatnonzero((self.seen_before == self.passages.hashes) & ~self.copied)

    def variants(self) -> dict[str, np.ndarray] | None:
        """The runs of passages that have the same ``min_hashes`` min-hashes, all seen earlier.

        Those add up to the ``key``. Equal runs of different documents are the same ``variant``, and
        known copies are left out. ``window`` and ``centre`` are those of the least min-hash.
        """
        windows = self.windows
        members, first, end = _find_overlaps(
            windows, self.known, self.passages.min_hashes
        )
        is_new = np.less(*_trim_to_flagged(first, end, ~self.copied))
        if not is_new.any():
            return None
        members = members[:, is_new]
        first = first[is_new]
        end = end[is_new]
        keys = windows.minhash[members].sum(axis=0)
        least = members.min(axis=0)
        sums = arrays.lengths_to_offsets(self.prints)
        reach = self.passages.words
        cuts = arrays.lengths_to_offsets(self.cut)
        starts = np.arange(len(self.cut))
        heads = cuts[starts + 1] == cuts[np.maximum(starts + 1 - reach, 0)]
        tails = cuts[starts] == cuts[np.minimum(starts + reach, len(starts))]
        places = [least, windows.centre[least]]
        for state in (~self.cut, heads, tails, ~self.matched):
            places += _trim_to_flagged(first, end, state)
        return {
            "key": keys,
            "variant": _disambiguate_hashes(keys + sums[end] - sums[first]),
            **dict(zip(VARIANT_POSITION_FIELDS, np.array(places, np.int32))),
        }

    def _verify(
        self, numbers: np.ndarray, centres: np.ndarray, source: Text
    ) -> Iterator[tuple]:
        """Compare the passages of some windows with those around the centres of one excerpt."""
        other = source.shingles
        width = self.passages.width
        known = np.sort(other)
        duplicates = np.count_nonzero(known[1:] == known[:-1])
        if not self._shares_enough(known, duplicates):
            return
        windows = self.windows.take(numbers)
        windows = windows._replace(
            first=np.maximum(windows.first - self.margin, 0),
            last=np.minimum(windows.last + self.margin, len(self.prints) - 1),
        )
        starts, others = _align_passages(windows, centres, len(other) - width)
        alike = self.prints[starts] == fingerprint_passages(other, width)[others]
        self.copied[starts[alike]] = True
        if len(rest := np.flatnonzero(~alike)):
            rest = rest[
                may_be_similar(
                    self._lacking(starts[rest], known), duplicates, self.passages
                )
            ]
            alike[rest] = are_similar(
                self.shingles, starts[rest], other, others[rest], self.passages
            )
        found = starts[alike]
        if len(failed := starts[rest[~alike[rest]]]):
            # Words that were added or left out can move the best match off the aligned place.
            every = windows.starts()
            around = np.repeat(centres, windows.last - windows.first + 1)
            again = np.isin(every, np.setdiff1d(failed, found))
            moved = find_similar_starts(
                self.shingles, every[again], other, around[again], self.passages
            )
            found = np.concatenate([found, moved])
        for first, last in zip(*arrays.merge_intervals(found, found + width)):
            start, end = trim_to_match(self.text, first, last, source, known)
            if end - start >= width:
                self.matched[first : last - width + 1] = self.cut[
                    start : end - width + 1
                ] = True
                yield start, end

    def _shares_enough(self, known: np.ndarray, duplicates: int) -> bool:
        """False if the whole document has too few of an excerpt's shingles for any one passage."""
        at_most_shared = np.count_nonzero(isin_sorted(known, self.distinct))
        return 100 * at_most_shared >= self.passages.percent * (
            self.passages.width - duplicates
        )

    def _lacking(self, starts: np.ndarray, known: np.ndarray) -> np.ndarray:
        """At least how many different shingles each passage has that the source lacks."""
        width = self.passages.width
        first, end = arrays.merge_intervals(starts, starts + width)
        positions = arrays.ranges(first, end - first)
        is_new = self.is_first_use[positions] & ~isin_sorted(
            self.shingles[positions], known
        )
        lacking = arrays.lengths_to_offsets(is_new)
        places = np.searchsorted(positions, starts)
        return lacking[places + width] - lacking[places]


def may_be_similar(
    lacking: np.ndarray, duplicates: np.ndarray | int, passages: PassageConfig
) -> np.ndarray:
    """False where a source with so many duplicate shingles lacks too many of a passage's."""
    least_union = passages.width + np.maximum(lacking - duplicates, 0)
    return 100 * (passages.width - lacking) >= passages.percent * least_union


def find_similar_starts(
    own: np.ndarray,
    starts: np.ndarray,
    other: np.ndarray,
    centres: np.ndarray,
    passages: PassageConfig,
) -> np.ndarray:
    """The ``starts`` whose passage is like any passage of ``other`` that includes their centre."""
    first = (centres - passages.width + 1).clip(min=0)
    counts = centres.clip(max=len(other) - passages.width) - first + 1
    pairs = np.sort(np.repeat(starts, counts) << 32 | arrays.ranges(first, counts))
    starts, others = np.divmod(pairs[arrays.find_runs(pairs)[0]], 2**32)
    return starts[are_similar(own, starts, other, others, passages)]


def trim_to_match(
    own: Text, start: int, end: int, source: Text, known: np.ndarray
) -> tuple[int, int]:
    """Narrow a verified interval of shingles to its outermost words that match the source's.

    Those can lie beyond the outermost of the ``known`` shingles, which are the source's, sorted:
    one edit spoils every shingle that it is in.
    """
    size = len(own.words) - len(own.shingles) + 1
    first, last = (
        start + np.flatnonzero(isin_sorted(own.shingles[start:end], known))[[0, -1]]
    )
    before = own.words[start:first][::-1]
    after = own.words[last + size : end + size - 1]
    heads, tails = (
        np.flatnonzero(source.shingles == own.shingles[at]) for at in (first, last)
    )
    return (
        first - max(_match_length(before, source.words[:at][::-1]) for at in heads),
        last + 1 + max(_match_length(after, source.words[at + size :]) for at in tails),
    )


def _match_length(own: np.ndarray, other: np.ndarray) -> int:
    """How many words lead up to the last that matches: in place, or past one added or left out."""
    ours = own.tolist()
    theirs = other[: len(own) + 1].tolist()
    for count in range(len(ours), 0, -1):
        in_place = ours[count - 1 : count] == theirs[count - 1 : count]
        past_added = count > 1 and ours[1:count] == theirs[: count - 1]
        if in_place or past_added or ours[:count] == theirs[1 : count + 1]:
            return count
    return 0


def _find_overlaps(
    windows: Windows, numbers: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Each ``size`` of some windows that have passages in common, with the interval of those.

    Windows of one hash function never overlap, so each window is in only a few such sets.
    """
    numbers = numbers[np.argsort(windows.first[numbers], kind="stable")]
    first = windows.first[numbers]
    last = windows.last[numbers]
    members = np.arange(len(numbers))[None]
    for _ in range(size - 1):
        following = members[-1] + 1
        counts = np.searchsorted(first, last[members].min(axis=0), "right") - following
        members = np.vstack(
            [members.repeat(counts, axis=1), arrays.ranges(following, counts)]
        )
    return numbers[members], first[members[-1]], last[members].min(axis=0) + 1


def _trim_to_flagged(
    first: np.ndarray, end: np.ndarray, flags: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Intervals from their first to their last flagged position. Without one they are empty."""
    flagged = np.append(np.flatnonzero(flags), len(flags))
    left = flagged.searchsorted(first)
    right = flagged.searchsorted(end)
    return flagged[left], np.where(left < right, flagged[right - 1] + 1, flagged[left])


def _disambiguate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Each hash plus the number of times that it came before."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    numbered = np.empty_like(hashes)
    numbered[order] = ordered + np.arange(len(order)) - ordered.searchsorted(ordered)
    return numbered


def _align_passages(
    windows: Windows, centres: np.ndarray, last: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each passage of some windows with the source's one that has its centre in that place."""
    starts = windows.starts()
    shifts = np.repeat(centres - windows.centre, windows.last - windows.first + 1)
    pairs = np.sort(starts << 32 | (starts + shifts).clip(0, last))
    pairs = pairs[arrays.find_runs(pairs)[0]]
    return pairs >> 32, pairs & (2**32 - 1)


def isin_sorted(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[known.searchsorted(values, "right") - 1] == values
