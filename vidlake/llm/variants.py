"""Searching the variants that share some min-hashes for ones that repeat another, inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from vidlake.llm import arrays
from vidlake.llm.compact_windows import PassageConfig, are_similar
from vidlake.llm.verification import (
    Text,
    find_similar_starts,
    isin_sorted,
    trim_to_match,
)

# A search looks at this many sources at once, and then at twice as many each time.
_INITIAL_SOURCE_COUNT = 16


class Tiles:
    """Lists of variants, numbered through. Each begins with its sources, in the order of their ids.

    A variant has the words from ``origin`` on, within a passage's reach of its ``centre``. If it
    ``asks``, its passages that start from ``open_from`` up to ``open_to`` need a source.
    """

    def __init__(self, tiles: pa.ListArray, passages: PassageConfig):
        rows = pa.RecordBatch.from_struct_array(tiles.flatten())
        self.passages = passages
        self.rows = {
            name: rows[name].to_numpy(zero_copy_only=False)
            for name in rows.schema.names
        }
        self.tile_offsets = arrays.lengths_to_offsets(tiles.value_lengths().to_numpy())
        self.tile = arrays.offsets_to_segment_ids(self.tile_offsets)
        self.text = Text.of(self.rows["words"], passages.shingle_words)
        # One per word. Those that run over the end of a variant only loosen the filters.
        self.shingles = np.pad(self.text.shingles, (0, passages.shingle_words - 1))
        self.offsets = arrays.lengths_to_offsets(
            [len(data) // 8 for data in self.rows["words"]]
        )
        self.owner = arrays.offsets_to_segment_ids(self.offsets)
        self.came_earlier, self.recurs, self.counts_from = self._uses()
        # The number of different shingles per passage, and the least such number per row.
        self.sizes = self._different(np.arange(len(self.shingles)))
        fits = (
            np.arange(len(self.sizes)) + passages.words <= self.offsets[self.owner + 1]
        )
        sizes = np.where(fits, self.sizes, passages.width)
        self.least = np.minimum.reduceat(sizes, self.offsets[:-1])

    def partners(self) -> Iterator[dict]:
        """For the windows whose passages repeat an earlier variant, where that variant is."""
        for row, starts in self._hopeful():
            for source in self._search(row, starts):
                yield {
                    "doc_id": self.rows["doc_id"][row],
                    "window": self.rows["window"][row],
                    "source_id": self.rows["doc_id"][source],
                    "source_centre": self.rows["centre"][source],
                }

    def _uses(self) -> tuple[np.ndarray, ...]:
        """Per shingle: if it came earlier, recurs in its row, and from which start it is new."""
        salted = self.shingles + self.tile[self.owner].astype(np.uint64)
        order = np.argsort(salted, kind="stable")
        (first, last), owners = arrays.find_runs(salted[order]), self.owner[order]
        holders = np.repeat(owners[first], last - first + 1)
        ids = self.rows["doc_id"]
        came_earlier = np.zeros(len(order), bool)
        previous = np.empty_like(order)
        came_earlier[order] = ~self.rows["only_asks"][holders] & (
            ids[holders] < ids[owners]
        )
        previous[order[1:]] = order[:-1]
        previous[order[first]] = -1
        recurs = previous >= self.offsets[self.owner]
        recurs[previous[recurs]] = True
        out_of_reach = np.arange(len(order)) - self.passages.width
        return came_earlier, recurs, np.maximum(previous, out_of_reach) + 1

    def _different(self, positions: np.ndarray) -> np.ndarray:
        """Per passage, how many different shingles it has at some positions."""
        steps = np.bincount(
            self.counts_from[positions], minlength=len(self.shingles) + 1
        )
        steps[positions + 1] -= 1
        return steps.cumsum()[:-1]

    def _may_be_alike(self, starts: np.ndarray, lacking: np.ndarray, least: np.ndarray):
        """False where sources whose passages have ``least`` shingles or more lack too many."""
        sizes = self.sizes[starts]
        return 100 * (sizes - lacking) >= self.passages.percent * np.maximum(
            sizes, least + lacking
        )

    def _hopeful(self) -> Iterator[tuple[int, np.ndarray]]:
        """Per row the open passages that all earlier sources together have enough of.

        This clears the many texts that share only a common line, without comparing any two.
        """
        rows, width = self.rows, self.passages.width
        counts = (rows["open_to"] - rows["open_from"]) * rows["asks"]
        starts = arrays.ranges(
            self.offsets[:-1] + rows["open_from"] - rows["origin"], counts
        )
        lacking = self._different(np.flatnonzero(~self.came_earlier))[starts]
        least = np.minimum.reduceat(self.least, self.tile_offsets[:-1])[self.tile]
        starts = starts[self._may_be_alike(starts, lacking, least[self.owner[starts]])]
        has_ends = self._has_ends(
            starts, *self.came_earlier[[starts, starts + width - 1]]
        )
        starts = starts[self._is("unmatched", starts) | has_ends]
        for first, last in zip(*arrays.find_runs(self.owner[starts])):
            row = self.owner[starts[first]]
            yield row, starts[first : last + 1] - self.offsets[row]

    def _search(self, row: int, starts: np.ndarray) -> Iterator[int]:
        """Try all earlier sources in order, until each passage repeats one up to its uncut ends."""
        for sources in self._sources(row):
            possible = self._possible(row, starts, sources)
            while len(hits := np.flatnonzero(possible.any(axis=1))):
                source = sources[hits[0]]
                tried = starts[possible[hits[0]]]
                possible[hits[0]] = False
                if len(alike := self._repeating(row, tried, source)):
                    left = ~np.isin(starts, alike)
                    starts, possible = starts[left], possible[:, left]
                    yield source
            if not len(starts):
                return

    def _repeating(self, row: int, starts: np.ndarray, source: int) -> np.ndarray:
        """The passages that are like one of the source, and match it at their uncut ends."""
        own, other = (
            self.text.part(*self.offsets[at : at + 2]) for at in (row, source)
        )
        ours, theirs = (
            self.rows["centre"][[row, source]] - self.rows["origin"][[row, source]]
        )
        known = np.sort(other.shingles)
        width = self.passages.width
        aligned = (starts + theirs - ours).clip(0, len(known) - width)
        alike = are_similar(
            own.shingles, starts, other.shingles, aligned, self.passages
        )
        if len(rest := starts[~alike]):
            centres = np.full(len(rest), theirs)
            moved = find_similar_starts(
                own.shingles, rest, other.shingles, centres, self.passages
            )
            alike[starts.searchsorted(moved)] = True
        starts = starts[alike]
        heads, tails = isin_sorted(own.shingles, known)[[starts, starts + width - 1]]
        places = self.offsets[row] + starts
        for at in np.flatnonzero(~self._has_ends(places, heads, tails)):
            start, end = trim_to_match(
                own, starts[at], starts[at] + width, other, known
            )
            heads[at], tails[at] = start == starts[at], end == starts[at] + width
        return starts[self._has_ends(places, heads, tails)]

    def _sources(self, row: int) -> Iterator[np.ndarray]:
        """The sources of a row's tile that have a lesser id, in batches of growing size."""
        tile = slice(*self.tile_offsets[self.tile[row] :][:2])
        ids = self.rows["doc_id"]
        earlier = ~self.rows["only_asks"][tile] & (ids[tile] < ids[row])
        sources = tile.start + np.flatnonzero(earlier)
        size = _INITIAL_SOURCE_COUNT
        while len(sources):
            yield sources[:size]
            sources, size = sources[size:], 2 * size

    def _possible(
        self, row: int, starts: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        """Per source and passage, False if the source lacks an end of it or too many shingles.

        A passage that was trimmed off a repeat needs whole shingles at its ends. Among many sources
        one would have a single word by chance, and the cut would eat into the text around it.
        """
        width = self.passages.width
        places = self.offsets[row] + starts
        held = self._held(row, sources)
        own = np.arange(self.offsets[row], self.offsets[row + 1])[:, None]
        counted = (self.counts_from[own] <= places) & (places <= own)
        lacking = np.einsum(
            "ij,jk", (held < 0).astype(np.int32), counted.astype(np.int32)
        )
        enough = self._may_be_alike(places, lacking, self.least[sources, None])
        heads = held[:, starts] >= 0
        tails = held[:, starts + width - 1] >= 0
        if (
            by_words := enough & ~(heads & tails) & self._is("unmatched", places)
        ).any():
            which, passage = np.nonzero(by_words)
            inside = sliding_window_view(held >= 0, width, axis=1)[
                which, starts[passage]
            ]
            outermost = inside.argmax(axis=1), width - 1 - inside[:, ::-1].argmax(
                axis=1
            )
            for flags, shared, word in zip(
                (heads, tails), outermost, (0, self.passages.words - 1)
            ):
                anchors = held[which, starts[passage] + shared]
                near = self.text.words.take(
                    anchors - shared + word + [[-1], [0], [1]], mode="clip"
                )
                found = (near == self.text.words[places[passage] + word]).any(axis=0)
                flags[which, passage] |= found | self.recurs[anchors]
        return enough & self._has_ends(places, heads, tails)

    def _has_ends(
        self, starts: np.ndarray, heads: np.ndarray, tails: np.ndarray
    ) -> np.ndarray:
        """Whether both ends of some passages either match or are cut already."""
        return (heads | ~self._is("head", starts)) & (tails | ~self._is("tail", starts))

    def _is(self, state: str, starts: np.ndarray) -> np.ndarray:
        """Whether some passages lie in the interval that their row gives for a state."""
        rows, owners = self.rows, self.owner[starts]
        starts = starts - self.offsets[owners] + rows["origin"][owners]
        return (rows[f"{state}_from"][owners] <= starts) & (
            starts < rows[f"{state}_to"][owners]
        )

    def _held(self, row: int, sources: np.ndarray) -> np.ndarray:
        """A place where each of some consecutive sources has each shingle of a row, or else -1."""
        values = self.shingles
        own = self.shingles[self._place(row)]
        theirs = slice(self.offsets[sources[0]], self.offsets[sources[-1] + 1])
        known = np.sort(own)
        places = known.searchsorted(values[theirs], "right") - 1
        found = np.flatnonzero(known[places] == values[theirs])
        held = np.full((len(sources), len(known)), -1)
        held[self.owner[theirs][found] - sources[0], places[found]] = (
            theirs.start + found
        )
        return held[:, known.searchsorted(own, "right") - 1]

    def _place(self, row: int) -> slice:
        return slice(self.offsets[row], self.offsets[row + 1])
