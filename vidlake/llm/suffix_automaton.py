"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1985)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every word n-gram of any item, using space linear in the total item length.

    A state represents the n-grams that share the same end positions. ``longest`` is the length of
    the longest one, and ``link`` is the suffix link.

    ``window`` maps an item's word count to the number of consecutive words required for a match.
    """

    def __init__(
        self,
        items: Iterable[tuple[Hashable, Sequence[bytes]]],
        window: Callable[[int], int],
    ):
        self.moves: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        items = [
            (item_id, words, window(len(words))) for item_id, words in items if words
        ]
        for _, words, _ in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

        self.shortest_window = min((size for _, _, size in items), default=1)
        items_by_window: dict[tuple[int, int], set] = defaultdict(set)
        for item_id, words, size in items:
            for state in self._window_states(words, size):
                items_by_window[state, size].add(item_id)
        # (window size, item ids) pairs per state. Interned, as most of an item's states share them.
        self.windows: dict[int, tuple[tuple[int, frozenset], ...]] = {}
        interned: dict[tuple, tuple] = {}
        for (state, size), item_ids in items_by_window.items():
            entry = (*self.windows.get(state, ()), (size, frozenset(item_ids)))
            self.windows[state] = interned.setdefault(entry, entry)
        # For each state, the nearest state with a window on its suffix chain, including itself.
        self.nearest = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            self.nearest[state] = (
                state if state in self.windows else self.nearest[self.link[state]]
            )

    def longest_matches(self, words: Iterable[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        transitions = self.moves
        link = self.link
        longest = self.longest
        state = length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = link[state]
                length = longest[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            yield state, length

    def occurrences(
        self, words: Iterable[bytes]
    ) -> Iterator[tuple[int, int, frozenset]]:
        """Yield the start, end and item ids of every window match."""
        for end, (state, length) in enumerate(self.longest_matches(words), 1):
            while state := self.nearest[state]:
                for size, item_ids in self.windows[state]:
                    if size <= length:
                        yield end - size, end, item_ids
                state = self.link[state]

    def _new_state(self, transitions: dict[bytes, int], link: int, longest: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.link) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """Extend the automaton from state ``last`` by one word and return the resulting state."""
        if word in self.moves[last]:
            return self._exact_successor(last, word)
        new_state = self._new_state({}, 0, self.longest[last] + 1)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_successor(last, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the transition target, cloning it first if it also represents longer n-grams."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _window_states(self, words: Sequence[bytes], size: int) -> Iterator[int]:
        state = 0
        for end, word in enumerate(words, 1):
            state = self.moves[state][word]
            while self.longest[self.link[state]] >= size:
                state = self.link[state]
            if end >= size:
                yield state
