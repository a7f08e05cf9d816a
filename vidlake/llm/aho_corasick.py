"""An Aho-Corasick automaton stored in flat arrays for vectorised matching across many words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

_CODE_POINT_BITS = 21


class Automaton:
    """A multi-pattern matcher whose states are pattern prefixes. State 0 is the empty prefix.

    ``failure`` links each state to its longest proper suffix that is also a state. ``longest`` maps
    each state to the index of the longest pattern it ends with, and ``shorter`` maps each pattern
    to the index of the next shorter pattern it ends with. Both are -1 if there is no such pattern.
    """

    def __init__(self, patterns: Sequence[str]):
        prefixes = {
            pattern[:end] for pattern in patterns for end in range(1, len(pattern) + 1)
        }
        states = {
            prefix: state
            for state, prefix in enumerate(["", *sorted(prefixes, key=len)])
        }
        pattern_ids = {pattern: index for index, pattern in enumerate(patterns)}
        self._moves: dict[int, int] = {}
        self._failure, self._longest = [0], [-1]
        for prefix, state in list(states.items())[1:]:
            parent = states[prefix[:-1]]
            code_point = ord(prefix[-1])
            self._failure.append(
                self._step(self._failure[parent], code_point) if parent else 0
            )
            self._longest.append(
                pattern_ids.get(prefix, self._longest[self._failure[state]])
            )
            self._moves[parent << _CODE_POINT_BITS | code_point] = state

        self.failure, self.longest = np.array(self._failure), np.array(self._longest)
        self.shorter = self.longest[
            self.failure[[states[pattern] for pattern in patterns]]
        ]
        self._move_index = pd.Index(list(self._moves))

    def longest_matches(self, word: str) -> Iterator[int]:
        """Yield the index of the longest pattern ending at each character, or -1 if none does."""
        state = 0
        for character in word:
            state = self._step(state, ord(character))
            yield self._longest[state]

    def step_all(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Advance a batch of states by one code point each."""
        next_states = (
            self._move_index.get_indexer(states << _CODE_POINT_BITS | code_points) + 1
        )
        unmatched = np.flatnonzero((next_states == 0) & (states > 0))
        if len(unmatched):
            next_states[unmatched] = self.step_all(
                self.failure[states[unmatched]], code_points[unmatched]
            )
        return next_states

    def _step(self, state: int, code_point: int) -> int:
        while (
            next_state := self._moves.get(state << _CODE_POINT_BITS | code_point, 0)
        ) == 0 and state:
            state = self._failure[state]
        return next_state
