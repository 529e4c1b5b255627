"""A generalized suffix automaton (Blumer et al., 1985) that accepts every token substring of any template."""

from collections.abc import Iterator, Sequence

import numpy as np


class SuffixAutomaton:
    """A suffix automaton over sequences of non-negative token ids, with at most two states per token."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        self._own_end: dict[int, tuple[int, int]] = {}
        last = 0
        for sequence_index, tokens in enumerate(sequences):
            for end, token in enumerate(tokens, 1):
                last = self._extend(last, token)
                self._own_end[last] = (sequence_index, end)
            # Append a unique separator so that matches cannot cross sequence boundaries.
            last = self._extend(last, -1 - sequence_index)
        self._children: list[list[int]] = [[] for _ in self._link]
        for state, parent in enumerate(self._link[1:], 1):
            self._children[parent].append(state)

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1

    def _extend(self, state: int, token: int) -> int:
        new_state = self._add_state({}, 0, self._longest[state] + 1)
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state < 0:
            return new_state
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            self._link[new_state] = target
            return new_state
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        self._link[target] = self._link[new_state] = clone
        return new_state

    def __len__(self) -> int:
        return len(self._link)

    def matching_statistics(
        self, tokens: Sequence[int], restarts: Sequence[bool]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each token.

        Matching resets at each token flagged in ``restarts``, so no match extends back past that token.
        """
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        states, lengths = [], []
        state = length = 0
        for token, restart in zip(tokens, restarts):
            if restart:
                state = length = 0
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(token, 0)
            length = length + 1 if state else 0
            states.append(state)
            lengths.append(length)
        return np.array(states, np.int64), np.array(lengths, np.int64)

    def extensions(self, state: int) -> Iterator[int]:
        """Yield ``state`` and all of its descendants in the suffix link tree."""
        stack = [state]
        while stack:
            state = stack.pop()
            yield state
            stack += self._children[state]

    def occurrences(self, state: int) -> list[tuple[int, int]]:
        """Return (sequence index, exclusive end position) for each occurrence of a state's substrings."""
        return [
            self._own_end[descendant]
            for descendant in self.extensions(state)
            if descendant in self._own_end
        ]
