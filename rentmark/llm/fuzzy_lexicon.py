"""Fuzzy-match words against a lexicon by intersecting its trie with Levenshtein automata."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentmark.llm.texts import sizes_to_offsets, to_utf8_buffer

# A term ending in this wildcard is a prefix term: it matches every word that starts with the prefix.
SUFFIX_WILDCARD = "*"
MAX_EDITS = 2
_DEAD_STATE = 0
_CODE_POINT_BITS = 21


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term (insertions, deletions, substitutions and adjacent transpositions).

    Short terms and prefix terms allow no edits, as they would produce too many false positives.
    """
    return 0 if term.endswith(SUFFIX_WILDCARD) else (len(term) >= 5) + (len(term) >= 9)


class FuzzyLexicon:
    """A lazily built DFA that accepts every word within the allowed edit distance of some term.

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit distance, plus the
    pending transpositions, each with the character it expects next. States are created on first use and transitions
    are cached, after which a character costs one lookup regardless of the size of the lexicon.
    """

    def __init__(self, terms: Sequence[str]):
        self._terms = terms
        self._children: list[dict[str, int]] = [{}]
        self._most_edits = [MAX_EDITS]
        self._term_at: dict[int, int] = {}
        for term_id, term in enumerate(terms):
            node = 0
            for char in term:
                node = self._children[node].setdefault(char, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._most_edits.append(0)
                self._most_edits[node] = max(
                    self._most_edits[node], allowed_edits(term)
                )
            self._term_at.setdefault(node, term_id)
        self._open_ended = {
            node
            for node, term_id in self._term_at.items()
            if terms[term_id].endswith(SUFFIX_WILDCARD)
        }

        self._states: list[tuple[frozenset, frozenset]] = []
        self._state_numbers: dict[tuple[frozenset, frozenset], int] = {}
        self._matches: list[tuple[int, int]] = []
        self._moves: dict[int, int] = {}
        self._state([])
        self._start = self._state([(0, 0)])

    def _state(
        self,
        frontier: list[tuple[int, int]],
        transpositions: Sequence[tuple[str, int, int]] = (),
    ) -> int:
        """Get or create the state id for the (node, edits) pairs and all nodes reachable from them by deletions."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._most_edits[node] + 1):
                min_edits[node] = edits
                frontier += [
                    (child, edits + (char != SUFFIX_WILDCARD))
                    for char, child in self._children[node].items()
                ]
        state = frozenset(min_edits.items()), frozenset(transpositions)
        if state not in self._state_numbers:
            self._state_numbers[state] = len(self._states)
            self._states.append(state)
            candidates = [
                (edits, self._term_at[node])
                for node, edits in min_edits.items()
                if node in self._term_at
            ]
            matches = [
                (edits, term_id)
                for edits, term_id in candidates
                if edits <= allowed_edits(self._terms[term_id])
            ]
            self._matches.append(min(matches, default=(0, -1)))
        return self._state_numbers[state]

    def _move(self, key: int) -> int:
        if key not in self._moves:
            state, code_point = divmod(key, 1 << _CODE_POINT_BITS)
            input_char, (nodes, transpositions), next_transpositions = (
                chr(code_point),
                self._states[state],
                [],
            )
            frontier = [
                (node, edits)
                for expected_char, node, edits in transpositions
                if expected_char == input_char
            ]
            for node, edits in nodes:
                frontier.append((node, edits + (node not in self._open_ended)))
                for char, child in self._children[node].items():
                    frontier.append((child, edits + (char != input_char)))
                    grandchild = self._children[child].get(input_char)
                    if grandchild is not None and edits < self._most_edits[grandchild]:
                        next_transpositions.append((char, grandchild, edits + 1))
            self._moves[key] = self._state(frontier, next_transpositions)
        return self._moves[key]

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (-1 if none matches) and edit distance. Ties go to the earlier term."""
        code_points = np.frombuffer(
            to_utf8_buffer(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(words).to_numpy()
        offsets = sizes_to_offsets(lengths)
        states = np.full(len(words), self._start)
        active = np.arange(len(words))
        # Beyond this length only prefix terms can match, so further characters do not change the result.
        for position in range(max(map(len, self._terms), default=0) + MAX_EDITS + 1):
            active = active[
                (lengths[active] > position) & (states[active] != _DEAD_STATE)
            ]
            keys = (
                states[active] << _CODE_POINT_BITS
                | code_points[offsets[active] + position]
            )
            distinct_keys, inverse = np.unique(keys, return_inverse=True)
            states[active] = np.fromiter(
                map(self._move, distinct_keys.tolist()), np.int64
            )[inverse]
        end_states, inverse = np.unique(states, return_inverse=True)
        edits, term_ids = (
            np.array([self._matches[state] for state in end_states], np.int64)
            .reshape(-1, 2)[inverse]
            .T
        )
        return term_ids, edits
