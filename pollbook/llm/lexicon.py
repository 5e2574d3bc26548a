"""Fuzzy-match words against a lexicon by edit distance."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pollbook.llm.blocks import offsets_from_sizes

NO_MATCH = -1

_UNEXPLORED = -1
_DEAD, _START = 0, 1


class Term(NamedTuple):
    """A word that matches within ``edits`` insertions, deletions and substitutions. A stem allows any suffix."""

    spelling: str
    is_stem: bool = False
    edits: int = 0


class LexiconAutomaton:
    """The intersection of the Levenshtein automaton with the trie of a lexicon.

    A state is the set of (trie node, edit distance) pairs that are within their edit budget for the characters read
    so far. States and transitions are built lazily and cached in a transition table, so matching costs one lookup
    per character regardless of lexicon size and is vectorised across words.
    """

    def __init__(self, terms: Sequence[tuple]):
        self._terms = [Term(*term) for term in terms]
        # Symbols are indices into this array. The last entry is a sentinel beyond Unicode for all other characters.
        self._letters = np.array(
            [
                *sorted({ord(char) for term in self._terms for char in term.spelling}),
                1 << 21,
            ]
        )
        self._children: list[dict[int, int]] = [{}]
        self._budget = [max((term.edits for term in self._terms), default=0)]
        self._ending: list[list[int]] = [[]]
        for term_id, term in enumerate(self._terms):
            self._insert(term_id, term)
        self._stems = {
            node
            for node, term_ids in enumerate(self._ending)
            if any(self._terms[i].is_stem for i in term_ids)
        }

        self._states: list[frozenset] = []
        self._numbers: dict[frozenset, int] = {}
        self._matches: list[tuple[int, int]] = []
        self._table = np.full((2, len(self._letters)), _UNEXPLORED, np.int32)
        self._state([])
        self._state([(0, 0)])

    def _symbols(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        indices = np.searchsorted(self._letters, code_points)
        return np.where(
            self._letters[indices] == code_points, indices, len(self._letters) - 1
        )

    def _insert(self, term_id: int, term: Term) -> None:
        node = 0
        for symbol in self._symbols(term.spelling).tolist():
            node = self._children[node].setdefault(symbol, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._budget.append(0)
                self._ending.append([])
            self._budget[node] = max(self._budget[node], term.edits)
        self._ending[node].append(term_id)

    def _state(self, pending: list[tuple[int, int]]) -> int:
        """Get or create the state id for these (node, distance) pairs and all those reachable by deletions."""
        min_distances: dict[int, int] = {}
        while pending:
            node, distance = pending.pop()
            if distance < min_distances.get(node, self._budget[node] + 1):
                min_distances[node] = distance
                pending.extend(
                    (child, distance + 1) for child in self._children[node].values()
                )
        state = frozenset(min_distances.items())
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            candidates = (
                (distance, term_id)
                for node, distance in state
                for term_id in self._ending[node]
            )
            matches = (
                (distance, term_id)
                for distance, term_id in candidates
                if distance <= self._terms[term_id].edits
            )
            self._matches.append(min(matches, default=(0, NO_MATCH)))
            if len(self._states) > len(self._table):
                self._table = np.concatenate(
                    [self._table, np.full_like(self._table, _UNEXPLORED)]
                )
        return self._numbers[state]

    def _explore(self, state: int, symbol: int) -> None:
        successors = []
        for node, distance in self._states[state]:
            successors.append((node, distance + (node not in self._stems)))
            successors.extend(
                (child, distance + (label != symbol))
                for label, child in self._children[node].items()
            )
        next_state = self._state(successors)
        self._table[state, symbol] = next_state

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (the lowest on ties, or ``NO_MATCH``) and its edit distance."""
        symbols = self._symbols("".join(words.to_numpy(zero_copy_only=False)))
        offsets = offsets_from_sizes(pc.utf8_length(words).to_numpy())
        states = np.full(len(words), _START)
        positions = offsets[:-1].copy()
        active = np.flatnonzero(positions < offsets[1:])
        while len(active):
            table_indices = (
                states[active] * len(self._letters) + symbols[positions[active]]
            )
            for index in np.unique(
                table_indices[self._table.take(table_indices) == _UNEXPLORED]
            ).tolist():
                self._explore(*divmod(index, len(self._letters)))
            states[active] = self._table.take(table_indices)
            positions[active] += 1
            active = active[
                (states[active] != _DEAD) & (positions[active] < offsets[active + 1])
            ]
        distances, term_ids = np.array(self._matches)[states].T
        return term_ids, distances
