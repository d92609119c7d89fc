"""Fuzzy matching of words against a set of terms and stems.

The entries are stored in a trie. A Levenshtein automaton traverses it while reading a word: a state
is the set of trie nodes that the current prefix can reach within their edit budgets. All reachable
states are precomputed, so matching costs one table lookup per character.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.flat import Texts, lengths_to_offsets

NO_MATCH = -1

# Leetspeak: digits and symbols substituted for letters to evade filters.
_LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_DEAD, _START = 0, 1

# Maps (trie node, character needed to complete a pending transposition) to the edit count.
_State = dict[tuple[int, str], int]


def max_edit_distance(term: str, has_stem: bool = False) -> int:
    """Return how many insertions, deletions, substitutions or adjacent transpositions are allowed.

    A term that starts with a stem already matches any suffix, so it is allowed at most one edit.
    """
    return 0 if len(term) < 5 else 1 if len(term) < 9 or has_stem else 2


class Automaton(NamedTuple):
    """A deterministic finite automaton (DFA), serialized for storage in a table row.

    Attributes:
        letters: the alphabet, with ids starting at 1. All other characters have id 0.
        steps: the transition table: the next state as an int32 for each state and character id.
        distances: one byte per state with the edit distance of a word ending there, or NO_MATCH.
    """

    letters: str
    steps: bytes
    distances: bytes

    @classmethod
    def of(cls, edit_budgets: Mapping[str, int], stems: Sequence[str]) -> "Automaton":
        """Build a DFA matching terms within their `edit_budgets` and words starting with a stem."""
        trie = _Trie(edit_budgets, stems)
        alphabet = "".join(
            sorted({char for children in trie.children for char in children})
        )
        states: list[_State] = [{}, trie.start()]
        state_ids = {
            frozenset(state.items()): state_id for state_id, state in enumerate(states)
        }

        def get_or_add_state(state: _State) -> int:
            state_id = state_ids.setdefault(frozenset(state.items()), len(states))
            if state_id == len(states):
                states.append(state)
            return state_id

        transitions = []
        for state in states:
            default_state, next_states = trie.moves(state)
            transitions.append([get_or_add_state(default_state)] * (len(alphabet) + 1))
            for char, next_state in next_states.items():
                transitions[-1][alphabet.index(char) + 1] = get_or_add_state(next_state)
        distances = np.array([trie.distance(state) for state in states], np.int8)
        return cls(
            alphabet, np.array(transitions, "<i4").tobytes(), distances.tobytes()
        )

    def match(self, words: pa.Array) -> np.ndarray:
        """Return each word's edit distance to the closest matching entry, or NO_MATCH."""
        text = Texts.of(words).data.tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        transitions = np.frombuffer(self.steps, "<i4").reshape(
            -1, len(self.letters) + 1
        )
        char_id_lookup = self._letter_numbers()

        states = np.full(len(words), _START)
        active_rows = np.flatnonzero(np.diff(offsets))
        positions = offsets[active_rows]
        while len(active_rows):
            char_ids = char_id_lookup.take(code_points[positions], mode="clip")
            states[active_rows] = next_states = transitions[
                states[active_rows], char_ids
            ]
            is_active = (next_states != _DEAD) & (
                positions + 1 < offsets[active_rows + 1]
            )
            active_rows = active_rows[is_active]
            positions = positions[is_active] + 1
        return np.frombuffer(self.distances, np.int8)[states]

    def _letter_numbers(self) -> np.ndarray:
        """Map code points to character ids. The last entry covers all higher code points."""
        known_chars = [*self.letters, *_LEET_SUBSTITUTIONS]
        char_id_lookup = np.zeros(ord(max(known_chars)) + 2, np.int32)
        for char in known_chars:
            char_id_lookup[ord(char)] = (
                self.letters.find(_LEET_SUBSTITUTIONS.get(char, char)) + 1
            )
        return char_id_lookup


class _Trie:
    """A trie of terms and stems, with the transitions of the nondeterministic automaton over it."""

    def __init__(self, edit_budgets: Mapping[str, int], stems: Sequence[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.budgets = [0]
        self.terms = {
            self._add(term, max_edits): max_edits
            for term, max_edits in edit_budgets.items()
        }
        self.stems = {self._add(stem, 0) for stem in stems}

    def start(self) -> _State:
        state: _State = {}
        self._reach(state, 0, 0)
        return state

    def moves(self, state: _State) -> tuple[_State, dict[str, _State]]:
        """Return the default next state, and the next state for each expected character."""
        resolved = [
            (node, edits)
            for (node, pending_char), edits in state.items()
            if not pending_char
        ]
        default_state: _State = {}
        for node, edits in resolved:
            self._reach(
                default_state,
                node,
                0 if node in self.stems and not edits else edits + 1,
            )
            for child in (
                self.children[node].values() if edits < self.budgets[node] else ()
            ):
                self._reach(default_state, child, edits + 1)

        next_states: dict[str, _State] = defaultdict(default_state.copy)
        for (node, pending_char), edits in state.items():
            if pending_char:
                self._reach(next_states[pending_char], node, edits)
        for node, edits in resolved:
            for char, child in self.children[node].items():
                self._reach(next_states[char], child, edits)
                for transposed_char, grandchild in self.children[child].items():
                    if edits < self.budgets[grandchild]:
                        next_states[transposed_char][grandchild, char] = edits + 1
        return default_state, next_states

    def distance(self, state: _State) -> int:
        distances = [
            edits
            for (node, pending_char), edits in state.items()
            if not pending_char
            and edits <= self.terms.get(node, 0 if node in self.stems else -1)
        ]
        return min(distances, default=NO_MATCH)

    def _reach(self, state: _State, node: int, edits: int) -> None:
        """Add a node to `state`, plus the descendants reachable by deletions (epsilon closure)."""
        if edits < state.get((node, ""), self.budgets[node] + 1):
            state[node, ""] = edits
            for child in (
                self.children[node].values() if edits < self.budgets[node] else ()
            ):
                self._reach(state, child, edits + 1)

    def _add(self, entry: str, max_edits: int) -> int:
        path = [0]
        for char in entry.translate(str.maketrans(_LEET_SUBSTITUTIONS)):
            path.append(self.children[path[-1]].setdefault(char, len(self.children)))
            if path[-1] == len(self.children):
                self.children.append({})
                self.budgets.append(0)
        for node in path:
            self.budgets[node] = max(self.budgets[node], max_edits)
        return path[-1]
