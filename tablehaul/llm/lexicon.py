"""Fuzzy-match possibly misspelled words against a lexicon."""

from collections.abc import Sequence

import numpy as np

from tablehaul.llm.support.arrays import KeyGroups

# The automaton's cache is reset once it holds more than this many transitions.
_MAX_TRANSITIONS = 1_000_000

_DEAD, _START = 0, 1
_OTHER_LETTER = " "
_NUM_CODE_POINTS = 0x110000


def max_edit_distance(term: str) -> int:
    """Return the number of edits allowed for ``term``. Short terms must match exactly to avoid false positives."""
    return 0 if len(term) < 4 else 1 if len(term) < 8 else 2


class FuzzyLexicon:
    """A fuzzy matcher that intersects Levenshtein automata with the trie of ``terms``.

    An edit is an insertion, deletion, substitution or transposition of adjacent letters. A position consists of a trie
    node, the edits used to reach it and, during a transposition, the letter that must come next. Branches that exceed
    their terms' edit budget are pruned. Sets of positions form the states of a lazily built DFA, so matching a word
    takes one transition per letter regardless of the lexicon's size.
    """

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]):
        self._children: list[dict[str, int]] = [{}]
        self._budgets = [max(max_edits, default=0)]
        self._terms: dict[int, tuple[int, int]] = {}
        for term_index, (term, edits) in enumerate(zip(terms, max_edits, strict=True)):
            node = 0
            for letter in term:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                    self._budgets.append(0)
                node = self._children[node][letter]
                self._budgets[node] = max(self._budgets[node], edits)
            self._terms.setdefault(node, (term_index, edits))
        self._alphabet = np.array(
            sorted({ord(letter) for term in terms for letter in term}), np.uint32
        )
        self._longest = max(
            (len(term) + edits for term, edits in zip(terms, max_edits)), default=0
        )
        self._forget()

    def match(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index (-1 if none) and edit distance. Ties go to the earlier term."""
        if len(self._moves) > _MAX_TRANSITIONS:
            self._forget()
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        letters = np.where(
            np.isin(letters, self._alphabet), letters, ord(_OTHER_LETTER)
        )
        states = np.where((lengths > 0) & (lengths <= self._longest), _START, _DEAD)
        active = np.flatnonzero(states)
        for offset in range(self._longest):
            transitions = KeyGroups(
                states[active] * _NUM_CODE_POINTS + letters[starts[active] + offset]
            )
            states[active] = np.array(
                [self._move(key) for key in transitions.keys.tolist()], np.int64
            )[transitions.of_row]
            active = active[(states[active] != _DEAD) & (lengths[active] > offset + 1)]
        edits, terms = np.array(self._nearest)[states].T
        return terms, edits

    def _forget(self) -> None:
        self._numbers, self._positions, self._nearest, self._moves = {}, [], [], {}
        self._state([])
        self._state([(0, 0, "")])

    def _move(self, transition_key: int) -> int:
        if transition_key not in self._moves:
            state, code_point = divmod(transition_key, _NUM_CODE_POINTS)
            letter, next_positions = chr(code_point), []
            for node, edits, pending in self._positions[state]:
                if pending:
                    next_positions += [(node, edits, "")] if pending == letter else []
                    continue
                next_positions.append((node, edits + 1, ""))
                for label, child in self._children[node].items():
                    next_positions.append((child, edits + (label != letter), ""))
                    if letter in self._children[child]:
                        next_positions.append(
                            (self._children[child][letter], edits + 1, label)
                        )
            self._moves[transition_key] = self._state(next_positions)
        return self._moves[transition_key]

    def _state(self, frontier: list[tuple[int, int, str]]) -> int:
        """Return the ID of the DFA state for the ``frontier`` positions and all those reachable by deletions."""
        min_edits = {}
        while frontier:
            node, edits, pending = frontier.pop()
            if edits < min_edits.get((node, pending), self._budgets[node] + 1):
                min_edits[node, pending] = edits
                if not pending and edits < self._budgets[node]:
                    frontier += [
                        (child, edits + 1, "")
                        for child in self._children[node].values()
                    ]
        positions = tuple(
            sorted(
                (node, edits, pending) for (node, pending), edits in min_edits.items()
            )
        )
        if positions not in self._numbers:
            self._numbers[positions] = len(self._positions)
            self._positions.append(positions)
            candidates = [
                (edits, *self._terms[node])
                for node, edits, pending in positions
                if not pending and node in self._terms
            ]
            self._nearest.append(
                min(
                    [
                        (edits, term)
                        for edits, term, limit in candidates
                        if edits <= limit
                    ],
                    default=(0, -1),
                )
            )
        return self._numbers[positions]
