"""Greedily parse batches of texts into the longest phrases that occur in a sample text."""

import numpy as np

# This byte never occurs in UTF-8. It pads the last lane of a text without affecting the parse.
PADDING = 0xFF


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return the minimal suffix automaton's transitions. Paths from state 0 spell the substrings."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, length, last = [-1], [0], 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        length.append(length[state] + 1)
        suffix_link.append(0)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if length[target] == length[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        length.append(length[state] + 1)
        suffix_link.append(suffix_link[target])
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = suffix_link[state]
    return transitions


class PhraseCounter:
    """A sample's suffix automaton, stored as a dense transition table indexed by state and byte.

    When a match cannot be extended, the entry starts a new phrase with that byte and flags this in
    its lowest bit. A byte that is absent from the sample counts as its own phrase.
    """

    def __init__(self, sample: bytes):
        transitions = build_suffix_automaton(sample)
        alphabet = sorted(set(sample))
        width = len(alphabet) + 2
        columns = np.full(256, width - 2, np.uint8)
        columns[alphabet] = np.arange(len(alphabet))
        columns[PADDING] = width - 1
        self._columns = columns.tobytes()
        self._between_phrases = len(transitions) * width

        table = np.full(
            (len(transitions) + 1, width), 2 * self._between_phrases + 1, np.int32
        )
        for symbol, target in transitions[0].items():
            table[:, columns[symbol]] = 2 * target * width + 1
        table[:, -1] = 2 * self._between_phrases
        states = np.repeat(
            np.arange(len(transitions)), [len(edges) for edges in transitions]
        )
        symbols = np.fromiter(
            (symbol for edges in transitions for symbol in edges), np.uint8
        )
        targets = np.fromiter(
            (target for edges in transitions for target in edges.values()), np.int32
        )
        table[states, columns[symbols]] = 2 * targets * width
        self._table = table.ravel()

    def count(self, lanes: np.ndarray) -> np.ndarray:
        """Count the greedy longest matches needed to cover each column of bytes."""
        column_indices = np.frombuffer(
            lanes.tobytes().translate(self._columns), np.uint8
        )
        state = np.full(lanes.shape[1], self._between_phrases, np.int32)
        phrase_counts = np.zeros(lanes.shape[1], np.int32)
        for column in column_indices.reshape(lanes.shape):
            entry = self._table.take(state + column)
            phrase_counts += entry & 1
            state = entry >> 1
        return phrase_counts
