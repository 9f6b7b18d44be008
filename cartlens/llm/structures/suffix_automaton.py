"""Greedy longest-match parsing of texts against a sample, using the sample's suffix automaton."""

from typing import NamedTuple

import numpy as np

# Pads lanes to equal length. This byte never occurs in UTF-8 and is not part of any phrase.
PADDING = 0xFF

_FOREIGN, _PADDING_SYMBOL, _FIRST_SYMBOL = range(3)


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return each state's transitions. Paths from state 0 spell exactly the sample's substrings."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


class PhraseParser(NamedTuple):
    """A suffix automaton stored as a dense table, where a missing transition starts a new phrase.

    ``symbols`` maps bytes to columns of the transition table ``moves``. The first rows, one per
    column, are the states reached by starting a phrase with that symbol, so each visit to one
    counts as a phrase.
    """

    symbols: np.ndarray
    moves: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> "PhraseParser":
        """Build a parser from a UTF-8 ``sample``."""
        alphabet = sorted(set(sample))
        num_symbols = _FIRST_SYMBOL + len(alphabet)
        symbols = np.full(256, _FOREIGN, np.uint8)
        symbols[[PADDING, *alphabet]] = np.arange(_PADDING_SYMBOL, num_symbols)
        automaton = build_suffix_automaton(sample.translate(symbols.tobytes()))

        num_states = num_symbols + len(automaton)
        transitions = np.tile(
            np.arange(num_symbols, dtype=np.min_scalar_type(num_states)),
            (num_states, 1),
        )
        for state, outgoing in enumerate(automaton, num_symbols):
            for symbol, target in outgoing.items():
                transitions[state, symbol] = num_symbols + target
        transitions[_FIRST_SYMBOL:num_symbols] = transitions[
            transitions[num_symbols, _FIRST_SYMBOL:]
        ]
        transitions[:, _PADDING_SYMBOL] = num_symbols
        return cls(symbols, transitions)

    @classmethod
    def from_buffers(
        cls, symbols: bytes, transitions: bytes, num_states: int
    ) -> "PhraseParser":
        """Create a zero-copy parser from the raw buffers of its two arrays."""
        table = np.frombuffer(transitions, np.min_scalar_type(num_states)).reshape(
            num_states, -1
        )
        return cls(np.frombuffer(symbols, np.uint8), table)

    def parse(self, lanes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count the phrases in each lane (column), and how many are a byte unseen in the sample."""
        num_symbols = self.moves.shape[1]
        transitions = self.moves.ravel()
        states = np.full((len(lanes) + 1, lanes.shape[1]), _FOREIGN, transitions.dtype)
        for step, row in enumerate(lanes):
            states[step + 1] = transitions.take(
                states[step] * np.intp(num_symbols) + self.symbols.take(row)
            )
        return (states[1:] < num_symbols).sum(axis=0), (states[1:] == _FOREIGN).sum(
            axis=0
        )
