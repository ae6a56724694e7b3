"""Deterministic weighted finite-state transducers, with composition and compilation to a transition table."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from typing import Any


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer whose path weight is the sum of its arc weights.

    ``arc(state, symbol)`` returns the next state, the output symbol and the arc weight.
    """

    start: Hashable
    arc: Callable[[Any, Any], tuple[Hashable, Any, float]]

    def then(self, other: Transducer) -> Transducer:
        """Compose two transducers, feeding this one's output into ``other``."""

        def composed_arc(states: tuple, symbol: Any) -> tuple[Hashable, Any, float]:
            first_state, intermediate_symbol, first_weight = self.arc(states[0], symbol)
            second_state, output_symbol, second_weight = other.arc(
                states[1], intermediate_symbol
            )
            return (
                (first_state, second_state),
                output_symbol,
                first_weight + second_weight,
            )

        return Transducer((self.start, other.start), composed_arc)

    def compile(self, alphabet: Sequence) -> Automaton:
        """Enumerate the states reachable over ``alphabet`` and build their transition table."""
        states = [self.start]
        state_ids = {self.start: 0}
        table = []
        for state in states:
            arcs = [self.arc(state, symbol) for symbol in alphabet]
            for target, _, _ in arcs:
                if state_ids.setdefault(target, len(states)) == len(states):
                    states.append(target)
            table.append([(state_ids[target], weight) for target, _, weight in arcs])
        return Automaton(table)


@dataclass(frozen=True)
class Automaton:
    """A weighted automaton backed by a transition table.

    ``table[state][symbol]`` holds the next state and the arc weight, where ``symbol`` is an index into the alphabet.
    """

    table: Sequence[Sequence[tuple[int, float]]]

    def weigh(self, symbols: Iterable[int]) -> float:
        state, total = 0, 0.0
        for symbol in symbols:
            state, weight = self.table[state][symbol]
            total += weight
        return total
