"""Deterministic weighted finite-state transducers with one output symbol per input symbol."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# Maps (state, input symbol) to (next state, output symbol, arc weight).
TransitionRule = Callable[[Hashable, int], tuple[Hashable, int, float]]


@dataclass(frozen=True)
class Transducer:
    """Transition, output and weight tables indexed by state and input symbol. Starts in state 0."""

    next_state: np.ndarray
    written: np.ndarray
    weight: np.ndarray

    @classmethod
    def of_rule(
        cls, rule: TransitionRule, start_state: Hashable, num_symbols: int
    ) -> Transducer:
        """Build a transducer from the states reachable from ``start_state`` under ``rule``."""
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []
        for state in states:
            for symbol in range(num_symbols):
                target, output_symbol, weight = rule(state, symbol)
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
                arcs.append((state_ids[target], output_symbol, weight))
        return cls(
            *[np.array(column).reshape(-1, num_symbols) for column in zip(*arcs)]
        )

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, which consumes this transducer's output. Weights are multiplied."""

        def composed_rule(
            states: tuple[int, int], symbol: int
        ) -> tuple[Hashable, int, float]:
            first_arc = states[0], symbol
            second_arc = states[1], self.written[first_arc]
            targets = int(self.next_state[first_arc]), int(other.next_state[second_arc])
            return (
                targets,
                other.written[second_arc],
                self.weight[first_arc] * other.weight[second_arc],
            )

        return Transducer.of_rule(composed_rule, (0, 0), self.next_state.shape[1])

    def run(self, symbols: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the output symbol and arc weight for each input symbol."""
        symbols = np.asarray(symbols, np.int64)
        transitions = self.next_state.tolist()
        states = accumulate(
            symbols.tolist(),
            lambda state, symbol: transitions[state][symbol],
            initial=0,
        )
        arcs = np.fromiter(states, np.int64, len(symbols)), symbols
        return self.written[arcs], self.weight[arcs]
