"""A deterministic finite-state transducer whose transition table is built lazily."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable

TransitionFn = Callable[[Hashable, int], tuple[bytes, Hashable]]

_NAME = "name"


class LazyTransducer:
    """Translates integer symbols to bytes with one table lookup per symbol.

    ``transition_fn`` maps a state and a symbol to the output and the next state. It is called the
    first time an arc is taken, and the result is cached. The cache is cleared when it reaches
    ``max_arcs``, which bounds memory without affecting results.
    """

    def __init__(self, transition_fn: TransitionFn, max_arcs: int = 2**19):
        self._step = transition_fn
        self._max_arcs = max_arcs
        self._tables: dict[Hashable, dict] = {}
        self.n_arcs = 0

    def run(
        self, state: Hashable, symbols: Iterable[int]
    ) -> tuple[bytearray, Hashable]:
        """Consume ``symbols`` starting from ``state``, and return the output and the final state."""
        arcs, buffer = self._arcs_of(state), bytearray()
        for symbol in symbols:
            try:
                output, arcs = arcs[symbol]
            except KeyError:
                output, arcs = self._add_arc(arcs[_NAME], symbol)
            buffer += output
        return buffer, arcs[_NAME]

    def _arcs_of(self, state: Hashable) -> dict:
        return self._tables.setdefault(state, {_NAME: state})

    def _add_arc(self, state: Hashable, symbol: int) -> tuple[bytes, dict]:
        if self.n_arcs >= self._max_arcs:
            # The tables form reference cycles, so clear each one to free its memory immediately.
            while self._tables:
                self._tables.popitem()[1].clear()
            self.n_arcs = 0
        output, next_state = self._step(state, symbol)
        self._arcs_of(state)[symbol] = arc = output, self._arcs_of(next_state)
        self.n_arcs += 1
        return arc
