"""Deterministic weighted finite-state transducers and their composition."""

from collections.abc import Callable, Hashable, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition to ``state`` that emits ``output`` and scales the path weight by ``weight``."""

    state: Hashable
    output: str
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transition table with one arc per state and symbol. State 0 is the start state."""

    arcs: tuple[Mapping[str, Arc], ...]

    @classmethod
    def from_rule(
        cls,
        start: Hashable,
        symbols: Iterable[str],
        rule: Callable[[Hashable, str], Arc],
    ) -> "Transducer":
        """Build the transition table of ``rule`` for all states reachable from ``start``."""
        symbols, states, state_ids, table = tuple(symbols), [start], {start: 0}, []
        for state in states:
            arcs = {symbol: rule(state, symbol) for symbol in symbols}
            for arc in arcs.values():
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            table.append(
                {
                    key: arc._replace(state=state_ids[arc.state])
                    for key, arc in arcs.items()
                }
            )
        return cls(tuple(table))

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer equivalent to feeding this one's output into ``other``."""

        def compose_arcs(states: tuple[int, int], symbol: str) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        return Transducer.from_rule((0, 0), self.arcs[0], compose_arcs)
