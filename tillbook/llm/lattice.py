"""Represent filter orderings as paths through the subset lattice.

A state is the set of filters already applied, and an edge applies one more. An ordering is a path
from the empty set to the full set, so 5 filters have 120 orderings but only 80 edges, and 12 have
479 million orderings but only 24,576 edges. The number of orderings through an edge is the number
of paths into its source times the number of paths out of its target. One forward pass and one
backward pass compute this for all edges.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

MAX_FILTERS = 12


class Edge(NamedTuple):
    """A step that applies filter ``name`` after those in ``state``, shared by ``orders`` orderings.

    The filter at index n has ``bit`` 2 ** n, and a state is a bitmask of filters.
    """

    state: int
    bit: int
    name: str
    orders: int


class Lattice:
    """The valid orderings of named filters. In each ``precedence`` pair, the first runs earlier."""

    def __init__(
        self, names: Sequence[str], precedence: Sequence[tuple[str, str]] = ()
    ) -> None:
        if not 0 < len(names) == len(set(names)) <= MAX_FILTERS:
            raise ValueError(f"needs 1 to {MAX_FILTERS} filters with different names")
        self.bits = {name: 1 << index for index, name in enumerate(names)}
        prerequisites = dict.fromkeys(names, 0)
        for earlier, later in precedence:
            prerequisites[later] |= self.bits[earlier]
        full_state = sum(self.bits.values())
        transitions = [
            (state, bit, name)
            for state in range(full_state)
            for name, bit in self.bits.items()
            if not state & bit and state & prerequisites[name] == prerequisites[name]
        ]

        paths_to = Counter([0])
        paths_from = Counter([full_state])
        for state, bit, _ in transitions:
            paths_to[state | bit] += paths_to[state]
        for state, bit, _ in reversed(transitions):
            paths_from[state] += paths_from[state | bit]
        self.n_orders = paths_to[full_state]
        if not self.n_orders:
            raise ValueError(
                "no order runs every filter after those that must come before it"
            )
        self.edges = [
            Edge(state, bit, name, n_orders)
            for state, bit, name in transitions
            if (n_orders := paths_to[state] * paths_from[state | bit])
        ]

    def orders_by_edge(self) -> Iterator[list[tuple[str, ...]]]:
        """Yield the orderings that pass through each edge in ``edges``."""
        prefixes = {0: [()]}
        suffixes = {sum(self.bits.values()): [()]}
        for state, bit, name, _ in self.edges:
            prefixes.setdefault(state | bit, []).extend(
                (*prefix, name) for prefix in prefixes[state]
            )
        for state, bit, name, _ in reversed(self.edges):
            suffixes.setdefault(state, []).extend(
                (name, *suffix) for suffix in suffixes[state | bit]
            )
        for state, bit, name, _ in self.edges:
            yield [
                (*prefix, name, *suffix)
                for prefix in prefixes[state]
                for suffix in suffixes[state | bit]
            ]
