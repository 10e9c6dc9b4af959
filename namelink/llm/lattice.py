"""Shortest path through a state lattice, using bidirectional Dijkstra search (Pohl, 1971).

A lattice is a sequence of layers, and a path takes one step per layer. Ties are broken by the lexicographic order
of the labels, so within a layer the outgoing steps of a state must have distinct labels.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

# (number of preceding layers, state)
Node = tuple[int, int]


class Step(NamedTuple):
    """A transition within a layer from state ``entry`` to state ``exit``. The cost must be non-negative."""

    label: str | int
    cost: int
    entry: int
    exit: int


class Layer:
    """Adjacency lists holding the lowest-cost step for each pair of states, sorted by label."""

    def __init__(self, steps: Iterable[Step]):
        best_steps = {
            step[2:]: step
            for step in sorted(
                steps, key=lambda step: (step.cost, step.label), reverse=True
            )
        }
        self.leaving = defaultdict(list)
        self.reaching = defaultdict(list)
        for step in sorted(best_steps.values()):
            self.leaving[step.entry].append(step)
            self.reaching[step.exit].append(step)


def find_shortest_path(
    layers: Sequence[Layer], source: int, target: int
) -> list[Step] | None:
    """Return the lowest-cost path between two states, breaking ties by label, or None if there is no path."""
    forward = _DijkstraSearch(layers, (0, source), is_forward=True)
    reverse = _DijkstraSearch(layers, (len(layers), target), False)
    best_cost = reverse.costs.get((0, source), math.inf)
    # Continue on equal cost so that the two searches meet on every shortest path, not just one of them.
    while (
        forward.heap
        and reverse.heap
        and forward.heap[0][0] + reverse.heap[0][0] <= best_cost
    ):
        active, opposite = (
            (forward, reverse)
            if forward.heap[0][0] <= reverse.heap[0][0]
            else (reverse, forward)
        )
        for node, cost in active.settle_next():
            best_cost = min(best_cost, cost + opposite.costs.get(node, math.inf))
    if best_cost == math.inf:
        return None

    # Greedily taking the first optimal step gives the smallest labels both before and after the meeting node.
    costs_to_go = _compute_costs_to_go(forward, reverse, best_cost)
    state = source
    path = []
    for position, layer in enumerate(layers):
        remaining, steps = costs_to_go[position, state], layer.leaving[state]
        path.append(
            next(
                step
                for step in steps
                if costs_to_go.get((position + 1, step.exit)) == remaining - step.cost
            )
        )
        state = path[-1].exit
    return path


def collapse_layers(layers: Sequence[Layer]) -> list[Step]:
    """Return the steps of a single equivalent layer. Each is a :func:`find_shortest_path` result, labelled by rank."""
    endpoints = [
        (source, target)
        for source in layers[0].leaving
        for target in layers[-1].reaching
    ]
    ranked_paths = enumerate(
        sorted(
            filter(None, (find_shortest_path(layers, *states) for states in endpoints))
        )
    )
    return [
        Step(rank, sum(step.cost for step in path), path[0].entry, path[-1].exit)
        for rank, path in ranked_paths
    ]


class _DijkstraSearch:
    """One direction of the search, tracking the lowest known ``costs`` and a ``heap`` of unsettled nodes."""

    def __init__(self, layers: Sequence[Layer], origin: Node, is_forward: bool):
        self._layers = layers
        self._is_forward = is_forward
        self.costs, self.heap = {origin: 0}, [(0, origin)]

    def neighbours(self, position: int, state: int) -> list[tuple[Node, int]]:
        if self._is_forward:
            steps = (
                self._layers[position].leaving.get(state, ())
                if position < len(self._layers)
                else ()
            )
            return [((position + 1, step.exit), step.cost) for step in steps]
        steps = self._layers[position - 1].reaching.get(state, ()) if position else ()
        return [((position - 1, step.entry), step.cost) for step in steps]

    def settle_next(self) -> Iterator[tuple[Node, int]]:
        """Settle the lowest-cost node, relax its edges, and yield each improved neighbour with its new cost."""
        cost, node = heapq.heappop(self.heap)
        for neighbour, edge_cost in (
            self.neighbours(*node) if cost == self.costs[node] else ()
        ):
            if cost + edge_cost < self.costs.get(neighbour, math.inf):
                self.costs[neighbour] = cost + edge_cost
                heapq.heappush(self.heap, (cost + edge_cost, neighbour))
                yield neighbour, cost + edge_cost


def _compute_costs_to_go(
    forward: _DijkstraSearch, reverse: _DijkstraSearch, best_cost: int
) -> dict[Node, int]:
    """Propagate the reverse search's costs from all meeting nodes back along the forward search's shortest paths."""
    costs_to_go = dict(reverse.costs)
    stack = [
        node
        for node, cost in forward.costs.items()
        if costs_to_go.get(node) == best_cost - cost
    ]
    while stack:
        node = stack.pop()
        for predecessor, cost in reverse.neighbours(*node):
            if (
                forward.costs.get(predecessor) == forward.costs[node] - cost
                and costs_to_go.get(predecessor) != costs_to_go[node] + cost
            ):
                costs_to_go[predecessor] = costs_to_go[node] + cost
                stack.append(predecessor)
    return costs_to_go
