"""Decision diagrams that count documents by the filters they fail.

A diagram has one level for each filter. Every node splits the documents that reach it
into those that pass the filter of its level and those that fail it, and carries their
counts; equal nodes are stored once. Two neighbouring levels can change places by
rebuilding only the nodes of the upper one, so all orders of the filters are reached from
one diagram, one swap at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

Counts = tuple[int, ...]


class Node(NamedTuple):
    """Counts of the documents below, and where those go that pass or fail the filter.
    The nodes under the last level have no filter and no branches."""

    counts: Counts
    passed: Node | None = None
    failed: Node | None = None


class Diagram:
    """The counts of a table of failure masks; bit n of a mask stands for filter n."""

    def __init__(self, filters: int, masks: dict[int, Counts], width: int) -> None:
        self.order = list(range(filters))
        self._nodes: dict[tuple, Node] = {}
        self._nothing = (0,) * width
        self.root = self._build(0, 0, masks)

    def _node(self, passed: Node, failed: Node) -> Node:
        """The one node with these branches."""
        key = (id(passed), id(failed))
        if key not in self._nodes:
            counts = tuple(a + b for a, b in zip(passed.counts, failed.counts))
            self._nodes[key] = Node(counts, passed, failed)
        return self._nodes[key]

    def _build(self, level: int, mask: int, masks: dict[int, Counts]) -> Node:
        if level == len(self.order):
            counts = masks.get(mask, self._nothing)
            return self._nodes.setdefault((counts,), Node(counts))
        return self._node(self._build(level + 1, mask, masks), self._build(level + 1, mask | 1 << level, masks))

    def swap(self, level: int) -> None:
        """Let the filters of a level and of the next one change places."""
        done: dict[int, Node] = {}

        def exchanged(node: Node, depth: int) -> Node:
            if id(node) not in done:
                if depth < level:
                    done[id(node)] = self._node(exchanged(node.passed, depth + 1), exchanged(node.failed, depth + 1))
                else:
                    (_, a, b), (_, c, d) = node.passed, node.failed
                    done[id(node)] = self._node(self._node(a, c), self._node(b, d))
            return done[id(node)]

        self.root = exchanged(self.root, 0)
        self.order[level : level + 2] = reversed(self.order[level : level + 2])

    def steps(self) -> Iterator[tuple[int, Counts, Counts]]:
        """(filter, counts that pass it and all before it, counts that it removes) along
        the path of the documents that pass everything."""
        node = self.root
        for number in self.order:
            yield number, node.passed.counts, node.failed.counts
            node = node.passed


def neighbour_swaps(count: int) -> list[int]:
    """Levels to swap, one after another, so that all orders of ``count`` filters occur
    once: the last filter wanders through each order of the others, to and fro."""
    if count < 2:
        return []
    down, up = list(range(count - 2, -1, -1)), list(range(count - 1))
    swaps, others = list(down), neighbour_swaps(count - 1)
    for turn, level in enumerate(others):
        # The wandering filter waits at the top or at the bottom.
        swaps += [level + (turn % 2 == 0), *(up if turn % 2 == 0 else down)]
    return swaps


def all_orders(filters: int, masks: dict[int, Counts], width: int) -> Iterator[tuple[Sequence[int], list]]:
    """(order, steps) of every order of the filters."""
    diagram = Diagram(filters, masks, width)
    yield tuple(diagram.order), list(diagram.steps())
    for level in neighbour_swaps(filters):
        diagram.swap(level)
        yield tuple(diagram.order), list(diagram.steps())
