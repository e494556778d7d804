"""Probabilistic automata learned from example strings by merging states.

All examples form a prefix tree whose states count how often each symbol follows
and how often a string ends there. States with statistically compatible futures
are merged, most frequent first, which turns the tree into a small automaton that
also gives unseen strings of the same format a high likelihood.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import log, sqrt


class State:
    """Counts of what follows: symbol -> [count, next state], and of ends."""

    __slots__ = ("ends", "after")

    def __init__(self) -> None:
        self.ends = 0
        self.after: dict[str, list] = {}

    def total(self) -> int:
        return self.ends + sum(count for count, _ in self.after.values())


def prefix_tree(strings: Iterable[str]) -> State:
    root = State()
    for string in strings:
        state = root
        for symbol in string:
            step = state.after.setdefault(symbol, [0, None])
            step[0] += 1
            step[1] = state = step[1] or State()
        state.ends += 1
    return root


def compatible(one: State, two: State, width: float) -> bool:
    """Whether two states and all their common futures have rates that differ by
    no more than chance (Hoeffding's bound, ``width`` standard widths)."""
    open_pairs = [(one, two)]
    while open_pairs:
        a, b = open_pairs.pop()
        n, m = a.total(), b.total()
        if not n or not m:
            continue
        bound = width * (1 / sqrt(n) + 1 / sqrt(m))
        if abs(a.ends / n - b.ends / m) > bound:
            return False
        for symbol in a.after.keys() | b.after.keys():
            x, to_x = a.after.get(symbol, (0, None))
            y, to_y = b.after.get(symbol, (0, None))
            if abs(x / n - y / m) > bound:
                return False
            if to_x and to_y:
                open_pairs.append((to_x, to_y))
    return True


def _fold(into: State, tree: State) -> None:
    """Add the counts of a subtree to the states that its strings now pass."""
    open_pairs = [(into, tree)]
    while open_pairs:
        a, b = open_pairs.pop()
        a.ends += b.ends
        for symbol, (count, state) in b.after.items():
            if symbol in a.after:
                a.after[symbol][0] += count
                open_pairs.append((a.after[symbol][1], state))
            else:
                a.after[symbol] = [count, state]


def merge_states(root: State, confidence: float = 0.05) -> list[State]:
    """Merge compatible states of a prefix tree; the states that remain, root first."""
    width = sqrt(0.5 * log(2 / confidence))
    kept = [root]
    while True:
        # States one step outside the finished part, the most frequent first.
        edge = [
            (step[0], number, symbol)
            for number, state in enumerate(kept)
            for symbol, step in state.after.items()
            if step[1] not in kept
        ]
        if not edge:
            return kept
        _, number, symbol = max(edge)
        step = kept[number].after[symbol]
        match = next((state for state in kept if compatible(state, step[1], width)), None)
        if match is None:
            kept.append(step[1])
        else:
            tree, step[1] = step[1], match
            _fold(match, tree)


class Automaton:
    """A learned format; ``score`` is the mean log-likelihood of a string's symbols."""

    #: Probability of a symbol that a state has never seen; the state then stays.
    UNSEEN = 1e-4

    def __init__(self, strings: list[str], confidence: float = 0.05) -> None:
        states = merge_states(prefix_tree(strings), confidence)
        place = {id(state): number for number, state in enumerate(states)}
        self.steps = [
            {s: (log(count / state.total()), place[id(to)]) for s, (count, to) in state.after.items()}
            for state in states
        ]
        self.ends = [log(max(state.ends / max(1, state.total()), self.UNSEEN)) for state in states]

    def score(self, string: str) -> float:
        state, total, unseen = 0, 0.0, log(self.UNSEEN)
        for symbol in string:
            gain, state = self.steps[state].get(symbol, (unseen, state))
            total += gain
        return (total + self.ends[state]) / (len(string) + 1)
