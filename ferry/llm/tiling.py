"""Greedy string tiling: how much of one token sequence occurs in another.

Matches are taken longest first and never overlap, so a passage counts in full even
when its parts stand in another order.
"""

from __future__ import annotations

from collections.abc import Sequence

_PRIME = (1 << 61) - 1
_BASE = 1_000_003


def _rolling(tokens: Sequence[int], marked: bytearray, length: int) -> list[tuple[int, int]]:
    """(Karp-Rabin hash, start) of every window of unmarked tokens."""
    found, value, run, top = [], 0, 0, pow(_BASE, length - 1, _PRIME)
    for end, token in enumerate(tokens):
        if marked[end]:
            value = run = 0
            continue
        if run == length:
            value = (value - tokens[end - length] * top) % _PRIME
            run -= 1
        value = (value * _BASE + token) % _PRIME
        run += 1
        if run == length:
            found.append((value, end - length + 1))
    return found


def _matches(
    item: Sequence[int], text: Sequence[int], in_item: bytearray, in_text: bytearray, length: int
) -> list[tuple[int, int, int]]:
    """(length, item start, text start) of unmarked matches that cannot be extended."""
    windows: dict[int, list[int]] = {}
    for value, start in _rolling(item, in_item, length):
        windows.setdefault(value, []).append(start)
    found = []
    for value, at in _rolling(text, in_text, length):
        for start in windows.get(value, ()):
            before = start and at and not in_item[start - 1] and not in_text[at - 1]
            if before and item[start - 1] == text[at - 1]:
                continue  # part of the match that begins one token earlier
            size = 0
            while (
                start + size < len(item) and at + size < len(text)
                and not in_item[start + size] and not in_text[at + size]
                and item[start + size] == text[at + size]
            ):
                size += 1
            if size >= length:
                found.append((size, start, at))
    return found


def covered_tokens(item: Sequence[int], text: Sequence[int], shortest: int) -> int:
    """Tokens of ``item`` covered by tiles of at least ``shortest`` tokens in ``text``."""
    in_item, in_text = bytearray(len(item)), bytearray(len(text))
    length = max(shortest, len(item))
    while True:
        found = _matches(item, text, in_item, in_text, length)
        longest = max(found, default=(0,))[0]
        for size, start, at in sorted(match for match in found if match[0] == longest):
            if not any(in_item[start : start + size]) and not any(in_text[at : at + size]):
                in_item[start : start + size] = in_text[at : at + size] = b"\1" * size
        if not found:
            if length == shortest:
                return sum(in_item)
            length = max(shortest, length // 2)
