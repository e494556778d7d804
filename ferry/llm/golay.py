"""Nearby codewords of the binary Golay code as hash keys for short bit strings.

The code has 4,096 codewords of 23 bits, and every 23-bit word lies within three
bits of exactly one of them. Two words that differ in up to two bits share a word
halfway between them, so the codewords nearest to a word and to its 23 one-bit
neighbours always have one in common. There are at most six of them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

BITS = 23
#: Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
CHECK_BITS = 11


def _remainders() -> np.ndarray:
    """Remainder of each single bit divided by the generator polynomial."""
    found, value = [], 1
    for _ in range(BITS):
        found.append(value)
        value <<= 1
        if value >> CHECK_BITS:
            value ^= GENERATOR
    return np.array(found, np.int64)


_OF_BIT = _remainders()


def _syndrome(words: np.ndarray) -> np.ndarray:
    found = np.zeros_like(words)
    for bit, remainder in enumerate(_OF_BIT):
        found ^= np.where(words >> bit & 1, remainder, 0)
    return found


def _errors() -> np.ndarray:
    """For each syndrome, the up to three flipped bits that cause it."""
    table = np.zeros(1 << CHECK_BITS, np.int64)
    for weight in (1, 2, 3):
        for flipped in combinations(range(BITS), weight):
            table[np.bitwise_xor.reduce(_OF_BIT[list(flipped)])] = sum(1 << b for b in flipped)
    return table


_ERROR = _errors()


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword nearest to each 23-bit word."""
    return (words ^ _ERROR[_syndrome(words)]) >> CHECK_BITS


def shared_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``words``, codeword index) pairs, up to six for each word.

    Words that differ in at most two bits have a codeword index in common.
    """
    around = np.concatenate([[0], 1 << np.arange(BITS)])
    keys = np.sort(nearest_codeword(words[:, None] ^ around), axis=1)
    fresh = np.ones(keys.shape, bool)
    fresh[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return np.nonzero(fresh)[0], keys[fresh]
