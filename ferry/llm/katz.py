"""The Katz backoff model over words and word pairs.

Counts up to ``LARGEST`` are discounted by Good and Turing's estimate. What a
history thereby loses is shared among the words never seen after it, in proportion
to their own probability, so the probabilities after every history add up to one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Largest count that is discounted.
LARGEST = 5


def discounts(times: np.ndarray) -> np.ndarray:
    """Factor for each count 0..``LARGEST``, then 1 for all larger ones.

    ``times[r]`` tells how many different events occurred r times, for r up to
    ``LARGEST`` + 1. Where they are too few for an estimate, the factor is r / (r + 1).
    """
    factors = np.ones(LARGEST + 2)
    most = (LARGEST + 1) * times[LARGEST + 1] / max(1, times[1])
    for r in range(1, LARGEST + 1):
        estimate = 0.0
        if times[r] and most < 1:
            estimate = ((r + 1) * times[r + 1] / (r * times[r]) - most) / (1 - most)
        factors[r] = estimate if 0 < estimate < 1 else r / (r + 1)
    return factors


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * factors[np.minimum(counts, LARGEST + 1)]


@dataclass
class Words:
    """Probabilities of single words; all unseen words together have ``unseen``."""

    tokens: int
    distinct: int
    factors: np.ndarray
    total: float
    unseen: float

    @classmethod
    def of(cls, tokens: int, distinct: int, times: np.ndarray) -> Words:
        """From the training tokens and how many words occurred 0, 1, 2... times."""
        factors = discounts(times)
        rank = np.arange(LARGEST + 1)
        free = float((times[: LARGEST + 1] * rank * (1 - factors[: LARGEST + 1])).sum())
        total = tokens if free else tokens + 1  # nothing to discount: as if one more was seen
        return cls(tokens, distinct, factors, total, (free or 1) / total)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, discounted(counts, self.factors) / self.total, self.unseen)

    def plain(self, counts: np.ndarray) -> np.ndarray:
        """Log10 probabilities with half a count added to every word and one unseen."""
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))


def backoff(
    counts: np.ndarray, followers: np.ndarray, follower_mass: np.ndarray, factors: np.ndarray, unseen: float
) -> tuple[np.ndarray, np.ndarray]:
    """(total, weight) of histories: what pair counts are divided by, and the factor
    on the probability of words that never followed.

    ``followers[h, r - 1]`` is how many different words followed history h exactly r
    times, ``follower_mass`` the sum of the single-word probabilities of all followers. What
    is left for other words is at least that of the ``unseen`` ones, which never follow.
    """
    rank = np.arange(1, LARGEST + 1)
    free = followers @ (rank * (1 - factors[1 : LARGEST + 1]))
    total = np.where(free > 0, counts, counts + 1).astype(float)
    return total, np.where(counts > 0, np.where(free > 0, free, 1) / total / np.maximum(1 - follower_mass, unseen), 1.0)
