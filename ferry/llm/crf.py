"""Linear-chain conditional random fields over the shapes of words.

A word is described by its shape, by its punctuation and, if it is a cue such as "born",
by itself. The label of a word depends on these features of the word and its neighbours
and on the label before it. Weights are fitted to labelled sentences by gradient ascent;
texts are labelled by Viterbi's algorithm, many stretches of text at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np

#: Neighbours whose features a word's label depends on, itself included.
OFFSETS = (-2, -1, 0, 1, 2)
#: Words that the labelled sentences hold at least so often are features by themselves.
CUE_TIMES = 6
TRAINING_STEPS = 100
LEARNING_RATE = 0.15
#: Strength of the pull of all weights towards zero.
DECAY = 0.02
#: Bytes of a word that count.
LONGEST = 64
#: Words whose weights a tagger remembers.
REMEMBERED = 500_000

_SHAPES = bytes(
    ord("0") if 48 <= c < 58 else ord("X") if 65 <= c < 91 else ord("x") if 97 <= c < 123 or c > 127 else c
    for c in range(256)
)
_LETTERS = re.compile(rb"(xx)x+|(XX)X+")
_DIGITS = re.compile(rb"0{2,}")
#: Marks around a word that say nothing about its shape.
_MARKS = b".,;:!?\"'*#&$%<>"
_NEVER = np.float32(-1e9)
#: Features of no word, and of one that no sentence had often enough; the latter has no weight.
_EDGE, _UNSEEN = range(2)


def word_shape(word: bytes) -> bytes:
    """Letters as x or X, each digit as 0; runs of letters count as two."""
    return _LETTERS.sub(rb"\1\2", word.translate(_SHAPES))


def shortened(word: bytes) -> bytes:
    """The word without its middle if it is very long."""
    return word if len(word) <= LONGEST else word[: LONGEST - 4] + word[-4:]


def word_features(word: bytes) -> tuple[bytes, ...]:
    """Shape without and with the lengths of numbers, the word itself, its last mark."""
    inner = word.strip(_MARKS)
    shape = word_shape(inner)
    return b"r" + _DIGITS.sub(b"00", shape), b"s" + shape, b"w" + inner.lower(), b"e" + word[len(word.rstrip(b".,;:!?")) :][:1]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Labels the words of texts; label 0 stands for everything else.

    ``sentences`` holds pairs of words and as many labels.
    """

    def __init__(self, sentences: Sequence[tuple[list[bytes], list[int]]], labels: int) -> None:
        self.labels = labels
        seen = Counter(word_features(word)[2] for words, _ in sentences for word in words)
        names = {f for words, _ in sentences for word in words for f in word_features(word) if seen.get(f, CUE_TIMES) >= CUE_TIMES}
        self._features = {name: n for n, name in enumerate(sorted(names), 2)}
        self._weights = np.zeros((len(OFFSETS), len(names) + 2, labels), np.float32)
        self.steps = np.zeros((labels, labels), np.float32)
        self._fit(sentences)
        self._start_memory()

    def _row(self, features: tuple[bytes, ...]) -> list[int]:
        return [self._features.get(feature, _UNSEEN) for feature in features]

    # --- learning ---------------------------------------------------------------

    def _fit(self, sentences: Sequence[tuple[list[bytes], list[int]]]) -> None:
        # Every sentence lies between words of label 0, as texts do when labelled.
        width, edge = max(len(words) for words, _ in sentences) + 1, -OFFSETS[0]
        rows = np.zeros((len(sentences), width + 2 * edge, 4), np.int64)
        truth = np.zeros((len(sentences), width), np.int64)
        inside = np.zeros(truth.shape, bool)
        for n, (words, labels) in enumerate(sentences):
            rows[n, edge : edge + len(words)] = [self._row(word_features(shortened(word))) for word in words]
            truth[n, : len(labels)] = labels
            inside[n, : len(words)] = True
        around = [rows[:, edge + offset : edge + offset + width] for offset in OFFSETS]
        flat = [(place * self._weights.shape[1] + rows_there).ravel() for place, rows_there in enumerate(around)]
        one = np.eye(self.labels, dtype=np.float32)
        counted = one[truth] * inside[..., None]
        pairs = np.einsum("nta,ntb->ab", one[truth[:, :-1]], one[truth[:, 1:]])
        pairs += one[0][:, None] * one[truth[:, 0]].sum(axis=0)
        momentum = [[np.zeros_like(w), np.zeros_like(w)] for w in (self._weights, self.steps)]
        for turn in range(1, TRAINING_STEPS + 1):
            scores = sum(self._weights[place][there].sum(axis=2) for place, there in enumerate(around))
            scores = np.where(inside[..., None], scores, np.where(one[0] > 0, 0, _NEVER))
            likely, likely_pairs = self._expected(scores)
            missing = (counted - likely * inside[..., None]).reshape(-1, 1, self.labels)
            missing = np.broadcast_to(missing, (missing.shape[0], 4, self.labels)).reshape(-1, self.labels)
            size = self._weights.shape[0] * self._weights.shape[1]
            gradient = sum(
                np.stack([np.bincount(where, missing[:, n], size) for n in range(self.labels)], axis=1) for where in flat)
            gradient.reshape(self._weights.shape)[:, _UNSEEN] = 0
            for weights, slope, (mean, square) in zip(
                (self._weights, self.steps), (gradient.reshape(self._weights.shape), pairs - likely_pairs), momentum
            ):
                slope = slope - DECAY * weights
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                weights += LEARNING_RATE * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-6)

    def _expected(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chances of each label at each word, and expected numbers of label pairs."""
        count, width, _ = scores.shape
        before, after = np.empty_like(scores), np.zeros_like(scores)
        before[:, 0] = scores[:, 0] + self.steps[0]
        for t in range(1, width):
            before[:, t] = scores[:, t] + _log_sum(before[:, t - 1, :, None] + self.steps, 1)
        for t in range(width - 2, -1, -1):
            after[:, t] = _log_sum(self.steps + (scores[:, t + 1] + after[:, t + 1])[:, None], 2)
        total = _log_sum(before[:, -1], 1)[:, None, None]
        likely = np.exp(before + after - total)
        pairs = np.zeros_like(self.steps)
        pairs[0] = likely[:, 0].sum(axis=0)
        for t in range(1, width):
            joint = before[:, t - 1, :, None] + self.steps + (scores[:, t] + after[:, t])[:, None]
            pairs = pairs + np.exp(joint - total).sum(axis=0)
        return likely, pairs

    # --- labelling --------------------------------------------------------------

    def _start_memory(self) -> None:
        """Forget all words; place 0 is the edge of a text, which always has label 0."""
        self._places: dict[bytes, int] = {}
        self._shapes: dict[tuple, int] = {}
        self._table = np.zeros((1024, len(OFFSETS), self.labels), np.float32)
        self._table[0] = self._weights[:, [_EDGE] * 4].sum(axis=1)
        self._table[0, OFFSETS.index(0)] = np.where(np.arange(self.labels) > 0, _NEVER, 0)

    def _place(self, word: bytes) -> int:
        """Where the weights of a word are; words with equal features share them."""
        short = shortened(word)
        cue = b"w" + short.strip(_MARKS).lower()
        alike = word_shape(short), cue if cue in self._features else b""
        place = self._shapes.get(alike)
        if place is None:
            place = self._shapes[alike] = len(self._shapes) + 1
            if place == len(self._table):
                self._table = np.concatenate([self._table, np.zeros_like(self._table)])
            self._table[place] = self._weights[:, self._row(word_features(short))].sum(axis=1)
        self._places[word] = place
        return place

    def label(self, texts: Sequence[list[bytes]]) -> list[np.ndarray]:
        """The labels of each text's words."""
        if len(self._places) > REMEMBERED:
            self._start_memory()
        edge, known, places = [0] * -OFFSETS[0], self._places, []
        for words in texts:
            places += edge
            places += [known.get(word) or self._place(word) for word in words]
        places += edge
        found = self._decode(self._scores(np.array(places)))
        ends = np.cumsum([len(words) + len(edge) for words in texts])
        return [found[end - len(words) : end] for words, end in zip(texts, ends)]

    def _scores(self, places: np.ndarray) -> np.ndarray:
        scores = self._table[places, OFFSETS.index(0)]
        for n, offset in enumerate(OFFSETS):
            if offset < 0:
                scores[-offset:] += self._table[places[:offset], n]
            elif offset > 0:
                scores[:-offset] += self._table[places[offset:], n]
        return scores

    def _decode(self, scores: np.ndarray) -> np.ndarray:
        """The most likely labels of a chain that begins and ends with label 0.

        Where label 0 leads by more than any two steps between labels can make up for, it
        is certain. The stretches between such words are decoded by themselves.
        """
        gain = (self.steps - self.steps[:, :1]).max() + (self.steps - self.steps[:1]).max()
        open_words = np.flatnonzero(scores[:, 1:].max(axis=1) + max(gain, 0) >= scores[:, 0])
        found = np.zeros(len(scores), np.int8)
        if not len(open_words):
            return found
        breaks = np.flatnonzero(np.diff(open_words) > 1) + 1
        starts = open_words[np.concatenate([[0], breaks])]
        lengths = np.diff(np.concatenate([[0], breaks, [len(open_words)]]))
        for length in np.unique(lengths):
            at = starts[lengths == length][:, None] + np.arange(length)
            found[at] = self._best(scores[at])
        return found

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """Viterbi's algorithm for (stretches, words, labels) between words of label 0."""
        count, width, _ = scores.shape
        back = np.empty(scores.shape, np.int8)
        best = scores[:, 0] + self.steps[0]
        for t in range(1, width):
            reached = best[:, :, None] + self.steps
            back[:, t] = reached.argmax(axis=1)
            best = reached.max(axis=1) + scores[:, t]
        found = np.empty((count, width), np.int8)
        found[:, -1] = (best + self.steps[:, 0]).argmax(axis=1)
        for t in range(width - 1, 0, -1):
            found[:, t - 1] = back[np.arange(count), t, found[:, t]]
        return found
