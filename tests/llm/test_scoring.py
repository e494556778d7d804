"""The backoff model against a plain recursive one, with everything spread thinly."""

import random
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferry.llm import scoring
from ferry.llm.arrays import packed, unpacked
from ferry.llm.katz import LARGEST, Words, backoff, discounts

SCHEMA = "doc_id long, text string, held_out string, words string"


def corpus():
    made = random.Random(6)
    vocabulary = [f"w{i}" for i in range(120)]
    weights = [1 / (i + 1) for i in range(120)]
    rows = [
        (i, " ".join(made.choices(vocabulary, weights, k=made.randint(0, 60))).replace("w1 ", "W1\t"), "x", None)
        for i in range(250)
    ]
    return rows + [(None, "no id é É", None, None), (300, None, None, None), (301, "w1 w2", None, None), (301, "w1 w2", None, None)]


def is_held_out(doc_id):
    return doc_id is not None and crc32(str(doc_id).encode()) % 5 == 1


class Plain:
    """Katz backoff by its definition, one probability at a time."""

    def __init__(self, texts):
        self.single, self.pairs, self.after = Counter(), Counter(), {}
        for text in texts:
            for before, word in zip(["</s>", *text], text):
                self.single[word] += 1
                self.pairs[before, word] += 1
                self.after.setdefault(before, set()).add(word)
        self.tokens = sum(self.single.values())
        self.factor = [
            discounts(np.array([0] + [list(c.values()).count(r) for r in range(1, LARGEST + 2)]))
            for c in (self.single, self.pairs)
        ]
        self.seen = sum(self.word(w) for w in self.single)

    def word(self, word):
        count = self.single[word]
        return count * self.factor[0][min(count, LARGEST + 1)] / self.tokens if count else 1 - self.seen

    def pair(self, before, word):
        total = self.single[before]
        if not total:
            return self.word(word)
        kept = {w: self.pairs[before, w] * self.factor[1][min(self.pairs[before, w], LARGEST + 1)] for w in self.after[before]}
        if abs(sum(kept.values()) - total) < 1e-9:
            total += 1
        if word in kept:
            return kept[word] / total
        return (1 - sum(kept.values()) / total) * self.word(word) / (1 - sum(map(self.word, kept)))


@pytest.mark.parametrize("frequent", [60, 10**6])
def test_scores_match_the_plain_model(spark, frequent):
    rows = corpus()
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    found = scoring.score_texts(
        spark.createDataFrame(rows, SCHEMA).repartition(3), held_out, scoring.Sizes(900, 1_500, frequent)
    ).collect()
    assert len(found) == len(rows)

    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = {(i, text): [*(text or "").translate(lower).split(), "</s>"] for i, text, *_ in rows}
    model = Plain([tokens[i, text] for i, text, *_ in rows if not is_held_out(i)])
    for before in ("w0", "w1", "</s>", "w50", "unheard"):
        unseen = model.pair(before, "unheard")
        assert sum(model.pair(before, w) for w in model.single) + unseen == pytest.approx(1)
    expected = sorted(
        (
            str(i), is_held_out(i), len(text), sum(model.single[w] > 0 for w in text), model.tokens,
            round(sum(log10((model.single[w] + 0.5) / (model.tokens + 0.5 * (len(model.single) + 1))) for w in text), 6),
            round(sum(log10(model.pair(b, w)) for b, w in zip(["</s>", *text], text)), 3),
        )
        for i, text in ((i, tokens[i, text]) for i, text, *_ in rows)
    )
    assert sorted((str(r[0]), *r[1:5], round(r[5], 6), round(r[6], 3)) for r in found) == expected
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 1.05


@pytest.mark.parametrize("tokens", [10**7, 5 * 10**7, 10**12])
def test_a_history_that_every_word_follows(tokens):
    # A closed vocabulary: only unseen words are left, so they get all that is free.
    words = Words.of(tokens, 100, np.zeros(LARGEST + 2, np.int64))
    mass = words.probability(np.full(100, tokens // 100)).sum()
    followers = np.array([[2, 0, 0, 0, 0]])
    factors = np.array([1, 0.5, 1, 1, 1, 1, 1])
    total, weight = backoff(np.array([tokens // 100]), followers, np.array([mass]), factors, words.unseen)
    assert weight[0] * words.unseen == pytest.approx(1 / total[0], rel=1e-3)


def test_scores_of_a_closed_vocabulary_are_finite(spark):
    made = random.Random(9)
    rows = [(i, " ".join(made.choices("abcd", k=400)), None, None) for i in range(200)]
    found = scoring.score_texts(spark.createDataFrame(rows + [(999, "a new a", None, None)], SCHEMA), F.col("doc_id") == 999)
    assert all(np.isfinite(row.score) for row in found.collect())


def test_arrays_round_trip():
    values = np.random.default_rng(1).integers(0, 1 << 40, 1_000).astype(np.uint64)
    assert (unpacked(packed(values, 5), np.uint64, 5) == values).all()
    assert len(unpacked(packed(values[:0]), np.int64)) == 0


def test_no_rows(spark):
    assert scoring.score_texts(spark.createDataFrame([], SCHEMA), F.lit(False)).count() == 0
