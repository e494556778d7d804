"""Mixing against a plain loop that reshares budgets and takes documents in order."""

import random
from collections import Counter, defaultdict

import pytest

from ferry.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, key string"


def reshared(sizes, weights, total, most):
    """Targets by handing out the excess over ``most`` epochs again and again."""
    target, open_sources = dict.fromkeys(sizes, 0.0), set(sizes)
    while total > 1e-6 and open_sources:
        weight = sum(weights[s] for s in open_sources)
        for s in list(open_sources):
            target[s] += total * weights[s] / weight
        total = 0.0
        for s in list(open_sources):
            if target[s] >= most * sizes[s]:
                total += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_sources.discard(s)
    return target


def corpus():
    made = random.Random(5)
    rows = []
    for i in range(400):
        source = made.choice(["a", "a", "a", "a", "b", "c", "Z", None, "é"])
        rows.append((i, " ".join(["wörd\t"] * made.randint(0, 60)), source, "s", None))
    rows += [(900, None, "a", None, None), (901, "only one", "tiny", None, None), (902, "", "none", None, None)]
    return rows + [(i, "same row " * 9, "b", None, None) for i in (950, 950, 950)]


@pytest.mark.parametrize("slice_rows", [20, 50_000])
def test_targets_and_taken_words(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(mixing, "SLICE_ROWS", slice_rows)
    rows = corpus()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = mixing.taken_words(documents).collect()
    assert len(found) == len(rows)
    sizes = defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    names = sorted(filter(None, sizes)) + [None]
    expected = reshared(
        dict(sizes), {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, 1.5 * sum(sizes.values()), 2)
    taken = Counter()
    for row in found:
        assert 0 <= row.taken <= 2 * row["size"]
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(expected[row.source])
        taken[row.source] += row.taken
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 3
    again = mixing.taken_words(documents.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_mixed_rows_hold_the_words_taken(spark):
    documents = spark.createDataFrame(corpus(), SCHEMA)
    mixed = mixing.mixed_documents(documents)
    assert mixed.schema.simpleString() == documents.schema.simpleString()
    words = Counter()
    for row in mixed.collect():
        words[row.doc_id] += len((row.text or "").split())
    taken = Counter()
    for row in mixing.taken_words(documents).collect():
        taken[row.doc_id] += row.taken
    assert +words == +taken


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mixing.taken_words(empty).count() == 0
    assert mixing.mixed_documents(empty).count() == 0
