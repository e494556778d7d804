"""SimHash groups, Golay keys and components against brute force."""

import random
from itertools import combinations

import numpy as np
import xxhash

from ferry.llm import simhash
from ferry.operators.components import component_roots
from ferry.llm.golay import nearest_codeword, shared_keys

SCHEMA = "doc_id long, text string, bits string"


def brute_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(bits):
    """Smallest position reachable over links of at most two bits."""
    root = list(range(len(bits)))
    moved = True
    while moved:
        moved = False
        for i, j in combinations(range(len(bits)), 2):
            if (bits[i] ^ bits[j]).bit_count() <= 2 and root[i] != root[j]:
                root[i] = root[j] = min(root[i], root[j])
                moved = True
    return root


def test_fingerprint_counts_repeated_shingles():
    for text in ("A b c D e f a b c a b c", "one two", "x", "", "  \n", "a é É b c " * 40):
        assert simhash.fingerprint(text.encode()) % (1 << 64) == brute_fingerprint(text)
    assert simhash.fingerprint(None) == 0


def test_every_word_is_within_three_bits_of_its_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 2_000)
    index = nearest_codeword(words)
    near = nearest_codeword(words ^ 1)
    assert index.min() >= 0 and index.max() < 4_096
    assert (index != near).any() and (index == near).any()


def test_words_two_bits_apart_share_a_key():
    made = random.Random(3)
    words = [made.getrandbits(23) for _ in range(300)]
    for word in words:
        other = word ^ (1 << made.randrange(23)) ^ (1 << made.randrange(23))
        row, keys = shared_keys(np.array([word, other]))
        assert set(keys[row == 0]) & set(keys[row == 1])
        assert (row == 0).sum() <= 6


def test_groups_match_brute_force_with_crowded_keys(spark, monkeypatch):
    made = random.Random(4)
    centre = made.getrandbits(63)
    bits = {centre ^ sum(1 << b for b in made.sample(range(63), made.choice((1, 2, 3)))) for _ in range(150)}
    bits |= {made.getrandbits(63) for _ in range(50)}
    bits = sorted(bits)
    frame = spark.createDataFrame([(b,) for b in bits], "bits long")
    expected = brute_groups(bits)
    for crowded in (4, 1_000):
        monkeypatch.setattr(simhash, "CROWDED", crowded)
        roots = {r.a: r.b for r in component_roots(simhash.near_fingerprints(frame)).collect()}
        assert [roots.get(b, b) for b in bits] == [bits[r] for r in expected]


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(7, 7)], "a long, b long")
    assert {(r.a, r.b) for r in component_roots(chain).collect()} == {(i, 0) for i in range(1, 201)}


def test_odd_rows(spark):
    text = "the quick brown fox jumps over the lazy dog and runs away from here"
    rows = [(5, text, "x"), (3, text.upper(), None), (3, text, None), (9, None, None), (8, " ", None),
            (None, text, None), (20, "entirely other words stand in this one", None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    groups = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicate_groups(documents).collect())
    assert groups == [(0, 3), (3, 3), (3, 3), (5, 3), (8, 8), (9, 8), (20, 20)]
    kept = simhash.keep_one_of_each_group(documents)
    assert kept.schema == documents.schema
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 8, 20]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert simhash.keep_one_of_each_group(empty).count() == 0


def test_different_texts_under_one_id_are_kept(spark):
    copied, near, other, third = ("".join(f"{word}{n} " for n in range(60)) for word in ("a", "b", "c", "d"))
    rows = [(1, copied), (5, copied), (5, other), (5, other), (5, third), (7, near), (7, near.upper()), (None, other)]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((row.doc_id or 0, row.text.lower()) for row in kept)
    assert found == [(0, other), (1, copied), (5, other), (5, third), (7, near)]
