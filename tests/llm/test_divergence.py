"""Divergence of sources against a plain version that counts terms text by text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ferry.llm.divergence import UNIT, document_divergence, shares, source_divergence

COLUMNS = "doc_id long, text string, lang string, source string, part string"


def _plain(rows, listed=200):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower)))
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(terms.keys())
    found = set()
    for lang, held in holders.items():
        kept = [term for term, documents in held.items() if documents >= 3]
        own = {source: counter for (name, source), counter in counts.items() if name == lang}
        own[None] = sum(own.values(), Counter())
        size = {source: sum(counter[t] for t in kept) + len(kept) for source, counter in own.items()}
        share = {s: {t: 1 + UNIT * (c[t] + 1) // size[s] for t in kept} for s, c in own.items()}

        def value(p, q):
            return (p - q) * (p - q) // q

        for source in own.keys() - {None}:
            pairs = [(sum(value(share[source][t], share[s][t]) for t in kept), s) for s in own if s not in (None, source)]
            terms = [
                (value(share[source][t], share[None][t]), t) for t in kept
                if own[source][t] and share[source][t] > share[None][t]
            ]
            for part, items, most in (("pair", pairs, None), ("term", terms, listed)):
                order = sorted(items, key=lambda item: (-item[0], item[1].encode()))[:most]
                found |= {(lang, source, part, item, worth, n) for n, (worth, item) in enumerate(order, 1)}
    return found


def _rows(df):
    rows = [tuple(row) for row in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def rows():
    # made-up texts of few words, with chunks that hold several terms or none
    rng = random.Random(7)
    words = ["The", "the,", "THE-end", "a1b2a", "é", "Éa", "42", "--", " x", "x ", "ÀB", "don't", "w\x00w", "\U0001f600"]
    words += [f"w{chr(97 + n)}." for n in range(20)]
    blanks = [" ", "\n", "\t", "\x0b", "\r\n", "  "]
    rows = [
        (n, "".join(rng.choice(words) + rng.choice(blanks) for _ in range(rng.randrange(30))), rng.choice(["en", "de", None]),
         rng.choice(["a", "b", "b", "é", None, ""]), "clash")
        for n in range(60)
    ]
    rows += [rows[0], rows[1], (None, None, "en", "only null", None), (70, "solo solo solo", "xx", "s", None), (71, "", "xx", "t", None)]
    return rows + [(80, "one-off one,off " * 20_000 + "end", "en", "b", None)]


def test_matches_plain_version(spark, rows):
    for listed in (200, 2):
        got = _rows(source_divergence(spark.createDataFrame(rows, COLUMNS).repartition(5), listed))
        assert got == _plain(rows, listed)
    assert {row[4] for row in got if row[0] == "xx"} == {0}


def test_whole_table_matches_plain_version(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang", "source").collect()
    assert _rows(document_divergence(spark, sf0001)) == _plain(rows)


def test_three_documents_over_several_chunks(spark):
    # Each chunk of "t" occurs in one or two documents; only together are they three.
    texts = ["t1 t2", "t2 t3", "t3 u1 u2", "u1 u3"]
    rows = [(n, text, "en", "ab"[n % 2], None) for n, text in enumerate(texts)]
    got = _rows(source_divergence(spark.createDataFrame(rows, COLUMNS).repartition(3)))
    assert got == _plain(rows) and {row[3] for row in got if row[2] == "term"} <= {"t"}


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], COLUMNS)).count() == 0


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([0, 1, 9 * 10**14, 8 * 10**15 - 1]), np.array([8 * 10**15] * 4)
    assert shares(counts, total).tolist() == [1 + UNIT * (int(c) + 1) // int(t) for c, t in zip(counts, total)]
