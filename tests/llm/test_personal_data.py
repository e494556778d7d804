"""Personal data: patterns against plain regular expressions, the tagger against an
exhaustive search for the best labels and on sentences that it has not seen."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest

from ferry.llm.crf import Tagger
from ferry.llm.personal_data import PersonalDataTagger, document_personal_data, find_personal_data, pattern_spans
from ferry.llm.personal_examples import examples

COLUMNS = "doc_id long, text string, spans string, learned int"


@pytest.fixture(scope="module")
def tagger():
    return PersonalDataTagger(examples())


def _luhn(digits):
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def _plain(text):
    def spans(pattern, fits):
        return [m.span() for m in re.finditer(pattern, text) if fits(m[0])]

    def digits(found):
        return re.sub("[^0-9]", "", found)

    return {
        "email": spans(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": spans(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": spans(r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": spans(r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }


def test_patterns_match_plain_expressions():
    rng = random.Random(5)
    # made-up snippets that touch the edges of the patterns
    parts = [
        "a@b.c", "@", "@x.y", "a.b", ".", "..", "1", "0", "255", "256", "1.2.3.4", "01.002.3.4.5", "+1", "+", " ", "  ", "-", "(",
        ")", "4111111111111111", "4111-1111 1111 1111", "378282246310005", "é", "x", "%", "\n", "555", "\x0b",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 9)))
        assert pattern_spans(text.encode("latin-1")) == _plain(text), text


def test_long_runs_take_linear_time():
    for raw in (b"9" * 2_000_000, b"a" * 2_000_000, b"@a.b " * 400_000, b"1.2." * 500_000, b"+1 (" * 500_000, b"a@b" * 600_000):
        pattern_spans(raw)


def test_labels_are_the_best_of_all():
    rng = random.Random(2)
    # made-up words; the label depends on the word and on its neighbours
    vocabulary = [b"red", b"blue,", b"10", b"A-1", b"x", b"Go", b"(5)"]
    sentences = [
        (words, [(len(word) + (n > 0 and words[n - 1][:1] == b"r")) % 3 for n, word in enumerate(words)])
        for words in ([rng.choice(vocabulary) for _ in range(rng.randrange(1, 7))] for _ in range(60))
    ]
    tagger = Tagger(sentences, 3)
    texts = [[rng.choice([*vocabulary, b"new", b"77"]) for _ in range(rng.randrange(0, 7))] for _ in range(80)]
    for words, found in zip(texts, tagger.label(texts)):
        places = np.array([0, 0, *(tagger._places[word] for word in words), 0, 0])
        scores = tagger._scores(places)[2:-2]

        def worth(labels):
            path = [0, *labels, 0]
            return sum(s[label] for s, label in zip(scores, labels)) + sum(tagger.steps[a, b] for a, b in zip(path, path[1:]))

        best = max(product(range(3), repeat=len(words)), key=worth)
        assert worth(tuple(found)) == pytest.approx(worth(best), abs=1e-3)


def test_tagger_on_new_sentences(tagger):
    wanted = found = right = 0
    for text, spans in examples(times=5, seed=77):
        want = {(kind, len(text[:a].encode()), len(text[:b].encode())) for kind, a, b in spans}
        got = set(tagger.spans([text.encode()])[0])
        wanted, found, right = wanted + len(want), found + len(got), right + len(want & got)
    assert right > 0.9 * wanted and right > 0.9 * found


def test_whole_table(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    rows = document_personal_data(spark, sf0001).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        plain = _plain(texts[row.doc_id])
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [len(spans) for spans in plain.values()]
        listed = [f"{kind}:{a}:{b}" for kind, spans in plain.items() for a, b in spans]
        assert row.spans.split(",")[: len(listed)] == listed
        assert row.spans.count(":") == 2 * (len(listed) + row.n_learned)
    # The texts hold no personal data but what the patterns find.
    assert sum(row.n_learned > 0 for row in rows) <= 0.01 * len(rows)


def test_odd_rows(spark):
    # made-up people, numbers and addresses
    text = "é Ring (415) 555-0132, or +1 (415) 555-0199; ana@example.com. Born on 12.03.1985 in Ulm"
    long = "plain words and more " * 100_000 + text
    rows = [(1, text, "clash", 1), (1, text, "clash", 1), (2, None, None, None), (None, "", None, None), (3, " \n ", None, None), (4, long, None, 2)]
    found = sorted(find_personal_data(spark.createDataFrame(rows, COLUMNS)).collect(), key=lambda r: (r.doc_id or 0, len(r.spans)))
    assert [r.doc_id for r in found] == [None, 1, 1, 2, 3, 4]
    for row, whole in ((found[1], text), (found[5], long)):
        assert {(s.kind, whole[s.start : s.end]) for s in row.spans} == {("phone", "+1 (415) 555-0199"), ("email", "ana@example.com")}
        assert {(s.kind, whole[s.start : s.end]) for s in row.learned} == {("local_phone", "(415) 555-0132"), ("birth_date", "12.03.1985")}
    assert not any(r.spans or r.learned for r in (found[0], found[3], found[4]))
    assert find_personal_data(spark.createDataFrame([], COLUMNS)).count() == 0


def test_other_kinds_from_a_labelled_table(spark):
    # made-up employee numbers
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    rows = [(f"staff {n} E-{n}{n} of the {n} teams", [("staff_number", 6 + len(str(n)) + 1, 6 + len(str(n)) + 3 + 2 * len(str(n)))]) for n in range(10, 60)]
    labelled = spark.createDataFrame(rows, schema)
    documents = spark.createDataFrame([(1, "staff 77 E-7777 of the 12 teams", "", 0)], COLUMNS)
    (row,) = find_personal_data(documents, labelled).collect()
    assert [(s.kind, s.start, s.end) for s in row.learned] == [("staff_number", 9, 15)]
    assert not find_personal_data(documents, labelled.limit(0)).first().learned
