"""Secret scanning; all credentials here are made up for the tests."""

import random
import re
from hashlib import sha256

from ferry.llm.automata import Automaton
from ferry.llm.credentials import candidate_spans, document_secrets, find_secrets, pattern_spans

SCHEMA = "doc_id long, text string, spans string"
HEX, BASE32 = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def keys(made, count, prefix, alphabet, length):
    return [prefix + "".join(made.choices(alphabet, k=length)) for _ in range(count)]


def test_automaton_accepts_unseen_strings_of_the_format_only():
    made = random.Random(1)
    learned = Automaton(keys(made, 600, "ghk_", HEX, 24))
    unseen = [learned.score(k) for k in keys(made, 200, "ghk_", HEX, 24)]
    other = [learned.score(k) for k in keys(made, 200, "", BASE32.lower(), 28)]
    assert min(unseen) > max(other)
    assert len(learned.steps) < 60


def brute_base(text):
    """kind:start:end of the pattern matches, straight from their definition."""
    kinds = (
        ("assign", r"""((?a:(?i:password|passwd|secret|token|api_?key)))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", r"AKIA[A-Z0-9]+", 0, 16),
        ("hex", r"[0-9a-f]+", 0, 32),
    )
    found = [
        (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
        for order, (kind, pattern, group, least) in enumerate(kinds)
        for m in re.finditer(pattern, text) if len(m[group]) >= least
    ]
    return ",".join(span for *_, span in sorted(found))


def corpus():
    made = random.Random(2)
    rows = []
    for i, value in enumerate(keys(made, 80, "", HEX, 24)):
        rows.append((i, f"é wörter und PassWord = \"{value}\" token:short api_key={value[:9]} text", None))
    rows.append((100, "AKIA" + "Q" * 16 + " then " + "0a" * 20 + "é token='" + "ab" * 20 + "'", None))
    rows.append((101, "a bare " + "".join(made.choices(HEX, k=23)) + "7" + " stands alone", None))
    rows.append((102, "averyveryverylongordinaryword and mail2.example-site.com", None))
    rows += [(103, None, None), (104, "", "x"), (104, "", "x"), (None, "AKIA" + "7" * 16, None)]
    return rows


def test_every_base_span_is_found_and_bare_keys_are_added(spark, tmp_path):
    rows = corpus()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = document_secrets(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    for row in found:
        base = brute_base(texts[row.doc_id])
        assert row.base_sha256 == sha256(base.encode()).hexdigest()
        assert set(filter(None, base.split(","))) <= set(row.spans.split(","))
        assert row.n_format == (row.doc_id == 101)
    assert next(r for r in found if r.doc_id == 101).spans == "format:7:31"
    assert next(r for r in found if r.doc_id == 100)[1:4] == (1, 1, 2)


def test_bare_keys_are_found_whatever_touches_them(spark):
    rows = corpus()
    key = next(r for r in rows if r[0] == 101)[1].split()[2]
    around = [("AWS_ACCESS_KEY=", ""), ("", "."), ("export A1=", "..."), ("x=y=", "=-"), ("(_", "_)"), ("", "=" + key)]
    rows += [(200 + i, f"é {before}{key}{after} end", None) for i, (before, after) in enumerate(around)]
    found = {r.doc_id: r.added for r in find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, (before, after) in enumerate(around):
        first = found[200 + i][0]
        assert (first.start, first.end, first.secret) == (2 + len(before), 2 + len(before) + len(key), key)
        assert len(found[200 + i]) == 1 + after.count(key)


def test_no_examples_and_no_rows(spark):
    plain = spark.createDataFrame([(1, "nothing here but mail2.example-site.com", None)], SCHEMA)
    assert [tuple(r) for r in find_secrets(plain).collect()] == [(1, [], [])]
    assert find_secrets(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_lists_of_secrets_take_linear_time():
    # made-up checksums of a file list, and one run of characters with many values in it
    made = random.Random(4)
    lines = [f"{key}  folder/file-{n}.bin a1-{key[:20]}" for n, key in enumerate(keys(made, 60_000, "", HEX, 40))]
    raw = "\n".join(lines).encode()
    spans = pattern_spans(raw)
    assert len(spans) == len(lines) and len(candidate_spans(raw, spans)) >= len(lines)
    run = "=".join(f"token={key[:12]}" for key in keys(made, 20_000, "", HEX, 12)).encode()
    assert candidate_spans(run, pattern_spans(run)) == []
