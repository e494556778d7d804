"""Secrets in texts: fixed patterns plus formats learned from what they find.

Assignments to names such as ``password``, access keys and long hexadecimal runs
are found by pattern. Their values are labelled examples, from which one automaton
for each kind learns the format; every other credential-like run of characters, and the
parts of it, are then scored by the automata, which finds keys that stand without a
telling name.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.automata import Automaton
from ferry.llm.texts import code_points, documents_table, per_text

#: Pattern of each kind, the group that holds the secret and its least length.
KINDS = (
    ("assign", re.compile(
        rb"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"), 2, 8),
    ("access", re.compile(rb"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(rb"[0-9a-f]{32,}"), 0, 32),
)
#: Kind of the spans that only a learned format finds.
LEARNED = "format"
#: Text that must occur, in lower case, where a kind can match at all.
_HINTS = {"assign": (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")}
#: Runs that may be secrets: long, with a letter and a digit.
LEAST_LENGTH = 16
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_.=-]{%d,}" % LEAST_LENGTH)
#: What lies between equals signs in a run, with the signs behind it: they may be padding.
_ASSIGNED = re.compile(rb"([^=]+)=*")
_PUNCTUATION = b"+/_.-"
_DIGITS = re.compile(rb"[0-9]")
_LETTERS = re.compile(rb"[A-Za-z]")

SPANS = "array<struct<kind: string, start: int, end: int, secret: string>>"

#: Distinct examples of each kind that the automata learn from, and their length.
EXAMPLES = 1_000
EXAMPLE_LENGTH = 200
#: Share of a kind's own examples that may score below its threshold.
REJECTED_EXAMPLES = 0.01


def pattern_spans(raw: bytes) -> list[tuple[int, int, int, bytes]]:
    """(start, end, kind number, secret) in bytes, leftmost and non-overlapping per
    kind, in order of start and kind."""
    found = []
    for number, (kind, pattern, group, least) in enumerate(KINDS):
        if kind in _HINTS:
            lower = raw.lower()
            if not any(hint in lower for hint in _HINTS[kind]):
                continue
        for match in pattern.finditer(raw):
            if len(match[group]) >= least:
                found.append((match.start(), match.end(), number, match[group]))
    return sorted(found, key=lambda span: (span[0], span[2]))


def run_parts(run: bytes) -> set[tuple[int, int]]:
    """(start, end) of all that may be the secret in a run: the run itself and what lies
    between its equals signs, each with and without padding and punctuation around it."""
    parts = {(0, len(run))}
    for match in _ASSIGNED.finditer(run):
        start, value = match.start(), match[1]
        parts |= {match.span(), match.span(1)}
        for edge in (b".", _PUNCTUATION):
            parts.add((start + len(value) - len(value.lstrip(edge)), start + len(value.rstrip(edge))))
    return parts


def candidate_spans(raw: bytes, taken: list[tuple]) -> list[tuple[int, int, bytes]]:
    """(start, end, part) of possible secrets that touch none of the spans taken, which
    are in order of start; longer parts of a run come first."""
    starts, ends = [], []
    for start, end, *_ in taken:
        if ends and start < ends[-1]:
            ends[-1] = max(end, ends[-1])
        else:
            starts.append(start)
            ends.append(end)
    found = []
    for match in CANDIDATE.finditer(raw):
        if not (_DIGITS.search(match[0]) and _LETTERS.search(match[0])):
            continue
        for start, end in sorted(run_parts(match[0]), key=lambda part: (part[0], -part[1])):
            part, a, b = match[0][start:end], match.start() + start, match.start() + end
            if (
                len(part) >= LEAST_LENGTH and _DIGITS.search(part) and _LETTERS.search(part)
                # The stretches that end after its start begin after its end.
                and bisect_right(ends, a) == bisect_left(starts, b)
            ):
                found.append((a, b, part))
    return found


def _labelled(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (raw,) in rows:
        for *_, kind, secret in pattern_spans(raw or b""):
            if len(secret) <= EXAMPLE_LENGTH:
                yield KINDS[kind][0], secret.decode()


def learn_formats(examples: DataFrame) -> list[tuple[Automaton, float]]:
    """(automaton, least score) for each kind of secret in (kind, secret) rows.

    Learns from at most ``EXAMPLES`` distinct secrets of a kind, chosen by hash, so
    the sample that reaches the driver is bounded at every size of the corpus.
    """
    order = Window.partitionBy("kind").orderBy(F.xxhash64("secret"), "secret")
    sample = (
        examples.distinct()
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= EXAMPLES)
        .orderBy("kind", "place")
    )
    secrets: dict[str, list[str]] = {}
    for row in sample.collect():
        secrets.setdefault(row.kind, []).append(row.secret)
    learned = []
    for strings in secrets.values():
        automaton = Automaton(strings)
        scores = sorted(map(automaton.score, strings))
        learned.append((automaton, scores[int(len(scores) * REJECTED_EXAMPLES)]))
    return learned


def fitting_parts(parts: list[tuple[int, int, bytes]], formats: list[tuple[Automaton, float]]) -> list[tuple]:
    """The parts that fit a format; of those that overlap, the first."""
    found, end = [], 0
    for part in parts:
        if part[0] >= end and any(a.score(part[2].decode()) >= least for a, least in formats):
            found.append(part)
            end = part[1]
    return found


def find_secrets(documents: DataFrame) -> DataFrame:
    """All secrets of every document: (doc_id, spans, added).

    ``spans`` are the pattern matches and ``added`` the runs, or parts of runs, whose likelihood under
    a learned format is at least that of its own examples; both are arrays of
    (kind, start, end, secret) in code points, ends exclusive. Null and empty texts
    have none; repeated rows each return; without any pattern match nothing is
    learned or added. Only ``doc_id`` and ``text`` are read, the texts twice: first for
    examples, then for everything, so that no secret is stored in between.
    """
    formats = learn_formats(per_text(documents, "kind string, secret string", _labelled, ()))

    def scan(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, raw in rows:
            raw = raw or b""
            spans = pattern_spans(raw)
            added = fitting_parts(candidate_spans(raw, spans), formats) if formats else []
            at = code_points(raw, [place for span in (*spans, *added) for place in span[:2]])
            yield (
                doc_id,
                [(KINDS[kind][0], at[a], at[b], secret.decode()) for a, b, kind, secret in spans],
                [(LEARNED, at[a], at[b], part.decode()) for a, b, part in added],
            )

    return per_text(documents, f"doc_id long, spans {SPANS}, added {SPANS}", scan)


def _listed(spans: Column) -> Column:
    """kind:start:end of every span by start, then kind, comma-joined."""
    order = F.array(*(F.lit(kind) for kind, *_ in KINDS), F.lit(LEARNED))
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], s["kind"]))
    return F.array_join(
        F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document of the ``documents`` table: counts by kind, a
    digest of the pattern matches, and the places of all secrets."""

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    found = find_secrets(documents_table(spark, folder))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind, *_ in KINDS),
        F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"),
        _listed(F.concat("spans", "added")).alias("spans"),
        F.size("added").cast("long").alias("n_format"),
    )
