"""Personal data in texts: fixed patterns, and a tagger for what has no fixed form.

E-mail and IP addresses, payment cards and international phone numbers are found by
pattern. Local phone numbers, spelled-out addresses, dates of birth, identity and account
numbers look like other numbers; a conditional random field tells them apart by the shapes
of the words and by what stands around them. It is trained on a small labelled table.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.crf import Tagger
from ferry.llm.personal_examples import examples
from ferry.llm.texts import code_points, documents_table, per_text

Span = tuple[int, int]

#: Rows of a labelled table that are learned from, at most.
EXAMPLES = 5_000
#: Words that are labelled together.
BATCH_WORDS = 200_000

_DOMAIN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_MAILBOX = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(rb"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = bytes(c for c in range(256) if not 48 <= c < 58)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_DIGIT, _BRACKET = re.compile(rb"[0-9]"), re.compile(rb"[(\[]")
#: Marks around a word that are no part of the data in it.
_BEFORE, _AFTER = b"\"'<,;:*#&$%!", b"\"'>,;:.*#&$%!?"


def passes_luhn(digits: bytes) -> bool:
    """Whether a card number's last digit fits the others."""
    doubled = (2 * int(chr(d)) for d in digits[-2::-2])
    return (sum(d - 48 for d in digits[-1::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(raw: bytes) -> Iterator[Span]:
    # From each @ outwards, which finds the same as reading from the left but never twice.
    end = 0
    for match in _DOMAIN.finditer(raw):
        before = raw[max(end, raw.rfind(b"@", 0, match.start()) + 1) : match.start()]
        length = len(before) - len(before.rstrip(_MAILBOX))
        if length:
            end = match.end()
            yield match.start() - length, end


def _ips(raw: bytes) -> Iterator[Span]:
    return (m.span() for m in _IP.finditer(raw) if all(len(p.lstrip(b"0")) < 4 and int(p) < 256 for p in m[0].split(b".")))


def _cards(raw: bytes) -> Iterator[Span]:
    for match in _CARD.finditer(raw):
        digits = match[0].translate(None, b" -")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield match.span()


def _phones(raw: bytes) -> Iterator[Span]:
    return (m.span() for m in _PHONE.finditer(raw) if 9 <= len(m[0].translate(None, _NOT_DIGITS)) <= 15)


#: Finder of each kind with a pattern, and the kinds that are learned.
PATTERNS = {"email": _emails, "ip": _ips, "card": _cards, "phone": _phones}


def pattern_spans(raw: bytes) -> dict[str, list[Span]]:
    """(start, end) in bytes of all matches of each kind, leftmost and non-overlapping."""
    return {kind: list(find(raw)) for kind, find in PATTERNS.items()}


class PersonalDataTagger:
    """Finds the kinds of spans that (text, [(kind, start, end)]) examples label."""

    def __init__(self, labelled: Iterable[tuple[str, list[tuple[str, int, int]]]]) -> None:
        labelled = list(labelled)
        self.kinds = sorted({kind for _, spans in labelled for kind, _, _ in spans})
        sentences = []
        for text, spans in labelled:
            words = list(re.finditer(r"[^\x20\x09-\x0D]+", text))
            labels = [
                next((1 + self.kinds.index(kind) for kind, a, b in spans if a < word.end() and word.start() < b), 0)
                for word in words
            ]
            if words:
                sentences.append(([word[0].encode() for word in words], labels))
        # What all examples of a kind hold, its other spans must hold too.
        held = [(kind, text[a:b].encode()) for text, spans in labelled for kind, a, b in spans]
        self._needs = {
            kind: [mark for mark in (_DIGIT, _BRACKET) if all(mark.search(data) for k, data in held if k == kind)]
            for kind in self.kinds
        }
        self._tagger = Tagger(sentences, 1 + len(self.kinds)) if self.kinds else None

    def spans(self, texts: list[bytes]) -> list[list[tuple[str, int, int]]]:
        """(kind, start, end) in bytes for each text, in order of start."""
        if self._tagger is None:
            return [[] for _ in texts]
        found = []
        for raw, labels in zip(texts, self._tagger.label([raw.split() for raw in texts])):
            spans, last = [], 0
            if labels.any():
                for label, word in zip(labels.tolist(), _WORD.finditer(raw)):
                    if label and label == last:
                        spans[-1][2] = word.end()
                    elif label:
                        spans.append([self.kinds[label - 1], *word.span()])
                    last = label
            trimmed = ((kind, *_trimmed(raw, a, b)) for kind, a, b in spans)
            found.append([s for s in trimmed if all(mark.search(raw, *s[1:]) for mark in self._needs[s[0]])])
        return found


def _trimmed(raw: bytes, start: int, end: int) -> Span:
    """A span without the marks around it; at least one byte of it stays."""
    inner = raw[start:end].rstrip(_AFTER) or raw[start : start + 1]
    return start + len(inner) - len(inner.lstrip(_BEFORE) or inner[-1:]), start + len(inner)


def _grouped(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Rows together that hold about ``BATCH_WORDS`` words, of six bytes each."""
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += len(row[-1] or b"")
        if size > 6 * BATCH_WORDS:
            yield some
            some, size = [], 0
    if some:
        yield some


def _apart(spans: Iterable[tuple[str, int, int]], taken: list[Span]) -> Iterator[tuple[str, int, int]]:
    """The spans that touch none of those taken; both in order of start."""
    place, reach = 0, 0
    for kind, start, end in spans:
        while place < len(taken) and taken[place][0] < end:
            reach, place = max(reach, taken[place][1]), place + 1
        if reach <= start:
            yield kind, start, end


def find_personal_data(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """(doc_id, spans, learned): personal data in every whole text.

    ``spans`` holds the matches of each pattern, ``learned`` what the tagger adds where no
    pattern matched; both are arrays of (kind, start, end) in code points, ends exclusive,
    by kind and start. ``labelled`` has (text, spans) rows to learn other kinds from, of
    which the first ``EXAMPLES`` are read; without it the library's own examples are used.
    Null and empty texts hold nothing, repeated rows each return, and a labelled table
    without spans adds nothing. Only ``doc_id`` and ``text`` are read.
    """
    rows = examples() if labelled is None else (
        (row.text, [(s.kind, s.start, s.end) for s in row.spans]) for row in labelled.limit(EXAMPLES).collect())
    tagger = PersonalDataTagger(rows)

    def find(rows: Iterator[tuple]) -> Iterator[tuple]:
        for some in _grouped(rows):
            texts = [raw or b"" for _, raw in some]
            for (doc_id, _), raw, tagged in zip(some, texts, tagger.spans(texts)):
                fixed = [(kind, *span) for kind, spans in pattern_spans(raw).items() for span in spans]
                learned = sorted(_apart(tagged, sorted(span[1:] for span in fixed))) if tagged else []
                at = code_points(raw, chain.from_iterable(span[1:] for span in (*fixed, *learned)))
                yield doc_id, *([(kind, at[a], at[b]) for kind, a, b in found] for found in (fixed, learned))

    kinds = "array<struct<kind: string, start: int, end: int>>"
    return per_text(documents, f"doc_id long, spans {kinds}, learned {kinds}", find)


def _listed(spans: Column) -> Column:
    """kind:start:end of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document of the ``documents`` table: counts by pattern, a
    digest of the pattern matches, and the places of all that was found."""
    found = find_personal_data(documents_table(spark, folder))
    return found.select(
        "doc_id",
        *(F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"),
        _listed(F.concat("spans", "learned")).alias("spans"),
        F.size("learned").cast("long").alias("n_learned"),
    )
