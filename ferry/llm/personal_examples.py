"""The small labelled table from which personal data is learned.

All of it is made up: sentences with gaps, and the forms of what fills them. A gap in
braces is labelled with its name; one in angle brackets is filled in but not labelled. In
the forms, 0 stands for any digit and lower-case words may be any names.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

NAMES = (
    "anna", "ben", "carla", "david", "emma", "felix", "greta", "hugo", "ines", "jonas", "klara", "louis", "marta",
    "nils", "olga", "pablo", "rosa", "simon", "tara", "victor",
)
SURNAMES = (
    "abbott", "becker", "castro", "dubois", "ellis", "fischer", "garcia", "hansen", "ibarra", "jansen", "keller",
    "laurent", "moreno", "novak", "olsen", "petit", "reyes", "schmidt", "torres", "weber",
)

#: What a labelled gap may hold.
FORMS = {
    "local_phone": (
        "(000) 000-0000", "000-000-0000", "000 000 0000", "000.000.0000", "0000 000000", "00000 000000",
        "0000-0000000", "0000/0000000", "00 00 00 00 00", "000 00 00 00", "+00 000 0000000", "+0 (000) 000-0000",
    ),
    "written_email": (
        "name (at) host (dot) com", "name [at] host [dot] org", "name.surname (at) host.com",
        "name(at)host.com", "name.surname[at]host.net",
    ),
    "birth_date": ("00.00.0000", "00/00/0000", "0000-00-00", "0 March 0000", "00 May 0000", "March 00, 0000"),
    "national_id": ("000-00-0000", "00 00 00 000 000 00", "00000000X", "XX 00 00 00 X"),
    "account": (
        "XX00 0000 0000 0000 0000 00", "XX00 0000 0000 0000 0000 0000 000", "XX00000000000000000000", "XX00XXXX00000000000000",
    ),
}

#: Numbers and words that are no personal data, however alike.
PLAIN = {
    "number": ("0", "00", "000", "0,000", "00,000", "0.0", "00%", "0000", "00000", "00000000", "0th", "$00", "00.00"),
    "date": ("00.00.0000", "00/00/0000", "0000-00-00", "0 March 0000", "May 0000", "00:00", "0000-0000"),
    "code": ("0.0.0", "v0.0", "000-000", "X-000", "000-0-00-000000-0", "00x00", "0/0", "(0)", "#000", "0000000000000000"),
    "word": (
        "the", "of", "and", "plan", "river", "House", "Market", "table", "was", "in", "green", "The", "London", "de", "que",
        "und", "which", "est", "NEWS", "always.", "old,", "it", "name", "surname", "name,", "surname.", "A", "I", "Surname", "(name)",
    ),
}

SENTENCES = (
    "Call me at {local_phone} after <number> .", "Phone: {local_phone}", "Tel. {local_phone} or fax {local_phone}",
    "<word> <word> {local_phone} <word> <word>", "my number is {local_phone}, <word> <word>", "<word> {local_phone}",
    "<word> <word> <word> {local_phone}. <word> <word>", "Ring {local_phone} <word> ask for <word>",
    "Write to {written_email} <word> <word>", "<word> <word> {written_email} <word>", "mail: {written_email}",
    "She was born on {birth_date} in <word> .", "Date of birth: {birth_date}", "born {birth_date} , <word>",
    "geboren am {birth_date} in <word>", "DOB {birth_date} <word>", "né le {birth_date} à <word>",
    "nacido el {birth_date} en <word>",
    "SSN {national_id} <word>", "social security number {national_id}", "passport no. {national_id} <word>",
    "tax id {national_id} , <word>", "IBAN {account} <word> <word>", "to account {account} <word>", "<word> {account} <word>",
    "<word> <word> <word> <word> <word> <word> <word> <word> <word>", "<word> <word> <word> <word> <word> <word> <word>",
    "<word> <word> <number> <word> <word> <code> <word>",
    "<word> on <date> <word> <word> <number>", "The <word> of <date> , <word> <word>", "<number> <number> <number> <word>",
    "<word> costs <number> and <number> <word>", "<date> <word> <word> at <word> <word>", "<code> <word> <code> <number>",
    "<number> <word> <number> <word> <date> <number>", "pages <code> , <date> and <number>", "<word> at <word> dot <word>",
    "<word> is <word> to <word> at <number> <word>", "number <number> of <number> <word>", "account of <word> <date>",
    "<word> order <code> <word> phone <word> <word>", "<date> - <date> <word>", "<word> (<word>) <word> [<word>] <word>",
)

#: Share of the texts in capitals.
SHOUTED = 0.2

_GAP = re.compile(r"\{(\w+)\}|<(\w+)>")
_FILL = re.compile(r"0|X|surname|name|host")


def examples(times: int = 18, seed: int = 1) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    """(text, spans) rows: every sentence ``times`` times with other fillings; spans are
    (kind, start, end) in code points."""
    rng = random.Random(seed)
    choices = {"0": "0123456789", "X": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "name": NAMES, "surname": SURNAMES, "host": SURNAMES}

    for sentence in SENTENCES * times:
        text, spans, done = "", [], 0
        for gap in _GAP.finditer(sentence):
            text += sentence[done : gap.start()]
            form = rng.choice(FORMS[gap[1]] if gap[1] else PLAIN[gap[2]])
            filled = _FILL.sub(lambda part: rng.choice(choices[part[0]]), form)
            if gap[1]:
                spans.append((gap[1], len(text), len(text) + len(filled)))
            text, done = text + filled, gap.end()
        text += sentence[done:]
        yield (text.upper() if rng.random() < SHOUTED else text), spans
