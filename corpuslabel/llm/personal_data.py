"""Find personal data in texts by expanding anchors.

One pass of an Aho-Corasick automaton finds the places where personal data can be: at-signs,
digits, plus signs, schemes of web addresses and words that announce an account. A small parser
for each kind then reads from there, finds where the span begins and ends, and validates it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: In the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account")
#: Spans of these kinds cover every match of their pattern that passes its check.
BASE = KINDS[:4]
SCHEMES = ("http://", "https://", "ftp://", "ssh://")
#: Words that announce an account or identity number.
CUES = ("iban", "account", "acct", "konto", "compte", "cuenta", "passport", "ssn", "social security")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
host = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
address = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+").match
digit_groups = re.compile(r"[0-9](?:[ -]?[0-9])+").match
dialled = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").match
digit_run = re.compile(r"[0-9]+").match
login = re.compile(r"[a-z]+://[^\s/?#@<>\"']+@[^\s/?#@<>\"']+[^\s<>\"']*", re.I).match
#: What may stand between a cue and the number it announces.
announced = re.compile(r"(?:[ ]?(?:no\.?|nr\.?|number|id))?[ ]?[:=#]?[ ]?", re.I).match
iban = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]+)+(?![A-Za-z0-9])").match
number = re.compile(r"[A-Z]{0,2}[0-9](?:[ -]?[0-9]){5,16}(?![A-Za-z0-9])").match
#: 34 characters in groups of four, and some that may follow.
LONGEST_IBAN = 60
digits_of = re.compile("[0-9]").findall

Span = tuple[str, int, int]


def passes_luhn(digits: list[str]) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def passes_iban(text: str) -> bool:
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def find_email(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """An address around an at-sign. The local part may not reach back before ``free``."""
    found = host(text, at)
    start = at
    while found and start > free and text[start - 1] in LOCAL:
        start -= 1
    return (start, found.end(), True) if start < at else None


def find_ip(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = address(text, at)
    # A part of 255 or less may have any number of zeros in front.
    return found and (at, found.end(), all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found[0].split(".")))


def find_card(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = digit_groups(text, at)
    if not found:
        return None
    digits = digits_of(found[0]) if found.end() - at < 38 else []
    return at, found.end(), 12 <= len(digits) <= 19 and passes_luhn(digits)


def find_phone(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = dialled(text, at)
    return found and (at, found.end(), 9 <= len(digits_of(found[0])) <= 15)


def find_login(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """A web address that names a user before its host."""
    found = login(text, at)
    return found and (at, found.end(), True)


def find_account(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """An IBAN with the right check digits or another number, right after its cue."""
    start = announced(text, at).end()
    found = iban(text, start, start + LONGEST_IBAN)
    groups = found[0].split(" ") if found else []
    while groups:  # words in capitals may follow
        if passes_iban(whole := " ".join(groups)):
            return start, start + len(whole), True
        groups.pop()
    found = number(text, start)
    return found and (start, found.end(), True)


def make_automaton() -> ahocorasick.Automaton:
    """Anchors with the parsers to try there, and by how much a parser starts before or after
    the anchor's last character."""
    anchors = ahocorasick.Automaton()
    anchors.add_word("@", [("email", find_email, 0)])
    anchors.add_word("+", [("phone", find_phone, 0)])
    for digit in "0123456789":
        anchors.add_word(digit, [("ip", find_ip, 0), ("card", find_card, 0)])
    for scheme in SCHEMES:
        anchors.add_word(scheme, [("url", find_login, 1 - len(scheme))])
    for cue in CUES:
        anchors.add_word(cue, [("account", find_account, 1)])
    anchors.make_automaton()
    return anchors


def lowered(text: str) -> str:
    """Lower case with every character in its place; a dotted capital I would become two."""
    lower = text.lower()
    return lower if len(lower) == len(text) else text.replace("\u0130", "i").lower()


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[Span]:
    """All spans ``(kind, start, end)`` by start, then kind. Spans of one kind don't overlap:
    the leftmost counts, and text that a parser read but didn't accept is not read again."""
    spans: list[Span] = []
    free = dict.fromkeys(KINDS, 0)
    in_digits = 0
    for at, parsers in anchors.iter(lowered(text)):
        if parsers[0][0] == "ip":
            if at < in_digits:
                continue
            in_digits = digit_run(text, at).end()
        for kind, parse, shift in parsers:
            start = at + shift
            if start >= free[kind] and (found := parse(text, start, free[kind])):
                first, free[kind], valid = found
                if valid:
                    spans.append((kind, first, free[kind]))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(text: str | Column) -> Column:
    """A struct with the number of spans of each kind (``n_email`` and so on), ``base`` (the
    spans of the kinds in ``BASE``) and ``spans`` (all), each written as ``kind:start:end`` and
    joined by commas. Positions count code points; the end is exclusive. Null is an empty text."""

    @F.pandas_udf(", ".join(f"n_{kind} long" for kind in KINDS) + ", base string, spans string")
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        anchors = make_automaton()
        for batch in texts:
            rows = []
            for value in batch:
                spans = find_spans(value or "", anchors)
                kinds = [kind for kind, _, _ in spans]
                rows.append([*map(kinds.count, KINDS), listed([s for s in spans if s[0] in BASE]), listed(spans)])
            yield pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in KINDS), "base", "spans"])

    return search(text)


def mask(text: str, spans: str, by: Callable[[str], str] = "<{}>".format) -> str:
    """The text with every listed span replaced by its kind. Of overlapping spans the first counts."""
    parts, done = [], 0
    for span in filter(None, spans.split(",")):
        kind, start, end = span.split(":")
        if int(start) >= done:
            parts += [text[done:int(start)], by(kind)]
            done = int(end)
    return "".join([*parts, text[done:]])
