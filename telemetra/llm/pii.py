"""Personal data in text: regular expressions propose spans, checksums confirm them, and words
nearby adjust the score.

``find_pii`` gives the spans of a text column, ``mask_pii`` the text with each span replaced by its
kind.  Positions are code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Order in which kinds are listed at the same position.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")

SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
)

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: An account number with what may follow it, from every place where one can begin.
_IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9]))")
#: Characters of an account number by its country.
IBAN_SIZE = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Score of a confirmed span before its context, and words that raise it within CONTEXT code points.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.3}
CONTEXT = 40
CONTEXT_GAIN = 0.3
CONTEXT_WORDS = {
    "email": re.compile(r"mail|contact", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I),
    "phone": re.compile(r"phone|call|tel\b|mobile", re.I),
    "iban": re.compile(r"iban|bank|account", re.I),
    "ssn": re.compile(r"ssn|social|security", re.I),
}


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = ord(c) - 48
        if i % 2:
            d = d * 2 - 9 * (d > 4)
        total += d
    return total % 10 == 0


def mod97(code: str) -> bool:
    """Whether an account number (spaces removed) has the ISO 7064 remainder 1."""
    moved = code[4:] + code[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers whose checksum is right, cut to the size that their country uses.

    Without a known size, all that can belong to the number has to pass.
    """
    free = 0
    for m in _IBAN.finditer(text):
        if m.start() < free:
            continue
        places = [i for i, c in enumerate(m[1]) if c != " "][: IBAN_SIZE.get(m[1][:2])]
        end = m.start() + places[-1] + 1
        in_word = text[end : end + 1].isalnum() and text[end].isascii()
        if 15 <= len(places) <= 34 and not in_word and mod97("".join(m[1][i] for i in places)):
            yield m.start(), end
            free = end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Local part, ``@`` and a domain with a dot, found from each ``@`` outwards in linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def _digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                yield "phone", m.start(), m.end()
    for start, end in _accounts(text):
        yield "iban", start, end
    for m in _SSN.finditer(text):
        yield "ssn", m.start(), m.end()


def spans_of(text: str | None, min_score: float = 0.5) -> list[tuple[str, int, int, float]]:
    """Spans of one text by start, then kind.

    Email, IP, card and phone spans always stay; the other kinds need ``min_score``.
    """
    found = []
    for kind, start, end in _confirmed(text or ""):
        near = text[max(0, start - CONTEXT) : start] + " " + text[end : end + CONTEXT]
        score = min(1.0, BASE_SCORE[kind] + CONTEXT_GAIN * bool(CONTEXT_WORDS[kind].search(near)))
        if kind in KINDS[:4] or score >= min_score:
            found.append((kind, start, end, score))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def masked(text: str | None, min_score: float = 0.5) -> str | None:
    """The text with each run of overlapping spans replaced by ``<KIND>`` of its first span."""
    if text is None:
        return None
    parts, done, hidden = [], 0, 0
    for kind, start, end, _ in spans_of(text, min_score):
        if start >= hidden:
            parts += [text[done:start] if start > done else "", f"<{kind.upper()}>"]
        hidden = done = max(hidden, end)
    return "".join(parts) + text[done:]


def find_pii(text: Column, min_score: float = 0.5) -> Column:
    """Array of (kind, start, end, score) for each text; null and empty texts give an empty array."""

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: spans_of(t, min_score))

    return find(text)


def mask_pii(text: Column, min_score: float = 0.5) -> Column:
    """The text with its personal data replaced by kind names; null stays null."""

    @F.pandas_udf(T.StringType())
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: masked(t, min_score))

    return mask(text)


def span_digest(spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """``kind:start:end`` of the spans of these kinds, joined by commas."""
    own = F.filter(spans, lambda s: s.kind.isin(*kinds))
    return F.concat_ws(",", F.transform(own, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
