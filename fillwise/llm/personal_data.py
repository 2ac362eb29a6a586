"""Find personal data: patterns propose spans, checksums confirm, context scores.

Card numbers must pass Luhn and bank accounts mod 97.  Words that stand shortly
before a span raise its score.  The plain kinds (``BASE_KINDS``) are always
reported with their score; the further kinds only from ``MIN_SCORE`` on, so a
number that merely looks like a national id stays out unless its context says so.

Null and empty texts give an empty list.  Spans are in code points, end exclusive.
Every scan is linear in the text length, also for texts without any separator.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = BASE_KINDS + ("iban", "national_id")
MIN_SCORE = 0.6
CONTEXT_CHARS = 48

# Score of a span that has its kind's form, before context is looked at.
FORM_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "national_id": 0.3}
CONTEXT_WORDS = {
    "email": ("mail", "contact", "write to"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "mastercard", "payment"),
    "phone": ("phone", "call", "mobile", "tel", "fax"),
    "iban": ("iban", "account", "bank"),
    "national_id": ("ssn", "social security", "national id", "tax id"),
}

LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always ends where a run of digits ends, so it can only start where one starts.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
NOT_DIGITS = re.compile(r"[^0-9]+")

SPANS = "array<struct<kind:string,start:int,stop:int,score:double>>"


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(iban: str) -> bool:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str):
    """Every address holds exactly one ``@``, so look around each of them.

    ``free`` is where the local part may begin: after the last address, and after
    the last ``@`` that began none.
    """
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_CHARS))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def _proposals(text: str):
    for start, stop in _emails(text):
        yield "email", start, stop
    for m in IP.finditer(text):
        if all(map(_octet, m[0].split("."))):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := NOT_DIGITS.sub("", m[0])) <= 19 and luhn(d):
            yield "card", m.start(), m.end()
    for m in PHONE.finditer(text):
        if 10 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
            yield "phone", m.start(), m.end()
    for m in IBAN.finditer(text):
        if 15 <= len(account := m[0].replace(" ", "")) <= 34 and mod97(account):
            yield "iban", m.start(), m.end()
    for m in NATIONAL_ID.finditer(text):
        yield "national_id", m.start(), m.end()


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """All spans of one text by start, then by the order of ``KINDS``."""
    found = []
    for kind, start, stop in _proposals(text or ""):
        before = text[max(0, start - CONTEXT_CHARS):start].lower()
        score = FORM_SCORE[kind] + 0.4 * any(w in before for w in CONTEXT_WORDS[kind])
        if kind in BASE_KINDS or score >= MIN_SCORE:
            found.append((kind, start, stop, min(1.0, score)))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def personal_data(text: Column) -> Column:
    """Spans of personal data in each text, as ``array<struct<kind,start,stop,score>>``."""
    return F.udf(find_spans, SPANS, useArrow=True)(text)
