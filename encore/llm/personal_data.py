"""Personal data in texts: patterns propose spans, validators confirm them, context scores them.

Email addresses, IP addresses, card numbers (Luhn) and international phone numbers are reported
wherever they are well-formed. Weaker patterns, IBANs (mod 97) and national phone numbers, need a
score that a valid checksum and telling words nearby raise.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Every kind, in the order in which spans that start together are listed.
KINDS = ["email", "ip", "card", "phone", "iban", "national_phone"]
STANDARD = KINDS[:4]

# Patterns start only where a run of their first characters does (no earlier start in the run
# could do better), so a text of a million digits is still read once.
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_NATIONAL = re.compile(r"(?<![0-9+(])(?<![0-9][ -])\(?0?[0-9]{2,4}\)?[ -][0-9]{3,4}[ -][0-9]{3,5}(?![ -]?[0-9])")
#: Words near a weak span that make it likelier.
CONTEXT = {
    "iban": {"iban", "account", "bank", "konto", "cuenta", "compte"},
    "national_phone": {"phone", "tel", "telephone", "call", "mobile", "fax", "telefon", "teléfono", "téléphone"},
}
_NEAR = 40  # characters on either side in which context words count
_THRESHOLD = 0.6


class Span(NamedTuple):
    kind: str
    start: int  # in characters
    end: int  # exclusive
    score: float


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether an IBAN's check digits are right."""
    moved = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in moved[4:] + moved[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for found in _AT_DOMAIN.finditer(text):
        at = found.start()
        start = at
        # Step back in pieces, so that a long run before one @ isn't read for every @.
        while start > done:
            piece = text[max(done, start - 64) : start]
            local = _LOCAL_END.search(piece)
            if not local:
                break
            start -= len(local[0])
            if len(local[0]) < len(piece):
                break
        if start < at:
            yield start, found.end()
            done = found.end()


def standard_spans(text: str) -> Iterator[Span]:
    """Leftmost non-overlapping matches of each standard kind that pass their validator."""
    if "@" in text:
        for start, end in _emails(text):
            yield Span("email", start, end, 1.0)
    for found in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in found[0].split(".")):
            yield Span("ip", *found.span(), 1.0)
    for found in _CARD.finditer(text):
        if found.end() - found.start() < 38 and 12 <= len(d := _digits(found[0])) <= 19 and luhn(d):
            yield Span("card", *found.span(), 1.0)
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 9 <= len(_digits(found[0])) <= 15:
                yield Span("phone", *found.span(), 1.0)


def weak_spans(text: str, taken: list[Span]) -> Iterator[Span]:
    """IBANs with a right checksum, and national phone numbers, outside ``taken`` whose score reaches the
    threshold: 0.4 for the pattern, 0.3 for the checksum and 0.3 for a context word nearby."""
    covered = bytearray(len(text)) if taken else b""
    for span in taken:
        covered[span.start : span.end] = b"1" * (span.end - span.start)
    for kind, pattern in (("iban", _IBAN), ("national_phone", _NATIONAL)):
        for found in pattern.finditer(text):
            start, end = found.span()
            if any(covered[start:end]):
                continue
            valid = kind == "iban" and mod_97(found[0])
            if kind == "iban" and not valid:
                continue
            near = text[max(0, start - _NEAR) : start] + " " + text[end : end + _NEAR]
            told = not CONTEXT[kind].isdisjoint(re.findall(r"\w+", near.lower()))
            score = 0.4 + 0.3 * valid + 0.3 * told
            if score >= _THRESHOLD:
                yield Span(kind, start, end, score)


def find_spans(text: str | None) -> list[Span]:
    """All spans of a whole text by start, then kind; none for a null or empty text."""
    if not text:
        return []
    found = list(standard_spans(text))
    found += weak_spans(text, found)
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, found): per row of ``docs`` the array of (kind, start, end, score) of its text.

    Rows without personal data, and null or empty texts, have an empty array; repeated rows
    repeat; other columns are ignored; an empty table gives an empty result.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(
            pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
        )
        for batch in batches:
            spans = [[s._asdict() for s in find_spans(text.as_py())] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], names=["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, found array<struct<kind string, start long, end long, score double>>"
    )
