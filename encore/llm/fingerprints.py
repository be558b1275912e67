"""Document fingerprints: Merkle trees over sections, paragraphs and their pieces.

The root hashes the whole tree, so equal roots mean equal texts. The fingerprint also keeps a
short hash of every leaf, in its place in the tree, so two fingerprints show how much two texts
share and in which paragraphs they differ, without the texts.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

#: Leaves: up to six words, or less at the end of a sentence, with the blanks behind them.
_LEAF = re.compile(r"(?:[^\s.!?]*+[^\S\n]++){0,5}(?:\S{1,64}\s*+|\s++)")
SECTION = 8  # paragraphs in a section, unless an empty line ends it before
_SHORT = 3  # bytes of a leaf's hash that the fingerprint keeps


def _sections(text: str) -> Iterator[list[str]]:
    """Paragraphs (lines with their line break) by section."""
    section: list[str] = []
    for paragraph in text.splitlines(keepends=True) if text else []:
        section.append(paragraph)
        if len(section) == SECTION or not paragraph.strip():
            yield section
            section = []
    if section:
        yield section


def _hash(data: bytes, kind: bytes) -> bytes:
    """Hashes of leaves, paragraphs, sections and roots never equal each other."""
    return blake2b(data, digest_size=16, person=kind).digest()


def fingerprint(text: str | None) -> str:
    """``root:tree`` in hexadecimal digits: leaves side by side, ``.`` after each paragraph and
    ``/`` after each section. A null text counts as empty and has no leaves."""
    tree, roots = [], []
    for section in _sections(text or ""):
        paragraphs = []
        for paragraph in section:
            leaves = [
                _hash(leaf.encode("utf-8", "surrogatepass"), b"leaf") for leaf in _LEAF.findall(paragraph)
            ]
            tree += [leaf[:_SHORT].hex() for leaf in leaves]
            tree.append(".")
            paragraphs.append(_hash(b"".join(leaves), b"paragraph"))
        tree.append("/")
        roots.append(_hash(b"".join(paragraphs), b"section"))
    return f"{_hash(b''.join(roots), b'root').hex()}:{''.join(tree)}"


def _leaves(paragraph: str) -> list[str]:
    return [paragraph[i : i + 2 * _SHORT] for i in range(0, len(paragraph), 2 * _SHORT)]


def likeness(a: str | None, b: str | None) -> float:
    """From 0 (no leaf in common) to 1 (equal texts): the shared leaves' part of all leaves.
    Anything compared with a missing fingerprint is 0."""
    if a is None or b is None:
        return 0.0
    if a[:32] == b[:32]:
        return 1.0
    x, y = (Counter(leaf for p in re.split("[./]+", f[33:]) for leaf in _leaves(p)) for f in (a, b))
    total = max(x.total(), y.total())
    # Different roots are different texts, even if all their leaves are alike.
    return min((x & y).total() / total, 1 - 1e-9) if total else 0.0


def edited_paragraphs(a: str, b: str) -> list[int]:
    """The places (from 0) of the paragraphs of ``b`` that ``a`` lacks."""
    old = Counter(a[33:].replace("/", "").split(".")[:-1])
    out = []
    for place, paragraph in enumerate(b[33:].replace("/", "").split(".")[:-1]):
        if old[paragraph]:
            old[paragraph] -= 1
        else:
            out.append(place)
    return out


@F.pandas_udf(StringType())
def fingerprints(texts: pd.Series) -> pd.Series:
    """``fingerprint`` of a text column, over whole texts."""
    return texts.map(fingerprint)


@F.pandas_udf(DoubleType())
def likenesses(a: pd.Series, b: pd.Series) -> pd.Series:
    """``likeness`` of two fingerprint columns."""
    return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype="float64")
