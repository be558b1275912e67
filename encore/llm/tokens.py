"""Words of a text as 64-bit hashes, computed on whole byte arrays.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 16  # small enough for the processor cache
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15  # any odd number; its powers weigh the bytes of a word
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a finaliser of multiplications and shifts)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if _powers.size < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            globals()[name] = np.cumprod(row)
    return _powers[:n], _inverses[:n]


def _bytes(text: str) -> np.ndarray:
    return _LOWER[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]


def _blocks(data: np.ndarray) -> Iterator[np.ndarray]:
    """Long data in blocks that end between words."""
    while data.size > _BLOCK:
        blanks = np.flatnonzero(_BLANK[data[:_BLOCK]])
        if not blanks.size:  # one very long word: its block ends where the word does
            after = np.flatnonzero(_BLANK[data[_BLOCK:]])
            blanks = after[:1] + _BLOCK
        cut = int(blanks[-1]) + 1 if blanks.size else data.size
        yield data[:cut]
        data = data[cut:]
    yield data


def _scan(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, hash, ending) of every word in a block."""
    inside = np.zeros(data.size + 2, np.int8)
    inside[1:-1] = ~_BLANK[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    power, inverse = _weights(data.size + 1)
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
    before = np.where(end - start > 1, data[end - 2], 0) if end.size else end
    ending = before.astype(np.int64) * 256 + data[end - 1]
    return start, mix((sums[end] - sums[start]) * inverse[start]), ending


def words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, endings): a 64-bit hash of every word in order, and its last two bytes as one
    number (0 stands for a missing byte)."""
    parts = [_scan(block) for block in _blocks(_bytes(text))]
    return np.concatenate([p[1] for p in parts]), np.concatenate([p[2] for p in parts])


def words_of_all(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(hashes, endings, bounds) for runs of consecutive texts, about a block each: the words of
    the run's i-th text are those from bounds[i] to bounds[i + 1]. Reads an Arrow column without
    nulls in place."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _BLOCK, side="right")) - 1)
        last = min(last, len(texts))
        ends = offsets[first + 1 : last + 1] - offsets[first]
        block = _LOWER[data[offsets[first] : offsets[last]]]
        if last - first > 1:  # a blank after each text keeps its last word apart
            start, hashes, endings = _scan(np.insert(block, ends, 0x20))
            bounds = np.searchsorted(start, ends + np.arange(1, last - first + 1))
        else:
            parts = [_scan(part) for part in _blocks(block)]
            hashes, endings = (np.concatenate([p[i] for p in parts]) for i in (1, 2))
            bounds = [hashes.size]
        yield hashes, endings, np.concatenate([[0], bounds])
        first = last


def shingles(text: str, size: int = 5) -> np.ndarray:
    """The distinct word n-grams of a text as sorted 64-bit hashes. A shorter text is one
    n-gram; a text without words has none."""
    h = words(text)[0]
    n = max(1, h.size - size + 1)
    total = np.zeros(n if h.size else 0, np.uint64)
    for place in range(min(size, h.size)):
        total = (total + h[place : place + n]) * np.uint64(_BASE)
    return np.unique(mix(total))
