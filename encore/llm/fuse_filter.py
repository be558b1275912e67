"""Static binary-fuse filters over 64-bit keys, in numpy.

A filter answers "may this key be in the set?" from about nine bits per key: never wrong for a
member, wrong for one stranger in 256. It is built once from a finished set and never changed,
which suits the immutable snapshots of a corpus.

Every key owns three slots in three neighbouring segments, and its 8-bit fingerprint is the XOR
of the slots' values. Building removes keys that are alone in some slot, round by round, and
then fills the slots in the reverse order.
"""

from __future__ import annotations

import math
import struct

import numpy as np

_HEADER = struct.Struct("<QII")  # seed, slots per segment, number of first segments
_TRIES = 100


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit hash of each key (the murmur finaliser) under a seed."""
    h = keys.astype(np.uint64) + np.uint64(seed)
    for _ in range(2):
        h ^= h >> np.uint64(33)
        h *= np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(33))


def _slots(h: np.ndarray, segment: int, starts: int) -> np.ndarray:
    """The three slots of each hash, as rows."""
    first = ((h >> np.uint64(32)) * np.uint64(starts * segment)) >> np.uint64(32)
    first = first.astype(np.int64)
    base = first - first % segment
    mask = np.uint64(segment - 1)
    second = base + segment + (h & mask).astype(np.int64)
    third = base + 2 * segment + ((h >> np.uint64(16)) & mask).astype(np.int64)
    return np.stack([first, second, third])


def _fingerprint(h: np.ndarray) -> np.ndarray:
    return ((h ^ (h >> np.uint64(40))) & np.uint64(0xFF)).astype(np.uint8)


def _removal_order(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, the slot each is alone in), or None if some keys never come free."""
    n = slots.shape[1]
    ids = np.arange(n)
    count = np.bincount(slots.ravel(), minlength=size)
    owner = np.zeros(size, np.int64)  # XOR of the keys still in a slot: the key, once alone
    np.bitwise_xor.at(owner, slots.ravel(), np.tile(ids, 3))
    rounds, left = [], n
    free = np.flatnonzero(count == 1)
    while free.size:
        keys, at = np.unique(owner[free], return_index=True)
        rounds.append((keys, free[at]))
        left -= keys.size
        touched = slots[:, keys].ravel()
        np.subtract.at(count, touched, 1)
        np.bitwise_xor.at(owner, touched, np.tile(keys, 3))
        free = np.unique(touched)
        free = free[count[free] == 1]
    return None if left else rounds


def build(keys: np.ndarray) -> bytes:
    """The filter of a set of 64-bit keys (repeats are allowed; an empty set is too)."""
    keys = np.unique(np.asarray(keys).astype(np.int64)).view(np.uint64)
    n = max(int(keys.size), 2)
    segment = 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25))
    segment = min(segment, 1 << 16)
    factor = max(1.125, 0.875 + 0.25 * math.log(1_000_000) / math.log(n))
    starts = max(1, math.ceil(n * factor / segment) - 2)
    for seed in range(_TRIES):
        if seed and seed % 10 == 0:
            starts += 1 + starts // 10  # a little more room for an unlucky set
        h = _mix(keys, seed)
        slots = _slots(h, segment, starts)
        size = (starts + 2) * segment
        rounds = _removal_order(slots, size)
        if rounds is None:
            continue
        table, prints = np.zeros(size, np.uint8), _fingerprint(h)
        for removed, own in reversed(rounds):
            # A slot's own value is still 0 here, so the XOR of all three is that of the others.
            a, b, c = slots[:, removed]
            table[own] = prints[removed] ^ table[a] ^ table[b] ^ table[c]
        return _HEADER.pack(seed, segment, starts) + table.tobytes()
    raise RuntimeError("no seed gave a binary-fuse filter")


def may_contain(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter's set; True for every member."""
    seed, segment, starts = _HEADER.unpack_from(filter_bytes)
    table = np.frombuffer(filter_bytes, np.uint8, offset=_HEADER.size)
    h = _mix(np.asarray(keys).astype(np.int64).view(np.uint64), seed)
    a, b, c = _slots(h, segment, starts)
    return (table[a] ^ table[b] ^ table[c]) == _fingerprint(h)
