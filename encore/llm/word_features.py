"""Hashed features of the actual words before a token, on top of classes of words.

A word is found by two-way choices: seven lead to its class, four more to a cell of that class,
which words enter by their hash. Each choice has log odds of its own, from the classes before or
the sizes of the cells. The last word and the one before it (a skip feature) each add a weight,
looked up by the hash of word and choice. So every pair of words leaves its mark, however rare
both are, and the probabilities of all words still add up to one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.tokens import mix

CLASS_BITS = 7
CELL_BITS = 4
CELLS = 1 << CELL_BITS
#: Weights a word of the vocabulary brings along, and the most that a task holds (16 MB).
PER_WORD = 8
MOST = 1 << 22
_SLICE = 1 << 16  # weights whose slopes travel together
_RUN = 1 << 14  # tokens looked at together, so that very long texts need no more memory
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Draws weights towards zero, so that words seen once or twice say little.
PRIOR = 1.0
_CLASSES = 1 << CLASS_BITS


def cells(tokens: np.ndarray) -> np.ndarray:
    """The cell of each token within its class: the first bits of its hash."""
    return (tokens.view(np.uint64) >> np.uint64(64 - CELL_BITS)).view(np.int64)


def log_odds(shares: np.ndarray) -> np.ndarray:
    """The log odds of all two-way choices that lead to the columns of ``shares``. Choice 1 is
    between the halves of a row; those within the halves of choice i are 2 i and 2 i + 1."""
    rows, leaves = shares.shape
    odds = np.zeros((rows, leaves), np.float32)
    width = 1
    while width < leaves:
        halves = np.maximum(shares.reshape(rows, width, 2, -1).sum(axis=3), 1e-12)
        odds[:, width : 2 * width] = np.log(halves[:, :, 1] / halves[:, :, 0])
        width *= 2
    return odds


def _path(leaves: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(choices, whether the second half was taken), one row per choice on the way to a leaf."""
    left = np.arange(bits, 0, -1)[:, None]
    return ((1 << bits) + leaves) >> left, (leaves >> (left - 1)) & 1 == 1


@dataclass(frozen=True)
class Words:
    """Tokens with what came before them; ``rare`` ones share their class with others."""

    tokens: np.ndarray
    classes: np.ndarray
    contexts: np.ndarray
    last: np.ndarray
    before: np.ndarray
    rare: np.ndarray

    def runs(self) -> Iterator["Words"]:
        columns = [getattr(self, f) for f in self.__dataclass_fields__]
        for at in range(0, self.tokens.size, _RUN):
            yield Words(*(c[at : at + _RUN] for c in columns))


@dataclass(frozen=True)
class WordFeatures:
    class_odds: np.ndarray  # contexts x choices
    cell_odds: np.ndarray  # classes x choices
    weights: np.ndarray

    def _choices(self, words: Words) -> Iterator[tuple[np.ndarray | slice, ...]]:
        """(which tokens, taken, log odds without words, weights of the last word and of the one
        before), first for the classes and then for the cells."""
        shift = np.uint64(64 - (self.weights.size - 1).bit_length())
        last = words.last.view(np.uint64)
        before = mix(words.before.view(np.uint64) + _STEP)

        def places(hashes: np.ndarray, choices: np.ndarray) -> np.ndarray:
            return ((hashes + choices.view(np.uint64) * _STEP) >> shift).view(np.int64)

        choices, taken = _path(words.classes, CLASS_BITS)
        yield slice(None), taken, self.class_odds[words.contexts, choices], places(last, choices), places(before, choices)
        rare = np.flatnonzero(words.rare)
        choices, taken = _path(cells(words.tokens[rare]), CELL_BITS)
        odds = self.cell_odds[words.classes[rare], choices]
        choices = choices + (words.classes[rare] + _CLASSES) * CELLS
        yield rare, taken, odds, places(last[rare], choices), places(before[rare], choices)

    def log_probabilities(self, words: Words) -> np.ndarray:
        """Natural logarithms of the probability of each token's class and cell."""
        parts = [np.zeros(0)]
        for run in words.runs():
            total = np.zeros(run.tokens.size)
            for which, taken, odds, last, before in self._choices(run):
                odds = odds + self.weights[last] + self.weights[before]
                total[which] -= np.log1p(np.exp(np.where(taken, -odds, odds))).sum(axis=0)
            parts.append(total)
        return np.concatenate(parts)

    def add_slopes(self, words: Words, slope: np.ndarray, bend: np.ndarray) -> None:
        """Add the first and the negative second derivatives of the log-likelihood by weight."""
        for run in words.runs():
            for _, taken, odds, last, before in self._choices(run):
                chance = 1 / (1 + np.exp(-(odds + self.weights[last] + self.weights[before])))
                error, curve = (taken - chance).astype(np.float32).ravel(), (chance * (1 - chance)).ravel()
                for places in (last.ravel(), before.ravel()):
                    np.add.at(slope, places, error)
                    np.add.at(bend, places, curve)


def table_size(distinct: int) -> int:
    """Weights for a vocabulary: a power of two that grows with it up to ``MOST``."""
    return min(MOST, max(_SLICE, 1 << (PER_WORD * distinct - 1).bit_length()))


def _packed(sums: np.ndarray) -> bytes:
    """The upper halves of 32-bit floats: the whole range, to within one percent."""
    return (sums.view(np.uint32) >> np.uint32(16)).astype(np.uint16).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return (np.frombuffer(data, np.uint16).astype(np.uint32) << np.uint32(16)).view(np.float32)


def learn(
    docs: DataFrame, features: WordFeatures, read: Callable[[pa.Array], Iterator[Words]], parts: int = 2
) -> WordFeatures:
    """Take one distributed gradient step on each of ``parts`` disjoint parts of the texts.

    Every text is used once. A step goes half the way to where a weight's slope would vanish, as
    two words share each choice. Slopes are added up by slices of the table, each in one task
    that holds only running sums, and the new weights are bounded by the table.
    """
    slices = features.weights.size // _SLICE
    for part in range(parts):
        shared = docs.sparkSession.sparkContext.broadcast(features)

        def slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((2, shared.value.weights.size), np.float32)
            for batch in batches:
                for words in read(batch["text"]):
                    shared.value.add_slopes(words, *sums)
            for at, (slope, bend) in enumerate(zip(*sums.reshape(2, slices, _SLICE))):
                if bend.any():
                    yield pa.RecordBatch.from_pydict({"slice": [at], "slope": [_packed(slope)], "bend": [_packed(bend)]})

        def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for at, *row in zip(*(c.to_pylist() for c in batch.columns)):
                    sums[at] = sums.get(at, 0.0) + np.stack([_unpacked(x) for x in row])
            for at, (slope, bend) in sums.items():
                step = np.clip(slope / (2 * (bend + PRIOR)), -2, 2).astype(np.float32)
                yield pa.RecordBatch.from_pydict({"slice": [at], "step": [step.tobytes()]})

        own = docs.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        summed = own.mapInArrow(slopes, "slice long, slope binary, bend binary").repartition(min(slices, 16), "slice")
        weights = features.weights.copy()
        for at, step in zip(*(c.to_pylist() for c in summed.mapInArrow(steps, "slice long, step binary").toArrow().columns)):
            weights[at * _SLICE : (at + 1) * _SLICE] += np.frombuffer(step, np.float32)
        features = replace(features, weights=weights)
        shared.unpersist()
    return features
