"""Quality classification by nearest-neighbour voting in a latent-semantic space.

A text becomes a vector of hashed byte-pair counts plus a few signs of its form. A truncated
singular value decomposition of labelled texts gives the latent space. The labelled vectors are a
bounded table that every task holds; each document is compared with all of them exactly, in
blocks, and its nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.tokens import words

PAIRS = 1024
FORM = 64
#: Labelled texts that a model learns from, and the score from which a text passes.
MAX_LABELLED = 8192
PASSES = 0.7
_BLOCK = 1 << 16
_PAIR_CELL = ((np.arange(65536, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(54)).astype(np.int64)
_DOCS_PER_BLOCK = 256


def text_counts(text: str) -> np.ndarray:
    """Raw features of one whole text: byte pairs hashed to ``PAIRS`` cells, then one mark each
    for the text's length, its share of immediately repeated words and of distinct words."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    out = np.zeros(PAIRS + FORM, np.float32)
    for at in range(0, max(data.size - 1, 0), _BLOCK):
        part = data[at : at + _BLOCK + 1].astype(np.int64)
        out[:PAIRS] += np.bincount(_PAIR_CELL[part[:-1] * 256 + part[1:]], minlength=PAIRS)
    hashes, _ = words(text)
    n = hashes.size
    repeated = np.count_nonzero(hashes[1:] == hashes[:-1]) / max(n - 1, 1)
    distinct = np.unique(hashes).size / max(n, 1)
    out[PAIRS + min(int(2 * np.log2(n + 1)), 31)] = 1
    out[PAIRS + 32 + min(int(repeated * 16), 15)] = 1
    out[PAIRS + 48 + min(int(distinct * 16), 15)] = 1
    return out


@dataclass(frozen=True)
class NeighbourModel:
    """Labelled vectors in a latent space, and what maps a text's counts into it."""

    scale: np.ndarray  # weight of each feature
    basis: np.ndarray  # features x dimensions
    vectors: np.ndarray  # labelled texts x dimensions, of length 1
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def project(self, counts: np.ndarray) -> np.ndarray:
        return _unit(_weighted(counts) * self.scale @ self.basis)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The share of similarity-weighted neighbour votes for label 1, per row; a half if there are none."""
        if not self.labels.size:
            return np.full(len(counts), 0.5)
        likeness = self.project(counts) @ self.vectors.T
        k = min(self.neighbours, likeness.shape[1])
        near = np.argpartition(likeness, -k, axis=1)[:, -k:]
        weight = np.clip(np.take_along_axis(likeness, near, axis=1), 1e-3, 1) ** self.sharpness
        return np.clip((weight * self.labels[near]).sum(1) / weight.sum(1), 0, 1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _weighted(counts: np.ndarray) -> np.ndarray:
    """Square roots of the byte pairs' shares beside the marks of form, which weigh as much."""
    pairs = np.sqrt(counts[:, :PAIRS] / np.maximum(counts[:, :PAIRS].sum(1, keepdims=True), 1))
    return np.hstack([pairs, counts[:, PAIRS:] * np.float32(0.5)])


def choose_labelled(labels: DataFrame, max_labelled: int = MAX_LABELLED, seed: int = 5) -> DataFrame:
    """At most ``max_labelled`` of the (doc_id, label) rows that have a label, chosen by a hash of
    the id. The bound keeps the model small enough to send to every task."""
    return (
        labels.where("label is not null")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_labelled)
    )


def fit_neighbours(
    labelled: DataFrame, dimensions: int = 64, neighbours: int = 15, sharpness: float = 8.0
) -> NeighbourModel:
    """Fit on (text, label) rows, a bounded table such as ``choose_labelled`` gives. Without any, the
    model finds every text neither good nor bad."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [text_counts(text.as_py() or "").tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["label"], pa.array(made, pa.binary())], names=["label", "counts"]
            )

    rows = labelled.select("text", F.col("label").cast("double")).mapInArrow(
        count, "label double, counts binary"
    ).toArrow()
    if not rows.num_rows:
        none = np.zeros((0, dimensions), np.float32)
        return NeighbourModel(np.ones(PAIRS + FORM, np.float32), none, none, np.zeros(0, np.float32), neighbours, sharpness)
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.float32)
    x = _weighted(counts.reshape(rows.num_rows, -1))
    # Features spread evenly over all texts say little; rarer ones get more weight.
    scale = np.log((1 + len(x)) / (1 + (x > 0).sum(0))).astype(np.float32) + 1
    values, vectors = np.linalg.eigh((x * scale).T @ (x * scale))
    basis = vectors[:, np.argsort(values)[::-1][:dimensions]].astype(np.float32)
    return NeighbourModel(
        scale, basis, _unit(x * scale @ basis), rows["label"].to_numpy().astype(np.float32), neighbours, sharpness
    )


def keep_good(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """The rows of ``docs`` whose text passes, all columns as they were. A model that learned from nothing
    rejects nothing."""
    if not model.labels.size:
        return docs
    name = "score"
    while name in docs.columns:
        name += "_"
    return score_quality(docs, model, into=name).where(F.col(name) >= PASSES).drop(name)


def score_quality(
    docs: DataFrame, model: NeighbourModel, text_col: str = "text", into: str = "score"
) -> DataFrame:
    """``docs`` with a score from 0 to 1 in the column ``into``: the neighbours' vote for label 1.

    Only the text counts, all of it. A null text scores as the empty text does. Every row gets a
    score of its own, repeated rows the same one; an empty table gives an empty result. A column
    of ``docs`` of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            scores = np.zeros(len(texts))
            for at in range(0, len(texts), _DOCS_PER_BLOCK):
                block = [text_counts(t or "") for t in texts.iloc[at : at + _DOCS_PER_BLOCK]]
                scores[at : at + len(block)] = shared.value.score(np.stack(block))
            yield pd.Series(scores)

    return docs.withColumn(into, vote(F.coalesce(F.col(text_col), F.lit(""))))
