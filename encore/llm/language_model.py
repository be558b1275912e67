"""A hashed maximum-entropy language model, trained and scored on whole corpora.

Words belong to 128 classes: each of the most frequent ones is a class of its own, the others are
dealt by their endings, which tell languages and styles apart. The probability of a word is that
of its class given the two words before it, times the word's share of its class. The first part is
a maximum-entropy model with a factored softmax (a group of classes, then a class of the group)
over the previous word's class, a skip feature (the one before) and their hashed pair.

Contexts are counted over the whole corpus first. Training then repeats distributed gradient
steps over these counts, whose number is bounded by the classes and not by the corpus. After that,
hashed features of the two words themselves (see ``word_features``) learn from the texts what the
classes leave open: which class, and which words of it, follow a certain word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import written
from encore.llm.tokens import words_of_all
from encore.llm.word_features import CELL_BITS, CELLS, WordFeatures, Words, cells, learn, log_odds, table_size

CLASSES = 128
OWN = 64  # classes of a single frequent token; class 0 is the end of a text
GROUP = 16
GROUPS = CLASSES // GROUP
PAIR_ROWS = 1024
ROWS = 1 + 2 * CLASSES + PAIR_ROWS
OUTPUTS = GROUPS + CLASSES
END = np.int64(0)
#: The most frequent tokens, whose counts every task holds: about a MB.
FREQUENT = 100_000


def _feature_rows(contexts: np.ndarray) -> np.ndarray:
    """The weight rows that each context (class before last, last class) switches on."""
    before, last = np.divmod(contexts, CLASSES)
    pair = (contexts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
    return np.stack(
        [
            np.zeros_like(contexts),
            1 + last,
            1 + CLASSES + before,
            1 + 2 * CLASSES + (pair % np.uint64(PAIR_ROWS)).astype(np.int64),
        ]
    )


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=-1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=-1, keepdims=True))


def _log_parts(weights: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probabilities of the groups, and of each group's classes, per context."""
    out = weights[rows].sum(axis=0)
    inside = _log_softmax(out[:, GROUPS:].reshape(-1, GROUPS, GROUP))
    return _log_softmax(out[:, :GROUPS]), inside


def class_log_probabilities(weights: np.ndarray) -> np.ndarray:
    """Contexts x classes: the natural logarithm of each class's probability."""
    groups, inside = _log_parts(weights, _feature_rows(np.arange(CLASSES * CLASSES)))
    return (groups[:, :, None] + inside).reshape(-1, CLASSES).astype(np.float32)


def gradient(weights: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The gradient of the log-likelihood of class counts (contexts x classes)."""
    rows = _feature_rows(contexts)
    groups, inside = _log_parts(weights, rows)
    seen = counts.reshape(-1, GROUPS, GROUP)
    by_group = seen.sum(axis=2)
    error = np.empty((len(contexts), OUTPUTS), np.float32)
    error[:, :GROUPS] = by_group - by_group.sum(axis=1, keepdims=True) * np.exp(groups)
    error[:, GROUPS:] = (seen - by_group[:, :, None] * np.exp(inside)).reshape(-1, CLASSES)
    out = np.zeros((ROWS, OUTPUTS), np.float32)
    for row in rows:
        np.add.at(out, row, error)
    return out


@dataclass
class Ascent:
    """Gradient steps whose length adapts to each weight (Adam)."""

    weights: np.ndarray
    rate: float = 0.5
    steps: int = 0
    mean: np.ndarray | float = 0.0
    square: np.ndarray | float = 0.0

    def step(self, slope: np.ndarray) -> None:
        self.steps += 1
        self.mean = 0.8 * self.mean + 0.2 * slope
        self.square = 0.95 * self.square + 0.05 * slope**2
        mean = self.mean / (1 - 0.8**self.steps)
        square = self.square / (1 - 0.95**self.steps)
        pace = self.rate / np.sqrt(self.steps)
        self.weights = self.weights + pace * mean / (np.sqrt(square) + 1e-7)


@dataclass(frozen=True)
class Vocabulary:
    """What is known about single tokens. ``counts``: (token, kind, n), the whole vocabulary as
    a table; the arrays hold its bounded head."""

    counts: DataFrame = field(repr=False)
    total: int
    distinct: int
    frequent: np.ndarray  # sorted tokens
    frequent_n: np.ndarray
    own: np.ndarray  # sorted tokens with a class of their own
    own_class: np.ndarray
    cell_size: np.ndarray  # tokens seen + distinct ones + 1 for unknown ones, per class and cell

    def arrays(self) -> "Vocabulary":
        """The same without the table, to send to tasks."""
        return Vocabulary(None, *(getattr(self, f) for f in list(self.__dataclass_fields__)[1:]))

    def classes(self, tokens: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.own, tokens), self.own.size - 1)
        return np.where(self.own[at] == tokens, self.own_class[at], OWN + kinds)


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    weights: np.ndarray
    words: WordFeatures


def _streams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(tokens, kinds, firsts) for runs of texts: every text's words and then its end."""
    for hashes, endings, bounds in words_of_all(texts):
        kinds = (endings.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(58)
        tokens = np.insert(hashes.view(np.int64), bounds[1:], END)
        yield tokens, np.insert(kinds.astype(np.int64), bounds[1:], 0), bounds[:-1] + np.arange(len(bounds) - 1)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("text", F.lit("")).alias("text"))


def count_tokens(docs: DataFrame) -> Vocabulary:
    """Count every token of every text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = list(_streams(batch["text"]))
            if not runs:
                continue
            tokens = np.concatenate([r[0] for r in runs])
            found, first, n = np.unique(tokens, return_index=True, return_counts=True)
            kinds = np.concatenate([r[1] for r in runs])[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(kinds.astype(np.int32)), pa.array(n.astype(np.int64))],
                names=["token", "kind", "n"],
            )

    parts = _texts(docs).mapInArrow(count, "token long, kind int, n long")
    counts = written(parts.groupBy("token", "kind").agg(F.sum("n").alias("n")), "token-counts")
    cell = F.shiftrightunsigned("token", 64 - CELL_BITS).cast("int")
    kinds = (
        counts.groupBy("kind", cell.alias("cell"))
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("types"))
        .toArrow()
    )
    head = counts.orderBy(F.desc("n"), "token").limit(FREQUENT).toArrow()
    tokens, kind, n = (head[c].to_numpy() for c in ("token", "kind", "n"))
    if not tokens.size:  # nothing to learn from
        tokens, kind, n = np.array([END]), np.array([0]), np.array([0])

    size = np.ones((CLASSES, CELLS))
    size[OWN + kinds["kind"].to_numpy(), kinds["cell"].to_numpy()] += kinds["n"].to_numpy() + kinds["types"].to_numpy()
    own = np.concatenate([[END], tokens[tokens != END][: OWN - 1]])
    singled = np.isin(tokens, own)
    np.subtract.at(size, (OWN + kind[singled], cells(tokens[singled])), n[singled] + (n[singled] > 0))
    order, by_token = np.argsort(own), np.argsort(tokens)
    return Vocabulary(
        counts,
        int(kinds["n"].to_numpy().sum()),
        int(kinds["types"].to_numpy().sum()),
        tokens[by_token],
        n[by_token],
        own[order],
        order,
        size,
    )


def _previous(values: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value before each token and the one before that; before a text stand two ends (0)."""
    last = np.concatenate([[0], values[:-1]])
    before = np.concatenate([[0], last[:-1]])
    last[firsts] = 0
    before[firsts] = 0
    second = firsts + 1
    before[second[second < values.size]] = 0
    return last, before


def _contexts(classes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The two classes before each token as one number."""
    last, before = _previous(classes, firsts)
    return before * CLASSES + last


def words_in_context(vocabulary: Vocabulary, tokens: np.ndarray, kinds: np.ndarray, firsts: np.ndarray) -> Words:
    classes = vocabulary.classes(tokens, kinds)
    return Words(tokens, classes, _contexts(classes, firsts), *_previous(tokens, firsts), classes >= OWN)


def count_contexts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(context, class, n) over all texts; at most CLASSES**3 rows."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.arrays())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for tokens, kinds, firsts in _streams(batch["text"]):
                classes = shared.value.classes(tokens, kinds)
                found.append(_contexts(classes, firsts) * CLASSES + classes)
            seen += np.bincount(np.concatenate(found), minlength=CLASSES**3)
        found = np.flatnonzero(seen)
        for at in range(0, found.size, 100_000):
            part = found[at : at + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part // CLASSES), pa.array(part % CLASSES), pa.array(seen[part])],
                names=["context", "class", "n"],
            )

    parts = _texts(docs).mapInArrow(count, "context long, class long, n long")
    return parts.groupBy("context", "class").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, rounds: int = 12, tasks: int = 3) -> LanguageModel:
    """Learn from all texts of ``docs``: classes in ``rounds`` distributed gradient steps, then
    the features of the words themselves."""
    vocabulary = count_tokens(docs)
    counted = written(count_contexts(docs, vocabulary), "contexts")
    # One row per context, so that a step reads little; there are CLASSES**2 at most.
    stats = written(
        counted.groupBy("context")
        .agg(F.collect_list(F.struct("class", "n")).alias("seen"))
        .repartition(tasks, "context"),
        "context-rows",
    )
    totals = counted.groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.full(CLASSES, 1.0)
    frequency[totals["class"].to_numpy()] += totals["n"].to_numpy()
    start = np.zeros((ROWS, OUTPUTS), np.float32)
    start[0, :GROUPS] = np.log(frequency.reshape(GROUPS, GROUP).sum(axis=1))
    start[0, GROUPS:] = np.log(frequency)
    ascent = Ascent(start)
    for _ in range(rounds):
        weights = ascent.weights

        def slope(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((ROWS, OUTPUTS), np.float32)
            for batch in batches:
                counts = np.zeros((batch.num_rows, CLASSES), np.float32)
                seen = batch["seen"]
                row = np.repeat(np.arange(batch.num_rows), seen.value_lengths().to_numpy())
                flat = seen.flatten()
                counts[row, flat.field("class").to_numpy()] = flat.field("n").to_numpy()
                total += gradient(weights, batch["context"].to_numpy(), counts)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["slope"])

        parts = stats.mapInArrow(slope, "slope binary").toArrow()["slope"].to_pylist()
        total = sum((np.frombuffer(part, np.float32) for part in parts), np.zeros(ROWS * OUTPUTS))
        ascent.step(total.reshape(ROWS, OUTPUTS) / max(vocabulary.total, 1))
    words = WordFeatures(
        log_odds(np.exp(class_log_probabilities(ascent.weights))),
        log_odds(vocabulary.cell_size),
        np.zeros(table_size(vocabulary.distinct), np.float32),
    )
    known = docs.sparkSession.sparkContext.broadcast(vocabulary.arrays())

    def read(texts: pa.Array) -> Iterator[Words]:
        for stream in _streams(texts):
            yield words_in_context(known.value, *stream)

    return LanguageModel(vocabulary, ascent.weights, learn(_texts(docs), words, read))


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score), one row per row of ``docs``.

    Tokens are a text's words and its end; n_known of them occur in the training texts.
    base_score is the text's log10 probability when each token has its smoothed share of the
    training tokens; score is the model's. A null or empty text has one token, its end. Repeated
    rows are scored alike, other columns are ignored, and an empty table gives an empty result.
    """
    vocabulary = model.vocabulary
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary.arrays(), model.words))
    columns = ["doc_id", "n_tokens", "n_known", "seen", "classed", "rare"]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, features = shared.value
        in_cell = np.log10(known.cell_size)
        in_cell[:OWN] = 0
        for batch in batches:
            done = 0
            for tokens, kinds, firsts in _streams(batch["text"]):
                words = words_in_context(known, tokens, kinds, firsts)
                at = np.minimum(np.searchsorted(known.frequent, tokens), known.frequent.size - 1)
                hit = known.frequent[at] == tokens
                n = np.where(hit, known.frequent_n[at], 0)
                seen = np.log10(n + 1.0)
                classed = features.log_probabilities(words) / np.log(10) - in_cell[words.classes, cells(tokens)]
                classed = classed + np.where(words.rare, seen, 0)
                lengths = np.diff(np.append(firsts, tokens.size))
                rare = np.concatenate([[0], np.cumsum(np.add.reduceat(~hit, firsts, dtype=np.int64))])
                values = [
                    pa.array(lengths),
                    pa.array(np.add.reduceat(n > 0, firsts, dtype=np.int64)),
                    pa.array(np.add.reduceat(seen, firsts)),
                    pa.array(np.add.reduceat(classed, firsts)),
                    pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(tokens[~hit])),
                ]
                ids = batch["doc_id"].slice(done, len(firsts))
                yield pa.RecordBatch.from_arrays([ids, *values], names=columns)
                done += len(firsts)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "doc_id long, n_tokens long, n_known long, seen double, classed double, rare array<long>"
    looked = written(
        texts.mapInArrow(look, schema).withColumn("row", F.monotonically_increasing_id()), "looked-up"
    )
    # Rare tokens look up their counts in the whole vocabulary.
    found = (
        looked.select("row", F.explode("rare").alias("token"))
        .join(vocabulary.counts.select("token", "n"), "token")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_seen"))
    )
    more = F.coalesce("more_seen", F.lit(0.0))
    size = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    return looked.join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("seen") + more - F.col("n_tokens") * F.lit(size)).alias("base_score"),
        (F.col("classed") + more).alias("score"),
    )
