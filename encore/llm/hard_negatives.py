"""Hard negatives: vectors of another label that score almost as high as an anchor's positives.

The vectors are packed once into the leaves of R-trees by sort-tile-recursive: a first cut by the
widest coordinate deals each label into tiles, one per task, and each tile is cut on by its next
widest coordinates. A leaf keeps the bounding box of its vectors, and a box gives, coordinate by
coordinate, the interval in which their inner products with an anchor lie.

Anchors visit the boxes best first, by the upper end of that interval. A box is skipped if its
interval lies outside every score window, or strictly below the last place that still counts. So
the result is that of comparing each anchor with every vector.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.positions import numbered
from encore.llm.storage import written

TILE = 8192  # vectors that one task packs
LEAF = 128  # vectors in a leaf
FANOUT = 8  # leaves below a node
#: Components of the anchors that tasks get at once: 4,096 anchors of 64 dimensions.
ANCHOR_VALUES = 2**18
_INDEX = "label string, ids binary, vectors binary, low binary, high binary"


@dataclass(frozen=True)
class Anchors:
    """A block of anchors: ids, labels and vectors by row, and each one's score windows by column."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _order(vectors: np.ndarray) -> np.ndarray:
    """Sort-tile-recursive order: slabs of whole leaves by the widest coordinate, each cut on by the
    next one."""
    leaves = math.ceil(len(vectors) / LEAF)
    if leaves <= 1:
        return np.arange(len(vectors))
    rounds = max(1, math.ceil(math.log2(leaves)))
    widest = np.argsort(-vectors.var(axis=0), kind="stable")[:rounds]

    def cut(rows: np.ndarray, axes: np.ndarray) -> np.ndarray:
        leaves = math.ceil(len(rows) / LEAF)
        if leaves <= 1 or not axes.size:
            return rows
        rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
        slabs = math.ceil(leaves ** (1 / axes.size))
        size = math.ceil(leaves / slabs) * LEAF
        return np.concatenate([cut(rows[i : i + size], axes[1:]) for i in range(0, len(rows), size)])

    return cut(np.arange(len(vectors)), widest)


def _pack(rows: pa.Table) -> pa.Table:
    """The leaves of a tile."""
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = _order(vectors)
    out = []
    for at in range(0, len(order), LEAF):
        own = np.sort(order[at : at + LEAF])  # by id, so that ties keep their order
        part = vectors[own]
        out.append([x.tobytes() for x in (ids[own], part, part.min(axis=0), part.max(axis=0))])
    columns = [pa.array(column, pa.binary()) for column in zip(*out)]
    return pa.table([pa.repeat(rows["label"][0], len(out)), *columns], names=["label", "ids", "vectors", "low", "high"])


def build_index(vectors: DataFrame) -> DataFrame:
    """The leaves of the R-trees over (vec_id, label, vector): one row each, all of one label."""
    spread = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.variance("col").alias("spread"))
    first = spread.orderBy(F.desc_nulls_last("spread"), "pos").first()
    widest = F.get("vector", F.lit(first.pos if first else 0))
    tiles = numbered(vectors, "label", [widest.asc(), F.col("vec_id").asc()])
    tile = F.floor(F.col("place") / TILE).alias("tile")
    return written(tiles.groupBy("label", tile).applyInArrow(_pack, _INDEX), "leaves")


def _bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product that each vector can have in each box."""
    plus, minus = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return plus @ low.T + minus @ high.T, plus @ high.T + minus @ low.T


class _Best:
    """The ``k`` highest scores so far of every anchor and window, ties by id."""

    def __init__(self, anchors: Anchors, k: int):
        self.k = k
        self.new: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        # A query is an anchor's row times the number of windows, plus the window.
        self.query, self.score, self.ids = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        self.least = anchors.low.copy()  # scores below this can't count any more

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        self.new.append((query, score, ids))

    def settle(self) -> None:
        if not self.new:
            return
        query, score, ids = (np.concatenate(x) for x in zip((self.query, self.score, self.ids), *self.new))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        start = np.flatnonzero(np.r_[True, query[1:] != query[:-1]])
        rank = np.arange(query.size) - np.repeat(start, np.diff(np.r_[start, query.size]))
        full = rank == self.k - 1
        self.least.reshape(-1)[query[full]] = score[full]
        keep = rank < self.k
        self.query, self.score, self.ids, self.new = query[keep], score[keep], ids[keep], []


def _visit(anchors: Anchors, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, best: _Best) -> None:
    """Score the given anchors against a leaf; its ids ascend."""
    scores = anchors.vectors[rows] @ vectors.T
    order = np.argsort(-scores, axis=1, kind="stable")
    scores = np.take_along_axis(scores, order, axis=1)
    for window in range(anchors.low.shape[1]):
        # Scores descend, so a window is one stretch of them.
        first = (scores > anchors.high[rows, window, None]).sum(axis=1)
        at = first[:, None] + np.arange(best.k)
        inside = at < ids.size
        at = np.minimum(at, ids.size - 1)
        value = np.take_along_axis(scores, at, axis=1)
        inside &= value >= best.least[rows, window, None]
        i, j = np.nonzero(inside)
        best.add(rows[i] * anchors.low.shape[1] + window, value[i, j], ids[order[i, at[i, j]]])


def _search_node(anchors: Anchors, rows: np.ndarray, leaves: list[tuple], best: _Best) -> None:
    """Visit the leaves below a node, for the anchors whose windows they can reach."""
    low, high = (np.stack([leaf[i] for leaf in leaves]) for i in (3, 4))
    least, most = _bounds(anchors.vectors[rows], low, high)
    for i, leaf in enumerate(leaves):
        open_ = (most[:, i, None] >= best.least[rows]) & (least[:, i, None] <= anchors.high[rows])
        reached = rows[open_.any(axis=1)]
        if reached.size:
            _visit(anchors, reached, leaf[1], leaf[2], best)


def _search(anchors: Anchors, leaves: list[tuple], same_label: bool, best: _Best) -> None:
    """Each anchor takes the nodes above the leaves from its queue, best first and more at a time as
    it goes on."""
    nodes, at = [], 0
    while at < len(leaves):
        end = at + 1
        while end < min(len(leaves), at + FANOUT) and leaves[end][0] == leaves[at][0]:
            end += 1
        nodes.append(leaves[at:end])
        at = end
    labels = np.array([node[0][0] for node in nodes], dtype=object)
    low = np.stack([np.min([leaf[3] for leaf in node], axis=0) for node in nodes])
    high = np.stack([np.max([leaf[4] for leaf in node], axis=0) for node in nodes])
    least, most = _bounds(anchors.vectors, low, high)
    most[(anchors.labels[:, None] == labels) != same_label] = -np.inf
    queue = np.argsort(-most, axis=1, kind="stable")
    done, step = 0, 1
    while done < len(nodes):
        popped = queue[:, done : done + step]
        for node in np.unique(popped):
            rows = np.flatnonzero((popped == node).any(axis=1) & (most[:, node] > -np.inf))
            open_ = (most[rows, node, None] >= best.least[rows]) & (least[rows, node, None] <= anchors.high[rows])
            rows = rows[open_.any(axis=1)]
            if rows.size:
                _search_node(anchors, rows, nodes[node], best)
        best.settle()
        done, step = done + step, step * 2


def _searcher(shared, same_label: bool, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: Anchors = shared.value
        best = _Best(anchors, k)
        size = anchors.vectors.shape[1]
        for batch in batches:
            for at in range(0, batch.num_rows, FANOUT * FANOUT):
                part = batch.slice(at, FANOUT * FANOUT)
                leaves = [
                    (label, np.frombuffer(ids, np.int64), np.frombuffer(v, float).reshape(-1, size),
                     np.frombuffer(low, float), np.frombuffer(high, float))
                    for label, ids, v, low, high in zip(*(part[c].to_pylist() for c in range(5)))
                ]
                _search(anchors, leaves, same_label, best)
        row, window = best.query // anchors.low.shape[1], best.query % anchors.low.shape[1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors.ids[row]), pa.array(window), pa.array(best.ids), pa.array(best.score.astype(np.int64))],
            names=["anchor_id", "place", "vec_id", "score"],
        )

    return search


def _block_of(rows: list, dimensions: int, windows: int) -> Anchors:
    low, high = np.full((len(rows), windows), np.inf), np.full((len(rows), windows), -np.inf)
    for i, row in enumerate(rows):
        for j, (least, most) in enumerate(row.windows):
            low[i, j], high[i, j] = least, most
    return Anchors(
        np.array([row.vec_id for row in rows], np.int64),
        np.array([row.label for row in rows], dtype=object),
        np.array([row.vector for row in rows], float).reshape(len(rows), dimensions),
        low,
        high,
    )


def search(index: DataFrame, anchors: DataFrame, same_label: bool, k: int, windows: int) -> DataFrame:
    """(anchor_id, place, rank, vec_id, score): for each anchor and each of its score windows the ``k``
    best vectors of the same label, or of the others.

    ``anchors`` has (vec_id, label, vector, windows), the latter at most ``windows`` pairs of least and
    greatest score. They are handed to the tasks in blocks of bounded size, each against all leaves.
    """
    spark = index.sparkSession
    dimensions = anchors.agg(F.max(F.size("vector"))).first()[0] or 1
    blocks = math.ceil(anchors.count() * dimensions / ANCHOR_VALUES)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1)))
    found = [spark.createDataFrame([], "anchor_id long, place long, vec_id long, score long")]
    for number in range(blocks):
        rows = anchors.where(block == number).collect()
        if rows:
            shared = spark.sparkContext.broadcast(_block_of(rows, dimensions, windows))
            found.append(written(index.mapInArrow(_searcher(shared, same_label, k), found[0].schema), "found"))
            shared.unpersist()
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    ranked = functools.reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k)


def _usable(vectors: DataFrame) -> DataFrame:
    parts = F.col("vector")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    rows = vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & parts.isNotNull() & finite)
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    padding = F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector"))
    return rows.withColumn("vector", F.concat("vector", padding))


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Hard negatives of every anchor and positive: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score.

    ``vectors`` has (vec_id, label, vector), vectors of whole numbers as doubles, and ``is_anchor`` says
    which rows are anchors. An anchor's positives are the ``positives`` other rows of its label with the
    highest inner products; its negatives for one of them are the ``negatives`` highest rows of other
    labels that score between the ``window``'s percentages of the positive's score. Ties go to the
    smaller id.

    Rows with a null id, label or vector, or with a null or infinite component or NaN, take no part.
    Shorter vectors count as padded with zeros. A row is no positive of an anchor that has its id. Inner
    products must stay below 2**53. Other columns are ignored; an empty table gives an empty result.
    """
    rows = _usable(
        vectors.select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("label").cast("string").alias("label"),
            F.col("vector").cast("array<double>").alias("vector"),
            is_anchor.alias("is_anchor"),
        )
    )
    rows = written(rows, "vectors")
    index = build_index(rows.drop("is_anchor"))
    anchors = rows.where("is_anchor").drop("is_anchor").dropDuplicates(["vec_id"])
    everything = F.array(F.array(F.lit(-math.inf), F.lit(math.inf)))
    near = search(index, anchors.withColumn("windows", everything), True, positives + 1, 1)
    order = Window.partitionBy("anchor_id").orderBy("rank")
    near = written(
        near.where("vec_id <> anchor_id")
        .withColumn("place", F.row_number().over(order) - 1)
        .where(F.col("place") < positives)
        .select("anchor_id", "place", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
        "positives",
    )
    least, most = window
    bounds = F.array(F.ceil(F.col("positive_score") * least / 100), F.floor(F.col("positive_score") * most / 100))
    windows = near.groupBy("anchor_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("place", bounds.cast("array<double>").alias("bounds")))),
            lambda x: x["bounds"],
        ).alias("windows")
    )
    asked = written(anchors.join(windows, anchors["vec_id"] == windows["anchor_id"]).drop("anchor_id"), "anchors")
    hard = search(index, asked, False, negatives, positives)
    return hard.withColumnRenamed("vec_id", "negative_id").join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score")
    )
