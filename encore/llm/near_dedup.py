"""Near-duplicate documents by a chosen-path similarity join on word n-grams.

Every distinct set of n-grams is embedded in 64 MinHash values. A run starts a random tree over
them: a node picks two of the 64 positions, and sets that agree on a position move to the same
child. Nodes with few sets are compared by brute force; larger ones split again if that helps.
Two sets of similarity s part at a node only with probability (1 - s)**2, and independent runs
repeat until the chance of missing a pair at the threshold is below what the target recall allows.

Sets that crowd one node for good (thousands of near copies of one text, say) are dealt into
blocks and compared block against block, so no task holds more than two blocks and no pair is left
out. A pair that meets in several nodes is counted only in the least of them.
Pairs never become rows: a node gives each document its number of links and one edge to the
least document it is connected with there.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.llm.screen import may_match
from encore.llm.storage import written
from encore.llm.tokens import shingles

POSITIONS = 64
BRANCHES = 2
SMALL = 512  # sets that one node compares by brute force, and the size of a block
DEEPEST = 4
#: Sets whose MinHash values agree this much less than the threshold are not compared exactly:
#: about five standard deviations of the estimate.
SLACK = 0.25

_rng = np.random.default_rng(2024)
_FACTORS = _rng.integers(1, 2**31, POSITIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, POSITIONS, dtype=np.uint32)


def min_hashes(items: np.ndarray) -> np.ndarray:
    """The 64 MinHash values of a set of 64-bit hashes (zeros for the empty set)."""
    low = np.full(POSITIONS, 0xFFFFFFFF if items.size else 0, np.uint32)
    for at in range(0, items.size, 4096):
        part = (items[at : at + 4096] >> np.uint64(32)).astype(np.uint32)
        low = np.minimum(low, (part[:, None] * _FACTORS + _SHIFTS).min(axis=0))
    return low


def runs_for(recall: float, threshold: float) -> int:
    """Independent runs after which a pair at the threshold is found with probability
    ``recall``, however deep its nodes had to split."""
    missed = (1 - threshold) ** BRANCHES
    for _ in range(DEEPEST):
        missed = (1 - threshold + threshold * missed) ** BRANCHES
    return max(1, math.ceil(math.log(1 - recall) / math.log(missed)))


def _texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text, text_key): id and hash of the text name a row, as an id may repeat."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_key"))


def _embed(docs: DataFrame, size: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts, mins = [], [], []
            for text in batch["text"]:
                items = shingles(text.as_py(), size)
                # Equal sets have equal sums; the count tells most others apart already.
                keys.append(int(items.sum(dtype=np.uint64).astype(np.int64)))
                counts.append(items.size)
                mins.append(min_hashes(items).view(np.int32))
            flat = pa.array(np.concatenate(mins) if mins else [], pa.int32())
            offsets = pa.array(np.arange(len(mins) + 1) * POSITIONS, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["text_key"],
                    pa.array(keys, pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.ListArray.from_arrays(offsets, flat),
                ],
                names=["doc_id", "text_key", "set_key", "n", "mins"],
            )

    return _texts(docs).mapInArrow(
        sketch, "doc_id long, text_key long, set_key long, n long, mins array<int>"
    )


def _children(node) -> F.Column:
    """The children of a set in a node: hashes of the node, a position it picks and the value."""
    picks = [
        F.pmod(F.xxhash64(node, F.lit(branch)), F.lit(POSITIONS)).cast("int")
        for branch in range(BRANCHES)
    ]
    return F.array_distinct(F.array(*(F.xxhash64(node, p, F.get("mins", p)) for p in picks)))


def _split(members: DataFrame, sets: DataFrame) -> DataFrame:
    """(parent, set_key, node): the members of nodes moved to the nodes' children."""
    return members.join(sets.select("set_key", "mins"), "set_key").select(
        F.col("node").alias("parent"), "set_key", F.explode(_children(F.col("node"))).alias("node")
    )


def _meeting_nodes(sets: DataFrame, runs: int) -> DataFrame:
    """(node, blocks, set_key): the nodes in which sets are compared, over 1 block if crowded.

    A crowded node splits while that saves comparisons. Near copies of one text stay together
    in every child, so their node is left as it is.
    """
    roots = F.array(*(F.lit(run).cast("long") for run in range(runs)))
    level = written(_split(sets.select("set_key", F.explode(roots).alias("node")), sets), "members")
    found = []

    def meet(nodes: DataFrame, members: DataFrame) -> None:
        blocks = F.ceil(F.col("count") / SMALL).cast("int").alias("blocks")
        found.append(members.join(nodes, "node").select("node", blocks, "set_key"))

    for depth in range(DEEPEST):
        sizes = written(level.groupBy("node").count().where("count > 1"), "node-sizes")
        crowded = sizes.where(F.col("count") > SMALL)
        if depth == DEEPEST - 1 or crowded.isEmpty():
            meet(sizes, level)
            break
        meet(sizes.where(F.col("count") <= SMALL), level)
        parts = written(_split(level.join(crowded.select("node"), "node"), sets), "members")
        work = parts.groupBy("parent", "node").count().groupBy("parent").agg(
            F.sum(F.col("count") * F.col("count")).alias("work")
        )
        stays = written(
            crowded.join(work.withColumnRenamed("parent", "node"), "node")
            .where(F.col("work") > F.col("count") * F.col("count") / 2)
            .select("node", "count"),
            "dense-nodes",
        )
        meet(stays, level)
        level = parts.join(stays.select(F.col("node").alias("parent")), "parent", "left_anti")
    return functools.reduce(DataFrame.unionByName, found)


def _deal(meetings: DataFrame) -> DataFrame:
    """Tasks of at most two blocks: (node, first, second, own, set_key, others), where ``others``
    lists the set's nodes, by which a pair finds the least it meets in."""
    nodes = meetings.groupBy("set_key").agg(F.sort_array(F.collect_set("node")).alias("others"))
    own = F.pmod(F.xxhash64("set_key", "node"), F.col("blocks")).cast("int")
    return (
        meetings.withColumn("own", own)
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node",
            F.least("own", "block").alias("first"),
            F.greatest("own", "block").alias("second"),
            "own",
            "set_key",
        )
        .join(nodes, "set_key")
    )


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows of one (node, first, second) as one table each."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        rest = table if rest is None else pa.concat_tables([rest, table])
        keys = np.stack([rest[c].to_numpy() for c in ("node", "first", "second")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *cuts[:-1]], cuts):
            yield rest.slice(start, end - start)
        rest = rest.slice(cuts[-1] if cuts.size else 0)
    if rest is not None:
        yield rest


def _own_pairs(rows: pa.Table) -> np.ndarray:
    """Which pairs of a group's rows are to be compared here: of different blocks if the group
    has two, and with no lesser node in common."""
    n, node = rows.num_rows, rows["node"][0].as_py()
    pairs = ~np.eye(n, dtype=bool)
    if rows["first"][0].as_py() != rows["second"][0].as_py():
        own = rows["own"].to_numpy()
        pairs &= own[:, None] != own
    others = rows["others"].combine_chunks()
    flat = others.flatten().to_numpy()
    row = np.repeat(np.arange(n), others.value_lengths().to_numpy())
    row, flat = row[flat < node], flat[flat < node]
    if flat.size:
        _, column, count = np.unique(flat, return_inverse=True, return_counts=True)
        row, column = row[count[column] > 1], column[count[column] > 1]
        if row.size:
            _, column = np.unique(column, return_inverse=True)
            in_node = np.zeros((n, column.max() + 1), np.float32)
            in_node[row, column] = 1
            pairs &= in_node @ in_node.T == 0
    return pairs


def _candidates(tasks: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The rows of ``tasks`` with a partner whose MinHash values nearly agree."""
    least = (threshold - SLACK) * POSITIONS

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            pairs = _own_pairs(rows)
            if not pairs.any():
                continue
            n = rows["n"].to_numpy()
            pairs &= np.minimum(n[:, None], n) >= threshold * np.maximum(n[:, None], n)
            mins = rows["mins"].combine_chunks().flatten().to_numpy().reshape(len(n), POSITIONS)
            for i in np.flatnonzero(pairs.any(axis=1)):
                pairs[i] &= (mins == mins[i]).sum(axis=1) >= least
            keep = pairs.any(axis=1)
            if keep.any():
                yield from rows.drop_columns(["n", "mins"]).filter(pa.array(keep)).to_batches()

    rows = tasks.join(sets.select("set_key", "n", "mins"), "set_key").select(*tasks.columns, "n", "mins")
    return (
        rows.repartition("node", "first", "second")
        .sortWithinPartitions("node", "first", "second")
        .mapInArrow(screen, tasks.schema)
    )


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """The number of items each two sets have in common."""
    sizes = np.array([len(s) for s in sets])
    items, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = count[column] > 1
    _, column = np.unique(column[common], return_inverse=True)
    row, width = row[common], int(column.max()) + 1 if common.any() else 0
    out = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, width, 4096):
        part = (column >= at) & (column < at + 4096)
        has = np.zeros((len(sets), min(4096, width - at)), np.float32)
        has[row[part], column[part] - at] = 1
        out += has @ has.T
    return out


def _compare(tasks: DataFrame, docs: DataFrame, same: DataFrame, threshold: float, size: int) -> DataFrame:
    """(set_key, links, least): per group the exact number of documents similar to those of each
    set, and the least set it is connected with."""
    # One text of each set is cut again. What its groups need to know is small and joined first, so
    # the sets move twice only: to their groups' rows, and into the groups.
    first = [F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_key")]
    wanted = written(tasks.join(same.select("set_key", "copies", *first), "set_key"), "compared")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), size).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(sets, pa.binary())],
                names=["doc_id", "text_key", "items"],
            )

    texts = _texts(docs)
    may_count = may_match(F.xxhash64("doc_id", "text_key"), wanted, F.xxhash64("first_id", "first_key"))
    items = texts.where(may_count).mapInArrow(cut, "doc_id long, text_key long, items binary")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            # A row repeated with its id brings its set again.
            rows = rows.take(np.unique(rows["set_key"].to_numpy(), return_index=True)[1])
            pairs = _own_pairs(rows)
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["items"]]
            n = np.array([len(s) for s in sets])
            both = _shared(sets)
            ids, weight = rows["set_key"].to_numpy(), rows["copies"].to_numpy()
            pairs &= (both >= threshold * (n[:, None] + n - both) - 1e-6) & (ids[:, None] != ids)
            if not pairs.any():
                continue
            least = ids.copy()
            while True:
                near = np.minimum(least, np.where(pairs, least, np.iinfo(np.int64).max).min(axis=1))
                if (near == least).all():
                    break
                least = near
            linked = pairs.any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[linked]) for x in (ids, pairs @ weight, least)],
                names=["set_key", "links", "least"],
            )

    named = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("first_key"))
    rows = items.join(wanted, named).select(*tasks.columns, "copies", "items")
    return (
        rows.repartition("node", "first", "second")
        .sortWithinPartitions("node", "first", "second")
        .mapInArrow(link, "set_key long, links long, least long")
    )


def _classes(docs: DataFrame, threshold: float, size: int, recall: float) -> DataFrame:
    """(doc_id, text_key, set_key, links, first): every row with the first row of its class, that
    of least id."""
    embedded = written(_embed(docs, size), "embedded")
    # Equal sets are compared once, through the least id that has them.
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    same = written(
        embedded.groupBy("set_key", "n").agg(
            F.min(row).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("mins").alias("mins")
        ),
        "equal-sets",
    )
    sets = same.where("n > 0").select("set_key", "n", "mins")
    meetings = written(_meeting_nodes(sets, runs_for(recall, threshold)), "meetings")
    tasks = written(_candidates(_deal(meetings), sets, threshold), "candidates")
    linked = written(_compare(tasks, docs, same, threshold, size), "links")
    connected = components(linked.select(F.col("set_key").alias("a"), F.col("least").alias("b")))
    known = written(
        linked.groupBy("set_key")
        .agg(F.sum("links").alias("links"))
        .join(connected.withColumnRenamed("node", "set_key"), "set_key")
        .join(same.select("set_key", "first"), "set_key"),
        "linked-sets",
    )
    least = known.groupBy("component").agg(F.min("first").alias("least"))
    groups = written(
        same.join(known.join(least, "component").select("set_key", "links", "least"), "set_key", "left").select(
            "set_key",
            "n",
            F.coalesce("least", "first").alias("first"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        ),
        "classes",
    )
    return embedded.join(groups, ["set_key", "n"]).select("doc_id", "text_key", "set_key", "links", "first")


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.999
) -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id, links, and set_key.

    Two documents are linked when the Jaccard similarity of their sets of ``size``-word n-grams
    is at least ``threshold``. class_id is the least id among the documents connected by links;
    links counts the other documents linked to this one, copies included. Words ignore the case
    of A-Z; a text shorter than ``size`` words is one n-gram, and texts without words (null ones
    too) have equal, empty sets and so form one class. Rows that repeat an id are documents of
    their own, so two classes may have one class_id then. Other columns are ignored; an empty table
    gives an empty result.
    """
    found = _classes(docs, threshold, size, recall)
    return found.select("doc_id", F.col("first.doc_id").alias("class_id"), "links", "set_key")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class of near duplicates, the one of least id; all
    columns stay. A row goes by its id and text, so another text under the same id stays."""
    first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    dropped = written(
        _classes(docs, threshold, 5, 0.999)
        .where(~first)
        .select(F.col("doc_id").alias("copy_id"), F.col("text_key").alias("copy_key")),
        "dropped-near-copies",
    )
    text_key = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    copy = docs["doc_id"].eqNullSafe(dropped["copy_id"]) & (text_key == dropped["copy_key"])
    may_go = may_match(text_key, dropped, F.col("copy_key"))
    return docs.where(~may_go).unionByName(docs.where(may_go).join(dropped, copy, "left_anti"))
