"""A Merkle manifest of a dataset: one root that vouches for every document.

Each document is a leaf. The leaves of a language, in the order of their ids, form a tree whose
nodes hash their two children (a last single child alone), and the roots of the languages form the
tree above them. A proof lists the hashes that lead from one leaf to the root.

Proofs are made block by block as octopus multiproofs. A block of leaves works out the fewest nodes
that its proofs need and its own leaves cannot give, fetches each of them once, derives the nodes
in between by itself and then writes out a proof for every leaf.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.positions import numbered
from encore.llm.storage import written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels that one task folds, and with them the leaves of a block: 2 ** 12.
TIER = 12


@dataclass(frozen=True)
class Tree:
    """leaves: (tree, place, total, digest, ...); nodes: (tree, level, place, digest), leaves
    included, level 0; roots: (tree, root)."""

    leaves: DataFrame
    nodes: DataFrame
    roots: DataFrame


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record's fields: ``-`` for a null, else the length in bytes, ``:`` and the value."""
    parts = []
    for field in fields:
        text = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def height(total: int) -> int:
    """Levels above the leaves of a tree."""
    return max(total - 1, 0).bit_length()


def _parent(*children: str) -> str:
    return sha256("".join(children).encode("ascii")).hexdigest()


def _parents(nodes: dict[int, str]) -> dict[int, str]:
    """The level above nodes that are known with their siblings."""
    return {
        place // 2: _parent(*(nodes[p] for p in (place, place + 1) if p in nodes))
        for place in nodes
        if place % 2 == 0
    }


def missing_nodes(places: np.ndarray, total: int) -> list[np.ndarray]:
    """By level, the places of the fewest nodes that, with the leaves at ``places``, prove them all."""
    levels, known, size = [], np.unique(places), total
    while size > 1:
        siblings = known ^ 1
        levels.append(np.setdiff1d(siblings[siblings < size], known, assume_unique=True))
        known, size = np.unique(known >> 1), (size + 1) // 2
    return levels


def steps(places: Sequence[int], digests: Sequence[str], fetched: list[dict[int, str]], total: int) -> list[list[str]]:
    """A proof for each leaf: per level ``<`` or ``>`` and the hash of the sibling on that side, or an
    empty text where a node has no sibling. ``fetched`` has the missing nodes by level."""
    at, known, proofs = list(places), dict(zip(places, digests)), [[] for _ in places]
    for level in range(height(total)):
        known |= fetched[level]
        for i, place in enumerate(at):
            sibling = known.get(place ^ 1)
            proofs[i].append("" if sibling is None else "<>"[place % 2 == 0] + sibling)
            at[i] = place // 2
        known = _parents(known)
    return proofs


def folded(leaf: Column, proof: Column) -> Column:
    """The root to which a proof leads from a leaf."""

    def up(node: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        pair = F.when(F.startswith(step, F.lit("<")), F.concat(sibling, node)).otherwise(F.concat(node, sibling))
        return F.sha2(pair, 256)

    return F.aggregate(proof, leaf, up)


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of a proof's hashes, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), ""), 256)


def _fold(level: int):
    """Hashes blocks of nodes of ``level`` up to the next tier or the root."""

    def fold(rows: pa.Table) -> pa.Table:
        nodes = dict(zip(rows["place"].to_pylist(), rows["digest"].to_pylist()))
        levels, places, digests = [], [], []
        for up in range(level + 1, min(level + TIER, height(rows["total"][0].as_py())) + 1):
            nodes = _parents(nodes)
            levels += [up] * len(nodes)
            places += nodes.keys()
            digests += nodes.values()
        n = len(levels)
        return pa.table(
            {
                "tree": pa.repeat(rows["tree"][0], n),
                "total": pa.repeat(rows["total"][0], n),
                "level": pa.array(levels, pa.int32()),
                "place": pa.array(places, pa.int64()),
                "digest": pa.array(digests, pa.string()),
            }
        )

    return fold


def _block(place: str = "place") -> Column:
    return F.shiftright(place, TIER).alias("block")


def build_tree(leaves: DataFrame) -> Tree:
    """The trees over numbered leaves: (tree, place, total, digest) and any other columns."""
    tallest = height(leaves.agg(F.max("total")).first()[0] or 0)
    tiers = [leaves.select("tree", "total", F.lit(0).alias("level"), "place", "digest")]
    for level in range(0, tallest, TIER):
        below = tiers[-1].where((F.col("level") == level) & (F.col("total") > 2**level))
        made = below.groupBy("tree", _block()).applyInArrow(
            _fold(level), "tree string, total long, level int, place long, digest string"
        )
        tiers.append(written(made, "tree-nodes"))
    nodes = functools.reduce(DataFrame.unionByName, tiers)
    # The root is the one node of the first level that is no larger.
    top = F.when(F.col("total") > 1, F.ceil(F.log2(F.col("total").cast("double")))).otherwise(0)
    roots = nodes.where((F.col("place") == 0) & (F.col("level") == top))
    return Tree(leaves, nodes.drop("total"), written(roots.select("tree", F.col("digest").alias("root")), "roots"))


def prove(tree: Tree, leaves: DataFrame | None = None) -> DataFrame:
    """``leaves`` of the tree (default: all) with ``proof``, the steps from each to its root."""
    leaves = tree.leaves if leaves is None else leaves

    def ask(rows: pa.Table) -> pa.Table:
        wanted = missing_nodes(rows["place"].to_numpy(), rows["total"][0].as_py())
        places = np.concatenate([np.zeros(0, np.int64), *wanted])
        return pa.table(
            {
                "tree": pa.repeat(rows["tree"][0], places.size),
                "block": pa.array(places * 0 + (rows["place"][0].as_py() >> TIER), pa.int64()),
                "level": pa.array(np.repeat(np.arange(len(wanted)), [w.size for w in wanted]), pa.int32()),
                "place": pa.array(places, pa.int64()),
            }
        )

    asked = leaves.select("tree", "place", "total").groupBy("tree", _block()).applyInArrow(
        ask, "tree string, block long, level int, place long"
    )
    fetched = written(asked.join(tree.nodes, ["tree", "level", "place"]), "fetched-nodes")

    def expand(own: pa.Table, others: pa.Table) -> pa.Table:
        total = own["total"][0].as_py()
        by_level: list[dict[int, str]] = [{} for _ in range(height(total))]
        for level, place, digest in zip(*(others[c].to_pylist() for c in ("level", "place", "digest"))):
            by_level[level][place] = digest
        proofs = steps(own["place"].to_pylist(), own["digest"].to_pylist(), by_level, total)
        return own.append_column("proof", pa.array(proofs, pa.list_(pa.string())))

    schema = ", ".join(f"`{name}` {kind}" for name, kind in leaves.dtypes)
    return (
        leaves.groupBy("tree", _block())
        .cogroup(fetched.groupBy("tree", "block"))
        .applyInArrow(expand, f"{schema}, proof array<string>")
    )


def prove_documents(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every document with its place in the manifest: doc_id, leaf, subroot (the root of its
    language), root (that of the dataset), proof (the steps from leaf to root, see ``steps``) and the
    ``carry`` columns.

    Languages are ordered bytewise, null first, and leaves by id, null first; rows that repeat an id
    are leaves of their own, ordered by digest. Empty texts and nulls in any column have digests of
    their own. Columns outside ``FIELDS`` and ``carry`` are ignored, and an empty table gives an empty
    result.
    """
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")).alias("tree"),
        F.col("doc_id").cast("long").alias("doc_id"),
        record_digest(*(F.col(name) for name in FIELDS)).alias("digest"),
        *(F.col(name).alias(f"own_{name}") for name in carry),
    )
    languages = build_tree(numbered(leaves, "tree", [F.col("doc_id").asc_nulls_first(), F.col("digest").asc()]))
    subroots = languages.roots.select(
        F.lit("").alias("tree"), F.col("tree").alias("language"), F.col("root").alias("digest")
    )
    dataset = build_tree(numbered(subroots, "tree", [F.col("language").asc()]))
    above = written(
        prove(dataset)
        .join(dataset.roots, "tree")
        .select(F.col("language").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("proof").alias("above")),
        "language-proofs",
    )
    return prove(languages).join(above, "tree").select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.concat("proof", "above").alias("proof"),
        *(F.col(f"own_{name}").alias(name) for name in carry),
    )
