"""Repeated lines, manifest proofs and hard negatives against brute-force versions.

All texts and vectors are made up for the tests.
"""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.llm import hard_negatives, line_dedup, manifest, positions

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_dropped int, keep int, root int"


def docs_of(spark, texts, langs=None, ids=None):
    """Documents with columns whose names clash with those that operators add."""
    langs = langs or ["en"] * len(texts)
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, lang, "web", len(t or ""), 7, 7, 7) for i, t, lang in zip(ids, texts, langs)]
    return spark.createDataFrame(rows, DOCS).repartition(7)


# Repeated lines ---------------------------------------------------------------------------


def key_of(line):
    return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})


def without_repeats(texts, min_chars, min_docs):
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(i)
    out = {}
    for i, text in texts.items():
        kept = [
            line
            for line in (text or "").split("\n")
            if len(key_of(line)) < min_chars
            or len(holders[key_of(line)]) < min_docs
            or i == max(holders[key_of(line)])
        ]
        out[i] = "\n".join(kept)
    return out


@pytest.mark.parametrize("partitions", ["2", "40"])
def test_repeated_lines_go_from_all_but_the_last_document(spark, partitions):
    rng = random.Random(3)
    pool = [f"line {n} of the pool Ä" for n in range(30)] + ["a very common menu line"] * 15 + ["short", ""]
    texts = {
        i: "\n".join(rng.choice(["", " ", "\t"]) + rng.choice([str, str.upper])(rng.choice(pool)) for _ in range(rng.randrange(12)))
        for i in range(300)
    }
    texts |= {300: None, 301: "", 302: "\n\n", 303: "a very common menu line\n" * 500, 304: "x" * 200_000}
    docs = docs_of(spark, list(texts.values()))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)  # one line crosses many ranges
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        cut = line_dedup.drop_lines(docs, line_dedup.keep_bitmaps(docs, min_chars=10, min_docs=5))
        got = {r.doc_id: r for r in cut.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = without_repeats(texts, 10, 5)
    assert {i: r.text or "" for i, r in got.items()} == want
    assert got[300].text is None
    assert sum(r.n_dropped for r in got.values()) > 100
    assert cut.columns.count("n_dropped") == 1


def test_streaming_over_ranges_does_not_depend_on_batches():
    """A hash may cross batches and ranges at any point."""
    rng = random.Random(5)
    rows = sorted((h, -d) for h in range(40) for d in range(rng.choice([1, 3, 4, 5, 9, 30])))
    table = pa.table(
        {
            "hash_a": pa.array([h for h, _ in rows]),
            "hash_b": pa.array([0] * len(rows)),
            "doc_id": pa.array([-d for _, d in rows]),
            "text_key": pa.array([0] * len(rows)),
            "places": pa.array([[0]] * len(rows), pa.list_(pa.int32())),
        }
    )
    count = defaultdict(int)
    for h, _ in rows:
        count[h] += 1
    want = {(h, -d) for h, d in rows if count[h] >= 5 and -d < count[h] - 1}
    for batch in (1, 2, 7, 1000):
        out = [
            row
            for part in line_dedup._judge(5)(iter(table.to_batches(max_chunksize=batch)))
            for row in part.to_pylist()
        ]
        closed = {(r["hash_a"], r["doc_id"]) for r in out if not r["open"]}
        # Only the first hash and the last one are left to the borders.
        assert closed == {w for w in want if w[0] != 0 and (w[0] != 39 or count[39] >= 5)}
        assert {r["hash_a"] for r in out if r["open"]} == {0, 39}


def test_rows_that_repeat_an_id_keep_their_own_lines(spark):
    line = "this line stands in many documents"
    docs = docs_of(spark, [line, line, f"{line}\nown", line, line, line], ids=[1, 1, 1, None, 5, 6])
    cut = line_dedup.drop_lines(docs, line_dedup.keep_bitmaps(docs, 10, 5)).collect()
    assert sorted(r.text for r in cut) == ["", "", "", "", "own", line]
    assert line_dedup.keep_bitmaps(docs.limit(0)).count() == 0
    assert line_dedup.drop_lines(docs.limit(0), line_dedup.keep_bitmaps(docs.limit(0))).count() == 0


# Positions --------------------------------------------------------------------------------


def test_places_are_gap_free_in_each_group(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.randrange(50), n) for n in range(2000)] + [("c", 1, -1)]
    frame = spark.createDataFrame(rows, "g string, v int, n int").repartition(9)
    got = positions.numbered(frame, "g", [F.col("v").desc(), F.col("n").asc()]).collect()
    for group in ("a", "b", "c", None):
        own = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[1], r[2]))
        assert [r.n for r in sorted((r for r in got if r.g == group), key=lambda r: r.place)] == [r[2] for r in own]
        assert sorted((r.place, r.total) for r in got if r.g == group) == [(i, len(own)) for i in range(len(own))]


# Manifest ---------------------------------------------------------------------------------


def join(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [join(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def leaf_of(*fields):
    return join(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def fold(node, proof):
    for step in proof:
        sibling = step[1:]
        node = join(sibling, node) if step[:1] == "<" else join(node, sibling)
    return node


def test_missing_nodes_are_the_fewest():
    assert [x.tolist() for x in manifest.missing_nodes(np.array([0]), 5)] == [[1], [1], [1]]
    assert [x.tolist() for x in manifest.missing_nodes(np.array([4]), 5)] == [[], [], [0]]
    assert [x.tolist() for x in manifest.missing_nodes(np.array([0, 1, 3]), 8)] == [[2], [], [1]]
    assert manifest.missing_nodes(np.array([0]), 1) == []
    assert all(not x.size for x in manifest.missing_nodes(np.arange(37), 37))


def test_proofs_lead_to_the_root(spark, monkeypatch):
    monkeypatch.setattr(manifest, "TIER", 3)  # several tiers of small blocks
    langs = ["en"] * 75 + ["de"] * 16 + ["fr"] + [None] * 3 + [""] * 2 + ["é"]
    texts = [None, "", "long " * 50_000, "漢字"] + [f"text {n}" for n in range(len(langs) - 4)]
    docs = docs_of(spark, texts, langs)
    got = manifest.prove_documents(docs.withColumn("own", F.col("doc_id") * 2), carry=["own"]).collect()
    by_lang = defaultdict(list)
    for i, (text, lang) in enumerate(zip(texts, langs)):
        by_lang[lang].append(leaf_of(i, "web", lang, len(text or ""), text))
    order = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    root = root_of([root_of(by_lang[lang]) for lang in order])
    assert sorted(r.leaf for r in got) == sorted(leaf for leaves in by_lang.values() for leaf in leaves)
    assert {r.subroot for r in got} == {root_of(leaves) for leaves in by_lang.values()}
    assert {fold(r.leaf, r.proof) for r in got} == {r.root for r in got} == {root}
    assert all(r.own == 2 * r.doc_id for r in got)
    assert fold(join("another record"), got[0].proof) != root


def test_some_leaves_can_be_proven_alone(spark):
    leaves = spark.createDataFrame([("t", n, 21, join(str(n))) for n in range(21)], "tree string, place long, total long, digest string")
    tree = manifest.build_tree(leaves)
    some = manifest.prove(tree, leaves.where("place in (0, 5, 20)"))
    rows = some.select("place", manifest.folded(F.col("digest"), F.col("proof")).alias("root")).collect()
    assert {r.root for r in rows} == {root_of([join(str(n)) for n in range(21)])}
    assert len(rows) == 3


def test_a_manifest_of_repeated_rows_and_of_none(spark):
    docs = docs_of(spark, ["a", "a", "b", None], ids=[1, 1, 1, None])
    got = manifest.prove_documents(docs).collect()
    assert len(got) == 4
    assert all(fold(r.leaf, r.proof) == r.root for r in got)
    assert manifest.prove_documents(docs.limit(0)).count() == 0


# Hard negatives ---------------------------------------------------------------------------


def brute_force(rows, positives, negatives, low, high):
    rows = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])]
    ids, labels = np.array([r[0] for r in rows]), np.array([str(r[1]) for r in rows])
    vectors = np.array([r[2] for r in rows]).astype(int)
    out = set()
    for a in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [p for p in order if labels[p] == labels[a] and p != a][:positives]:
            inside = [q for q in order if labels[q] != labels[a] and low * scores[p] <= 100 * scores[q] <= high * scores[p]]
            out |= {
                (int(ids[a]), int(ids[p]), i + 1, int(ids[q]), int(scores[p]), int(scores[q]))
                for i, q in enumerate(inside[:negatives])
            }
    return out


VECTORS = "vec_id long, label int, vector array<double>, place int, score int"


@pytest.mark.parametrize("spread", [2, 40])
def test_hard_negatives_match_brute_force(spark, monkeypatch, spread):
    """Few distinct values give many ties; small tiles and blocks give many boxes and passes."""
    for name, value in {"TILE": 64, "LEAF": 8, "ANCHOR_VALUES": 60}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = random.Random(spread)
    rows = [(n, rng.choice([0, 0, 0, 1, 2]), [float(rng.randint(-spread, spread)) for _ in range(5)], 7, 7) for n in range(400)]
    rows += [(n, 1, [1.0, 1.0, 1.0, 0.0, 0.0], 7, 7) for n in range(400, 600)]  # one very common vector
    rows += [(610, None, [1.0] * 5, 7, 7), (620, 1, None, 7, 7), (630, 1, [1.0, None, 1.0, 1.0, 1.0], 7, 7),
             (640, 1, [math.nan] * 5, 7, 7), (650, 2, [math.inf] * 5, 7, 7), (660, 9, [3.0] * 5, 7, 7), (670, 1, [0.0] * 5, 7, 7)]
    frame = spark.createDataFrame(rows, VECTORS).repartition(5)
    got = hard_negatives.mine_negatives(frame, F.col("vec_id") % 10 == 0, 3, 4, (30, 90)).collect()
    assert {tuple(r) for r in got} == brute_force(rows, 3, 4, 30, 90)
    assert len(got) == len(set(got))


def test_hard_negatives_of_little(spark):
    frame = spark.createDataFrame([(10, 1, [2.0, 1.0], 7, 7), (1, 1, [2.0], 7, 7), (2, 2, [1.0], 7, 7), (3, 2, [], 7, 7)], VECTORS)
    anchors = F.col("vec_id") == 10
    assert [tuple(r) for r in hard_negatives.mine_negatives(frame, anchors).collect()] == [(10, 1, 1, 2, 4, 2)]
    assert hard_negatives.mine_negatives(frame, F.lit(False)).count() == 0
    assert hard_negatives.mine_negatives(frame.limit(0), anchors).count() == 0
