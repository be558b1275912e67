"""Texts within a few edits, and versions that hold at a time, against comparing everything.

All names and times are made up for the tests.
"""

import random

from pyspark.sql import functions as F

from encore.operators.sequences import latest_before


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def changed(rng, text):
    letters = list(text)
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(letters) + 1)
        letters[at : at + rng.randrange(2)] = rng.choice(["", "a", "é", "漢"])
    return "".join(letters)


def test_the_version_that_held(spark):
    rng = random.Random(13)
    versions = [(k, n, rng.randrange(300), f"v{n}") for k in (1, 2) for n in range(20)]
    rows = [(rng.choice([0, 1, 1, 1, 2, None]), rng.randrange(320), i) for i in range(900)]
    got = latest_before(
        spark.createDataFrame(rows, "key int, at int, number int"),
        spark.createDataFrame(versions, "key int, version int, start int, name string"),
        "key", "at", "start", ["version"], ["version", "name"], lambda at: F.floor(at / 50),
    ).collect()
    want = []
    for key, at, i in rows:
        held = max(((s, n, name) for k, n, s, name in versions if k == key and s <= at), default=(None, None, None))
        want.append((key, at, i, held[1], held[2]))
    assert sorted(map(tuple, got), key=lambda r: r[2]) == want
