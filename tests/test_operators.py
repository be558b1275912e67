"""Generic operators against plain sequential computations, over generated inputs that
include a hot key, ties and NULLs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.operators.graph import page_rank
from encore.operators.keys import dense_keys
from encore.operators.latest import latest_one, latest_ties
from encore.operators.sequences import gap_runs, previous_in_order

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

names = st.one_of(st.none(), st.text(alphabet="abcAB é", max_size=3))


@SETTINGS
@given(values=st.lists(names, min_size=0, max_size=40), parts=st.integers(1, 7))
def test_dense_keys_are_gap_free_in_order(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "name string")
    got = dense_keys(df, [F.col("name").desc_nulls_first()], "id", partitions=parts).collect()
    ids = sorted(r.id for r in got)
    assert ids == list(range(1, len(values) + 1))
    ordered = [r.name for r in sorted(got, key=lambda r: r.id)]
    nulls = [v for v in ordered if v is None]
    rest = [v for v in ordered if v is not None]
    assert ordered[: len(nulls)] == nulls
    assert rest == sorted(rest, key=lambda s: s.encode("utf-8"), reverse=True)


events = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(0, 20_000), st.sampled_from(["p", "f", "t"])),
    max_size=60,
)


@SETTINGS
@given(rows=events, width=st.sampled_from([1, 7, 1_000, 100_000]))
def test_previous_in_order_matches_a_scan(spark, rows, width):
    df = spark.createDataFrame(rows, "k int, t int, v string").withColumn(
        "b", F.floor(F.col("t") / F.lit(width))
    )
    got = sorted(
        ((r.k, r.t, r.v, r.prev_v) for r in previous_in_order(df, ["k"], ["t", "v"], "b", ["v"]).collect()),
        key=repr,
    )
    want = []
    for key in {k for k, _, _ in rows}:
        seq = sorted((t, v) for k, t, v in rows if k == key)
        for i, (t, v) in enumerate(seq):
            want.append((key, t, v, seq[i - 1][1] if i else None))
    assert got == sorted(want, key=repr)


@SETTINGS
@given(rows=events, gap=st.sampled_from([0, 5, 300]), width=st.sampled_from([3, 1_000, 50_000]))
def test_gap_runs_match_a_scan(spark, rows, gap, width):
    df = spark.createDataFrame(rows, "k int, t int, v string")
    got = sorted((r.k, r.t, r.run) for r in gap_runs(df, "k", "t", gap, width).collect())
    want = []
    for key in {k for k, _, _ in rows}:
        run, last = 0, None
        for t in sorted(t for k, t, _ in rows if k == key):
            if last is None or t - last > gap:
                run += 1
            want.append((key, t, run))
            last = t
    assert got == sorted(want)


@SETTINGS
@given(rows=events)
def test_latest_rows(spark, rows):
    df = spark.createDataFrame(rows, "k int, t int, v string")
    ties = sorted(tuple(r) for r in latest_ties(df, ["k"], "t").collect())
    one = sorted(tuple(r) for r in latest_one(df, ["k"], ["t"], ["v"]).collect())
    want_ties, want_one = [], []
    for key in {k for k, _, _ in rows}:
        mine = [(k, t, v) for k, t, v in rows if k == key]
        top = max(t for _, t, _ in mine)
        want_ties += [r for r in mine if r[1] == top]
        want_one.append(max(mine, key=lambda r: (r[1], r[2])))
    assert ties == sorted(want_ties)
    assert one == sorted(want_one)


def test_latest_ties_reads_the_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = [("a", 1), ("a", 2), ("a", 2), ("b", 1), (None, 3), ("b", None)]
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows).map(counted), "k string, t int")
    assert sorted(tuple(r) for r in latest_ties(df, ["k"], "t").collect()) == [("a", 2), ("a", 2), ("b", 1)]
    assert read.value == len(rows)


def test_page_rank_does_not_compute_its_edges_again_for_the_nodes(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(edge):
        read.add(1)
        return edge

    rows = [("a", "b", 1), ("b", "c", 2), ("c", "a", 1), ("c", "d", 1)]
    edges = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "src string, dst string, weight long")
    assert {r.node for r in page_rank(edges, tol=0.01).collect()} == set("abcd")
    # Once for the weights and once for their sums by source.
    assert read.value <= 2 * len(rows)
