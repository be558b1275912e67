"""Cases at the edges of the corpus operators. All texts, numbers and urls are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from encore.llm import personal_data, quality, url_filter


def test_an_account_number_needs_a_right_checksum():
    right, wrong = "GB82 WEST 1234 5698 7654 32", "GB00 WEST 1234 5698 7654 32"
    kinds = [[s.kind for s in personal_data.find_spans(f"Bank account {n}")] for n in (right, wrong)]
    assert "iban" in kinds[0] and "iban" not in kinds[1]


def test_a_model_of_no_labels_rejects_nothing(spark):
    docs = spark.createDataFrame([(1, "some text", 0.1), (2, None, 0.2)], "doc_id long, text string, score double")
    model = quality.fit_neighbours(docs.limit(0).withColumn("label", F.lit(1)))
    assert [r.score for r in quality.score_quality(docs, model).collect()] == [0.5, 0.5]
    assert quality.keep_good(docs, model).collect() == docs.collect()
    assert quality.keep_good(docs.limit(0), model).count() == 0


def test_a_column_called_score_stays(spark):
    good = ["a well formed sentence of prose number %d" % n for n in range(30)]
    bad = ["$$$ %%% ### " * (n + 3) for n in range(30)]
    rows = [(n, t, 0.25) for n, t in enumerate(good + bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    model = quality.fit_neighbours(docs.withColumn("label", (F.col("doc_id") < 30).cast("int")))
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns
    assert {r.score for r in kept.collect()} == {0.25} and 0 < kept.count() < 60


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    n = 25
    pages = spark.createDataFrame([(i, f"http://h{i}.com/") for i in range(n)] + [(n, "http://spam.net/")], "page_id long, url string")
    links = [(f"http://h{i}.com/", f"http://h{i + 1}.com/") for i in range(n - 1)] + [(f"http://h{n - 1}.com/", "http://spam.net/")]
    judged = url_filter.judge_urls(
        pages, spark.createDataFrame(links, "source string, target string"), [url_filter.Rule("block", "net", "/")]
    )
    assert {r.verdict for r in judged.collect()} == {"block"}


def brute_force_scores(edges, seeds, damping, rounds):
    """Personalised PageRank over (source, target, count) edges by dense matrix products."""
    hosts = sorted({h for e in edges for h in e[:2]} | set(seeds))
    way = np.zeros((len(hosts), len(hosts)))
    for a, b, count in edges:
        way[hosts.index(a), hosts.index(b)] += count
    way /= np.maximum(way.sum(1, keepdims=True), 1)
    mass = np.array([seeds.get(h, 0) for h in hosts], float)
    mass /= mass.sum()
    score = mass * (1 - damping)
    for _ in range(rounds):
        mass = damping * mass @ way
        score += mass * (1 - damping)
    return dict(zip(hosts, score))


def test_trust_and_distrust_match_brute_force(spark):
    rng = np.random.default_rng(19)
    edges = [(f"h{a}", f"h{b}", int(c)) for a, b, c in rng.integers(1, 12, (40, 3)) if a != b]
    pairs = {}
    for a, b, c in edges:
        pairs[a, b] = pairs.get((a, b), 0) + c
    edges = [(a, b, c) for (a, b), c in pairs.items()]
    seeds = [("trust", "h1", 1.0), ("trust", "h2", 3.0), ("distrust", "h5", 2.0)]
    got = url_filter.spread(
        spark.createDataFrame(edges, "a string, b string, count long"),
        spark.createDataFrame(seeds, "kind string, host string, weight double"),
        0.7, 1e-4,
    ).collect()
    trust = brute_force_scores(edges, {"h1": 1, "h2": 3}, 0.7, 60)
    distrust = brute_force_scores([(b, a, c) for a, b, c in edges], {"h5": 2}, 0.7, 60)
    for row in got:
        assert abs(row.trust - trust.get(row.host, 0)) < 2e-4 and abs(row.distrust - distrust.get(row.host, 0)) < 2e-4
