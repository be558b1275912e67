"""PageRank against a brute-force power iteration, churn scores by held-out AUC, and the
forecast by back-testing a day the log holds."""

import os

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from encore.operators.graph import page_rank
from encore.plans import graphs, models
from tests.conftest import data_dir


def power_iteration(edges, damping=0.85, iters=1000):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    matrix = np.zeros((n, n))
    for s, d, w in edges:
        matrix[index[d], index[s]] += w
        out[index[s]] += w
    dangling = out == 0
    matrix[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        r = (1 - damping) / n + damping * (matrix @ r + r[dangling].sum() / n)
    return dict(zip(nodes, r))


def test_page_rank_small_graph(spark):
    # A made-up graph with a dangling node (d) and a repeated edge.
    edges = [("a", "b", 1), ("a", "b", 1), ("b", "c", 1), ("c", "a", 2), ("c", "d", 1)]
    got = {r.node: r.rank for r in page_rank(spark.createDataFrame(edges, "src string, dst string, weight long")).collect()}
    want = power_iteration(edges)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_artist_transition_rank_matches_power_iteration(spark):
    events = spark.read.parquet(os.path.join(data_dir(), "sf0.01", "listen_events.parquet"))
    edges = [tuple(r) for r in graphs.artist_transitions(events).collect()]
    got = {r.artist: r.rank for r in graphs.artist_transition_rank(events).collect()}
    want = power_iteration(edges)
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def test_churn_scores_rank_cancellers_first(spark):
    events = spark.read.parquet(os.path.join(data_dir(), "sf0.1", "listen_events.parquet"))
    features = models.churn_features(events).cache()
    scores = models.churn_scores(models.train_churn_model(features), features)
    assert scores.count() == features.count()
    assert scores.filter((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0
    held_out = scores.filter(F.col("user_id") % 5 == 0).withColumn("y", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="y").evaluate(held_out)
    assert auc >= 0.7


def test_churn_features_ignore_the_cancellation_itself(spark):
    events = spark.read.parquet(os.path.join(data_dir(), "sf0.01", "listen_events.parquet"))
    trimmed = events.filter(~F.col("page").isin(models.CANCEL_PAGES) & (F.col("auth") != "Cancelled"))
    full = models.churn_features(events).drop("label")
    # Dropping the cancellation rows changes no feature of a listener who still has plays.
    same = models.churn_features(trimmed).drop("label")
    assert full.exceptAll(same).count() == 0


def test_forecast_back_test(spark):
    events = spark.read.parquet(os.path.join(data_dir(), "sf0.1", "listen_events.parquet"))
    hourly = models.hourly_plays(events).cache()
    target = "2021-01-05"
    history = hourly.filter(F.col("day") < F.lit(target).cast("date"))
    forecast = models.forecast_next_day(history)
    rows = forecast.collect()
    assert len(rows) == 24
    assert all(str(r.hour.date()) == target for r in rows)
    actual = hourly.filter(F.col("day") == F.lit(target).cast("date")).agg(F.sum("plays")).first()[0]
    predicted = sum(r.forecast_plays for r in rows)
    assert abs(predicted - actual) / actual < 0.25


def test_forecast_follows_a_quiet_last_day(spark):
    rows = [(f"2021-03-{d:02d} {h:02d}:00:00", 10 if d < 9 else 1) for d in range(1, 10) for h in range(24)]
    hourly = spark.createDataFrame(rows, "hour string, plays long").select(
        F.col("hour").cast("timestamp_ntz"), F.to_date("hour").alias("day"),
        F.substring("hour", 12, 2).cast("int").alias("hour_of_day"), "plays",
    )
    forecast = models.forecast_next_day(hourly).collect()
    assert {str(r.hour.date()) for r in forecast} == {"2021-03-10"}
    assert all(abs(r.history_mean - 9) < 1e-9 for r in forecast)


def test_transitions_do_not_depend_on_the_bucket_size(spark):
    events = spark.read.parquet(os.path.join(data_dir(), "sf0.01", "listen_events.parquet"))
    plays = events.filter("auth = 'Logged In' AND length > 0").select("sessionId", "itemInSession", "ts", "artist")
    want = {}
    by_session = {}
    for r in plays.collect():
        by_session.setdefault(r.sessionId, []).append((r.itemInSession, r.ts, r.artist or ""))
    for seq in by_session.values():
        seq.sort()
        for (_, _, a), (_, _, b) in zip(seq, seq[1:]):
            if a and b and a != b:
                want[(a, b)] = want.get((a, b), 0) + 1
    for bucket in (2, 4096):
        got = {(r.src, r.dst): r.weight for r in graphs.artist_transitions(events, bucket).collect()}
        assert got == want


def test_churn_job_runs_after_a_validated_load(spark):
    """Loads observe metrics on the session; scoring must still work in the same session."""
    source = os.path.join(data_dir(), "sf0.01")
    from encore.plans import star

    assert star.run_dim_time(spark, source).count() > 0
    scores = models.run_churn_prediction(spark, source)
    assert scores.count() == scores.select("user_id").distinct().count() > 0
