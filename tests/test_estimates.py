"""Approximate and sampled queries against exact computations and their stated laws; the
validation reports, sorted layout and caller SQL against direct computations."""

import math
import os

import pytest
from pyspark.sql import functions as F

from encore.plans import estimates, listening, loads, staging, star
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def events(spark):
    return spark.read.parquet(os.path.join(data_dir(), "sf0.1", "listen_events.parquet"))


def test_daily_listener_estimates_within_5_percent(events):
    exact = {r.day: (r.active_users, r.plays) for r in listening.daily_active_users(events).collect()}
    got = estimates.approx_daily_listeners(events).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        users, plays = exact[r.day]
        assert abs(r.listeners_est - users) <= 0.05 * users
        assert r.plays == plays


def test_artist_listener_estimates_within_5_percent(events):
    plays = listening.plays_of(events)
    exact = {
        r.artist: (r.n, r.p)
        for r in plays.groupBy("artist").agg(F.count_distinct("userId").alias("n"), F.count(F.lit(1)).alias("p")).collect()
    }
    got = estimates.approx_listeners_per_artist(events).collect()
    assert len(got) == len(exact)
    for r in got:
        n, p = exact[r.artist]
        assert abs(r.listeners_est - n) <= 0.05 * n
        assert r.plays == p


def test_session_quantiles_rank_error(events):
    values = sorted(
        r.s for r in listening.plays_of(events).groupBy("sessionId").agg(F.sum("length").alias("s")).collect()
    )
    n = len(values)
    row = estimates.approx_session_seconds_quantiles(events).first()
    assert row.sessions == n
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert v in values
        at_or_below = sum(1 for x in values if x <= v)
        assert abs(at_or_below - q * n) <= 0.01 * n


def test_heavy_hitters(events):
    plays = listening.plays_of(events)
    total = plays.count()
    exact = {r.artist: r["count"] for r in plays.groupBy("artist").count().collect()}
    got = {r.artist: r.plays_est for r in estimates.approx_top_artists(events).collect()}
    for artist, count in exact.items():
        if count >= 0.01 * total:
            assert artist in got
        if count < 0.009 * total:
            assert artist not in got
    for artist, est in got.items():
        assert abs(est - exact[artist]) <= 0.001 * total


def test_stratified_sample_laws(events):
    view = star.play_events(events)
    sample = estimates.sample_plays_by_level(events, seed=11)
    again = estimates.sample_plays_by_level(events, seed=11)
    assert sorted(map(repr, sample.collect())) == sorted(map(repr, again.collect()))
    assert sample.exceptAll(view).count() == 0
    totals = {r.level: r["count"] for r in view.groupBy("level").count().collect()}
    kept = {r.level: r["count"] for r in sample.groupBy("level").count().collect()}
    for level, n in totals.items():
        p = 0.01 if level == "paid" else 0.05
        sd = math.sqrt(n * p * (1 - p))
        assert abs(kept.get(level, 0) - n * p) <= 4 * sd + 1e-9


def test_validation_reports_match_staging(spark, scratch):
    """The reports list exactly what staging puts into quarantine."""
    source = os.path.join(data_dir(), "sf0.01")
    lines = spark.read.parquet(os.path.join(source, "log_files.parquet")).select("path", "line_no", "line")
    files = spark.read.parquet(os.path.join(source, "song_files.parquet")).select("path", "body")
    from encore.warehouse import Warehouse

    wh = Warehouse(spark, scratch)
    staging.stage_log(wh, lines)
    staging.stage_songs(wh, files)
    bad_lines = sorted(map(str, staging.log_line_problems(lines).toDF("p", "n", "r", "c").collect()))
    quarantine = wh.read_table("staging_events_quarantine").toDF("p", "n", "r", "c")
    assert bad_lines == sorted(map(str, quarantine.collect())) and bad_lines
    bad_files = sorted(map(str, staging.song_file_problems(files).toDF("p", "r", "c").collect()))
    quarantine = wh.read_table("staging_songs_quarantine").toDF("p", "r", "c")
    assert bad_files == sorted(map(str, quarantine.collect())) and bad_files


def test_sorted_fact_files_hold_disjoint_ranges(spark):
    source = os.path.join(data_dir(), "sf0.01")
    # Without coalescing, the small test data still lands in several range partitions.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranges = loads.run_write_sorted_songplays(spark, source).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    events, catalog = star.log_and_catalog(spark, source)
    assert sum(r.rows for r in ranges) == star.build_star(events, catalog).songplays.count()
    spans = sorted((r.min_start_time, r.max_start_time) for r in ranges)
    assert len(spans) > 1
    for (_, hi), (lo, _) in zip(spans, spans[1:]):
        assert hi < lo


def test_statement_over_the_star(spark):
    source = os.path.join(data_dir(), "sf0.01")
    got = {(r.hour, r.level): (r.plays, r.listeners) for r in loads.run_star_statement(spark, source).collect()}
    events, catalog = star.log_and_catalog(spark, source)
    fact = star.build_star(events, catalog).songplays
    want = fact.groupBy(F.hour("start_time").alias("hour"), "level").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )
    assert got == {(r.hour, r.level): (r.plays, r.listeners) for r in want.collect()}
