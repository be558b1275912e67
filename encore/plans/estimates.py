"""Approximate and sampled views of the log, for dashboards and quick exploration.

The sketches are Spark's own aggregates: the DataSketches HLL sketch for distinct counts
(exact while a group is small, then about 0.8% standard error at lgK = 14) and the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles. Both merge map-side, so
a day or artist holding a third of all rows costs no more than any other, and the distinct
sketches of days can be merged into weeks without rereading the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.listening import plays_of
from encore.plans.star import play_events
from encore.session import read_table

# log2 of the distinct-count sketch's register count: 2^14 registers give about 0.8%
# relative standard error, so a 5% error is over 6 sigma.
SKETCH_LG_K = 14
# percentile_approx accuracy: rank error at most 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(col: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Estimated distinct non-NULL values of ``col`` from an HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_daily_listeners(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct listeners per day, and the day's exact plays."""
    return plays_of(events).groupBy("day").agg(
        distinct_estimate("userId", lg_k).alias("listeners_est"),
        F.count(F.lit(1)).alias("plays"),
    )


def approx_listeners_per_artist(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct listeners of every artist (NULL is its own artist), exact plays."""
    return plays_of(events).groupBy("artist").agg(
        distinct_estimate("userId", lg_k).alias("listeners_est"),
        F.count(F.lit(1)).alias("plays"),
    )


def approx_session_seconds_quantiles(
    events: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Median, 90th and 99th percentile of seconds listened per session, and the exact
    number of sessions. Quantiles are values of actual sessions."""
    per_session = plays_of(events).groupBy("sessionId").agg(F.sum("length").alias("seconds"))
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return per_session.agg(q.alias("q"), F.count(F.lit(1)).alias("sessions")).select(
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
        "sessions",
    )


def approx_top_artists(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Heavy hitters: every artist with at least ``share`` of all plays, with its count.

    Per-artist counts combine map-side, so the shuffle carries one row per artist and
    partition; counts are exact, which is within any error bound. The total is a scalar
    subquery, not a value pulled to the driver.
    """
    plays = plays_of(events)
    counts = plays.groupBy("artist").agg(F.count(F.lit(1)).alias("plays"))
    total = plays.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("plays") >= F.lit(share) * total).select(
        "artist", F.col("plays").cast("double").alias("plays_est")
    )


def sample_plays_by_level(
    events: DataFrame, paid_fraction: float = 0.01, other_fraction: float = 0.05, seed: int = 7
) -> DataFrame:
    """Stratified Bernoulli sample of plays: each paid play is kept with ``paid_fraction``,
    every other play with ``other_fraction``. Columns are those of the play view; a fixed seed
    over the same input gives the same sample."""
    fraction = F.when(F.col("level") == "paid", F.lit(paid_fraction)).otherwise(
        F.lit(other_fraction)
    )
    return play_events(events).filter(F.rand(seed) < fraction)


# Runnable jobs over a folder of staged tables -------------------------------------------


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "listen_events")


def run_approx_daily_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_listeners(_log(spark, source_dir))


def run_approx_listeners_per_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_listeners_per_artist(_log(spark, source_dir))


def run_approx_session_seconds_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_session_seconds_quantiles(_log(spark, source_dir))


def run_approx_top_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_artists(_log(spark, source_dir))


def run_sample_plays_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    return sample_plays_by_level(_log(spark, source_dir))
