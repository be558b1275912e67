"""Listening graphs: how listening flows from one artist to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import is_play
from encore.operators.graph import page_rank
from encore.operators.sequences import previous_in_order
from encore.session import read_table


# Plays per bucket of a session's positions: a very long session spreads over buckets.
POSITION_BUCKET = 4096


def artist_transitions(events: DataFrame, bucket: int = POSITION_BUCKET) -> DataFrame:
    """Weighted edges ``(src, dst, weight)``: within each session, plays ordered by
    itemInSession then ts; each consecutive pair whose artists are both known and differ
    adds 1 to the edge from the first artist to the second. Repeated rows count.

    The previous play is found per (session, bucket of positions), with bucket boundaries
    carried by a per-bucket summary, so even an endless session never lands in one task.
    """
    plays = events.filter(is_play()).select(
        "sessionId", "itemInSession", "ts", "artist",
        F.floor(F.col("itemInSession") / F.lit(bucket)).alias("_bucket"),
    )
    with_prev = previous_in_order(
        plays, ["sessionId"], ["itemInSession", "ts", "artist"], "_bucket", ["artist"]
    )
    pairs = with_prev.select(F.col("prev_artist").alias("src"), F.col("artist").alias("dst"))
    return (
        pairs.filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def artist_transition_rank(events: DataFrame) -> DataFrame:
    """PageRank of artists over the transition graph: ``(artist, rank)``."""
    return page_rank(artist_transitions(events)).select(F.col("node").alias("artist"), "rank")


def run_artist_transition_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return artist_transition_rank(read_table(spark, source_dir, "listen_events"))
