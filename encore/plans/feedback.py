"""What listeners say about songs: reactions credited to the song that was playing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.sequences import latest_before
from encore.plans.star import play_rows
from encore.session import read_table

#: Actions that judge a song, and what they are counted as.
REACTIONS = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down", "Add to Playlist": "playlist_adds"}

# Positions of a session that one task orders.
POSITIONS = 4096


def song_feedback(events: DataFrame) -> DataFrame:
    """Per played (song, artist): plays, thumbs_up, thumbs_down and playlist_adds.

    The log records reactions without a song. Each belongs to the latest earlier play of its session;
    of several at that position, to the one with the latest ts, then the greatest song and artist. A
    reaction before the first play counts nowhere.
    """
    plays = play_rows(events).select("sessionId", "itemInSession", "ts", "song", "artist", F.lit(True).alias("played"))
    reactions = events.where(F.col("page").isin(*REACTIONS)).select(
        "sessionId", (F.col("itemInSession") - 1).alias("before"), "page"
    )
    judged = latest_before(
        reactions, plays, "sessionId", "before", "itemInSession", ["ts", "song", "artist"], ["song", "artist", "played"],
        lambda position: F.floor(position / POSITIONS),
    ).where("played")
    both = plays.select("song", "artist", F.lit(None).alias("page")).unionByName(judged.select("song", "artist", "page"))
    return both.groupBy("song", "artist").agg(
        F.count_if(F.col("page").isNull()).alias("plays"),
        *[F.count_if(F.col("page") == page).alias(name) for page, name in REACTIONS.items()],
    )


def run_song_feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and reactions of every song in the folder's log."""
    return song_feedback(read_table(spark, source_dir, "listen_events"))
