"""Recommended songs: new to the listener, ten for each, and of the listener's taste."""

import os
import random

from pyspark.sql import functions as F

from encore.plans.recommendations import recommend_songs, run_song_recommendations
from encore.plans.star import play_events
from tests.conftest import data_dir

PLAYS = "user_id int, artist string, song string"


def test_listeners_get_songs_of_their_taste(spark, scratch):
    # Made-up listeners: even ones play only rock, odd ones only jazz, half of 60 songs each.
    rng = random.Random(3)
    rows = [
        (user, "Band" if user % 2 else None, f"{'jazz' if user % 2 else 'rock'} {song}")
        for user in range(80)
        for song in rng.sample(range(60), 30)
    ]
    odd = [(None, "Band", "jazz 1"), (5, "Band", None)]
    got = recommend_songs(spark.createDataFrame(rows + odd, PLAYS), f"{scratch}/run").collect()
    assert len(got) == 800
    assert not {(r.user_id, r.artist, r.song) for r in got} & set(rows)
    fitting = sum(r.song.startswith("jazz" if r.user_id % 2 else "rock") for r in got)
    assert fitting > 0.95 * len(got)


def test_no_plays_no_songs(spark, scratch):
    assert recommend_songs(spark.createDataFrame([], PLAYS), f"{scratch}/run").count() == 0


def test_every_listener_gets_ten_new_songs(spark):
    source = os.path.join(data_dir(), "sf0.01")
    got = run_song_recommendations(spark, source).cache()
    plays = play_events(spark.read.parquet(f"{source}/listen_events.parquet"))
    listeners = plays.where("song is not null").select("user_id").dropna().distinct()
    per_listener = got.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("last"))
    assert per_listener.where("n = 10 and last = 10").count() == listeners.count()
    heard = got.join(plays, (got.user_id == plays.user_id) & (got.song == plays.song) & got.artist.eqNullSafe(plays.artist))
    assert heard.count() == 0
