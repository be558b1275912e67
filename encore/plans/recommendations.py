"""Songs to recommend to each listener, learned from how often listeners played which songs.

Implicit-feedback factorisation (ALS) gives listeners and songs vectors whose product says how
well they fit. Scoring every listener against every song would grow with both, so songs are first
grouped by their vectors, and the most played ones of each group form a stock of bounded size
that still covers every taste. Listeners are scored against the stock alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.keys import dense_keys
from encore.plans.star import play_events
from encore.session import read_table, run_dir

RANK = 16
GROUPS = 32
PER_GROUP = 200  # songs of a group in stock; the whole stock takes under a MB


def _stock(songs: DataFrame) -> DataFrame:
    """The most played songs of each group of similar ones: (song_id, features)."""
    vectors = songs.withColumn("vector", array_to_vector("features"))
    groups = KMeans(k=GROUPS, featuresCol="vector", predictionCol="group", seed=1).fit(vectors)
    order = Window.partitionBy("group").orderBy(F.desc("plays"), "song_id")
    ranked = groups.transform(vectors).withColumn("place", F.row_number().over(order))
    return ranked.where(F.col("place") <= PER_GROUP).select("song_id", "features")


def _fitting(listeners: DataFrame, stock: DataFrame, count: int) -> DataFrame:
    """(user_id, song_id, score): each listener's best songs of the stock, so many more than
    ``count`` as they have played songs, as those are taken out afterwards."""
    rows = stock.toPandas()  # at most GROUPS * PER_GROUP rows
    ids, vectors = rows["song_id"].to_numpy(), np.array(rows["features"].to_list(), np.float32)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                scores = np.array(part["features"].to_list(), np.float32) @ vectors.T
                order = np.argsort(-scores, axis=1, kind="stable")
                taken = np.arange(ids.size) < part["songs"].to_numpy()[:, None] + count
                listener, place = np.nonzero(taken)
                song = order[listener, place]
                yield pd.DataFrame(
                    {
                        "user_id": part["user_id"].to_numpy()[listener],
                        "song_id": ids[song],
                        "score": scores[listener, song],
                    }
                )

    return listeners.mapInPandas(best, "user_id int, song_id int, score float")


def recommend_songs(plays: DataFrame, work_dir: str, count: int = 10) -> DataFrame:
    """The ``count`` best-fitting songs each listener has not played: (user_id, rank, artist,
    song, score), rank 1 first.

    ``plays`` is the play view. Plays without a listener or a song title teach nothing,
    and an empty artist name counts as a missing one. Who has
    played nearly the whole stock, or more than the log's other songs, gets fewer songs; a log
    without plays gives an empty result. ``work_dir`` is a new folder for intermediate tables.
    """
    spark = plays.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    counts = written(
        plays.where("user_id is not null and song is not null")
        .groupBy("user_id", F.coalesce("artist", F.lit("")).alias("artist"), "song")
        .agg(F.count(F.lit(1)).alias("plays")),
        "counts",
    )
    if counts.isEmpty():
        return spark.createDataFrame([], "user_id int, rank int, artist string, song string, score float")
    totals = counts.groupBy("artist", "song").agg(F.sum("plays").alias("plays"))
    songs = written(dense_keys(totals, [F.col("artist"), F.col("song")], "song_id"), "songs")
    heard = written(
        counts.join(songs.drop("plays"), ["artist", "song"]).select("user_id", "song_id", "plays"), "heard"
    )
    als = ALS(
        userCol="user_id", itemCol="song_id", ratingCol="plays", implicitPrefs=True,
        rank=RANK, maxIter=8, regParam=0.05, alpha=10.0, seed=1,
    )
    model = als.fit(heard)
    stock = _stock(model.itemFactors.withColumnRenamed("id", "song_id").join(songs, "song_id"))
    listeners = model.userFactors.withColumnRenamed("id", "user_id").join(
        heard.groupBy("user_id").agg(F.count(F.lit(1)).alias("songs")), "user_id"
    )
    new = _fitting(listeners, stock, count).join(heard, ["user_id", "song_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "song_id")
    top = new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return top.join(songs, "song_id").select(
        "user_id", "rank", F.nullif("artist", F.lit("")).alias("artist"), "song", "score"
    )


def run_song_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten songs per listener that they have not played."""
    plays = play_events(read_table(spark, source_dir, "listen_events"))
    return recommend_songs(plays, run_dir(spark, "song_recommendations", source_dir))
