"""Late and corrected catalog rows, taken into a loaded star without building it anew.

The catalog only decides which details the star's artists have and how many rows a played song has
in ``songs``. So the rows in which two catalogs differ name all that has to change. Every play of a
song refers to all of its ``songs`` rows; a new version's plays are therefore copies of those the
song has already, and the log isn't read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.keys import dense_keys
from encore.plans.star import with_artist_details, with_song_versions
from encore.tables import ARTISTS, SONGPLAYS, SONGS, STAGING_SONGS
from encore.warehouse import Change, Warehouse

REPORT = ["title", "artist", "year", "duration", "songs_before", "songs_after", "songplays_before", "songplays_after"]


def changed_catalog_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """(title, artist_name) of every row that one catalog holds more often than the other."""
    columns = ["title", "artist_name", "year", "duration", "artist_location", "artist_latitude", "artist_longitude"]
    both = old.select(*columns, F.lit(-1).alias("n")).union(new.select(*columns, F.lit(1).alias("n")))
    return both.groupBy(*columns).agg(F.sum("n").alias("n")).where("n != 0").select("title", "artist_name").distinct()


def _corrected_artists(artists: DataFrame, names: DataFrame, catalog: DataFrame) -> DataFrame:
    """The rows of ``artists`` whose details are others in ``catalog``, with the new ones."""
    held = artists.join(names, "name", "left_semi")
    details = with_artist_details(held.select("name"), catalog.join(names.toDF("artist_name"), "artist_name", "left_semi"))
    # Only artists named in the catalog are touched, and these have one row each.
    fresh = held.select("artist_id", "name").join(details, "name").select(*ARTISTS.columns)
    return fresh.exceptAll(held.select(*ARTISTS.columns))


def _version_changes(songs: DataFrame, pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """How often ``songs`` holds each version of the given songs, and how often it should:
    (title, artist, artist_id, year, duration, before, after), where the two differ."""
    own = catalog.join(pairs.select("title", F.col("artist").alias("artist_name")), ["title", "artist_name"], "left_semi")
    after = with_song_versions(pairs, own).select("title", "artist_id", "year", "duration", F.lit(1).alias("n"))
    before = songs.select("title", "artist_id", "year", "duration", F.lit(-1).alias("n"))
    counted = before.union(after).groupBy("title", "artist_id", "year", "duration").agg(
        F.count_if(F.col("n") < 0).alias("before"), F.count_if(F.col("n") > 0).alias("after")
    )
    return counted.where("before != after").join(pairs, ["title", "artist_id"])


def update_catalog(wh: Warehouse, catalog: DataFrame) -> DataFrame:
    """Replace the staged catalog by ``catalog`` and bring artists, songs and songplays up to date.

    The three tables then equal those built anew, but for their ids: rows that the catalog's changes
    don't touch keep theirs, and so does a song whose year or duration is corrected. The four tables
    switch together. Taking in the same catalog again changes nothing. Plays are rewritten only if a
    song loses a version; otherwise new rows are appended.

    Returns (title, artist, year, duration, songs_before, songs_after, songplays_before,
    songplays_after) for each version of a song whose number of ``songs`` rows changed, with the
    plays that refer to them.
    """
    held = wh.read_together([STAGING_SONGS, ARTISTS, SONGS, SONGPLAYS])
    artists, songs, plays = held["artists"], held["songs"], held["songplays"]
    catalog = catalog.select(*STAGING_SONGS.columns)
    changed = changed_catalog_rows(held["staging_songs"], catalog).checkpoint()
    corrected = _corrected_artists(
        artists, changed.select(F.col("artist_name").alias("name")).distinct(), catalog
    ).checkpoint()

    named = artists.select("artist_id", F.col("name").alias("artist"))
    touched = songs.join(named, "artist_id").join(
        changed.withColumnRenamed("artist_name", "artist"), ["title", "artist"], "left_semi"
    ).checkpoint()
    pairs = touched.select("title", "artist", "artist_id").distinct()
    versions = _version_changes(touched, pairs, catalog).checkpoint()

    # Rows that a version has too many, and places for those that it lacks, are numbered per song.
    # Only versions whose number changed are windowed, not all rows of a song.
    song, version = ["title", "artist_id"], ["title", "artist_id", "year", "duration"]
    same = [F.col(f"touched.{c}").eqNullSafe(F.col(f"versions.{c}")) for c in version]
    surplus = (
        touched.alias("touched").join(versions.where("before > after").alias("versions"), same)
        .select("touched.song_id", *[f"touched.{c}" for c in version], "versions.after")
        .withColumn("copy", F.row_number().over(Window.partitionBy(*version).orderBy("song_id")))
        .where("copy > after")
        .select(*song, "song_id", F.row_number().over(Window.partitionBy(*song).orderBy("song_id")).alias("place"))
    )
    lacking = versions.where("after > before").select(
        *version, F.explode(F.sequence(F.col("before") + 1, F.col("after"))).alias("copy")
    )
    in_order = Window.partitionBy(*song).orderBy("year", "duration", "copy")
    lacking = lacking.select(*version, F.row_number().over(in_order).alias("place"), F.lit(True).alias("wanted"))
    moves = surplus.join(lacking, [*song, "place"], "full").checkpoint()

    dropped = moves.where("wanted is null").select("song_id")
    next_id = (songs.agg(F.max("song_id")).first()[0] or 0) + 1
    order = [F.col(c) for c in version]
    added = dense_keys(moves.where("song_id is null").select(*version), order, "song_id", next_id)
    rewritten = moves.where("song_id is not null and wanted").select(*SONGS.columns)

    # One row of each song stays in any case; its plays are those of the song.
    stays = touched.join(dropped, "song_id", "left_anti").groupBy(*song).agg(F.min("song_id").alias("stays"))
    new_ids = added.join(stays, song).select("stays", F.col("song_id").alias("new_id"))
    copies = plays.join(new_ids, plays["song_id"] == new_ids["stays"]).withColumn("song_id", F.col("new_id"))
    known = stays.join(versions.select(*song).distinct(), song, "left_semi")
    played = plays.join(known, plays["song_id"] == known["stays"]).groupBy("stays").agg(F.count(F.lit(1)).alias("plays"))
    report = versions.join(known, song).join(played, "stays", "left").select(
        "title", "artist", "year", "duration",
        F.col("before").alias("songs_before"), F.col("after").alias("songs_after"),
        *[(F.col(c) * F.coalesce("plays", F.lit(0))).alias(f"songplays_{c}") for c in ("before", "after")],
    ).checkpoint()

    changes = {
        ARTISTS: Change("artist_id", corrected, corrected),
        SONGS: Change("song_id", dropped.union(rewritten.select("song_id")), rewritten.unionByName(added)),
        SONGPLAYS: Change("song_id", dropped, copies),
    }
    if not changed.isEmpty():
        wh.change_together(changes, {STAGING_SONGS.name: catalog})
    return report.select(*REPORT)
