"""Growing the star by batches of new plays, without renumbering what it holds.

A full rebuild numbers artists and songs anew. Here ids once given stay: artists and songs first
played in a batch are numbered on from the greatest id, and the batch's plays are appended.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.keys import dense_keys
from encore.plans.star import (
    artist_order,
    artist_rows,
    log_and_catalog,
    played_songs,
    song_order,
    song_rows,
    songplays_fact,
)
from encore.session import run_dir
from encore.tables import ARTISTS, SONGPLAYS, SONGS
from encore.warehouse import Warehouse

# 2020-12-21 00:00 UTC in epoch milliseconds: where the batch of new plays begins.
BATCH_FROM_MS = 1_608_508_800_000


def _unseen(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose ``keys`` the table lacks; NULL equals NULL."""
    seen = table.select(*[F.col(k).alias(f"seen_{k}") for k in keys]).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"seen_{k}")) for k in keys]
    return rows.join(seen, same, "left_anti")


def append_plays(wh: Warehouse, events: DataFrame, catalog: DataFrame, batch_id: str) -> None:
    """Add a batch of the log to the artists, songs and songplays tables.

    Tables that don't exist yet are started, so the first batch builds the star. Every play
    counts: NULLs and wide texts don't reject the batch. A batch loaded before, whole or in part,
    adds only what is missing.
    """

    def append(spec, rows: DataFrame) -> None:
        wh.load(replace(spec, not_null=(), check_widths=False), rows, "append", batch_id=batch_id)

    def next_id(table: DataFrame, column: str) -> int:
        return (table.agg(F.max(column)).first()[0] or 0) + 1

    # Artists, songs and plays all look up these names; stored once, they don't scan the log for them again.
    played = played_songs(events).checkpoint()
    artists = wh.read(ARTISTS)
    new = _unseen(artist_rows(events, catalog, played), artists, ["name"])
    append(ARTISTS, dense_keys(new, artist_order(), "artist_id", next_id(artists, "artist_id")))
    artists, songs = wh.read(ARTISTS), wh.read(SONGS)
    new = _unseen(song_rows(events, catalog, artists, played=played), songs, ["title", "artist_id"])
    append(SONGS, dense_keys(new, song_order(), "song_id", next_id(songs, "song_id")))
    append(SONGPLAYS, songplays_fact(events, artists, wh.read(SONGS), played))


def run_append_star_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star from the plays before ``BATCH_FROM_MS``, add the others as a batch, and
    return the songplays."""
    events, catalog = log_and_catalog(spark, source_dir)
    wh = Warehouse(spark, run_dir(spark, "append_star_batch", source_dir))
    append_plays(wh, events.filter(F.col("ts") < BATCH_FROM_MS), catalog, "before")
    append_plays(wh, events.filter(F.col("ts") >= BATCH_FROM_MS), catalog, "after")
    return wh.read(SONGPLAYS)
