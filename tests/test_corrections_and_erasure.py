"""Catalog corrections against a star built anew, and the erasure of listeners against plain Python."""

import json
import os
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from encore.plans import corrections, erasure
from encore.plans.staging import stage_log
from encore.plans.star import build_star, log_and_catalog
from encore.tables import ARTISTS, SONGPLAYS, SONGS, STAGING_EVENTS, STAGING_SONGS, STAR, USERS
from encore.warehouse import Warehouse
from tests.conftest import data_dir

TABLES = [ARTISTS, SONGS, SONGPLAYS]


@pytest.fixture(params=["sf0.001", "odd"])
def source(request):
    return os.path.join(data_dir(), request.param)


def load(wh, events, catalog):
    tables = build_star(events, catalog).tables() | {"staging_songs": catalog}
    specs = [*STAR, STAGING_SONGS]
    wh.replace_together({replace(s, not_null=(), check_widths=False): tables[s.name] for s in specs})


def meaning(tables):
    """The rows of the three tables with ids replaced by what they stand for."""
    artists = {r.artist_id: r for r in tables["artists"].collect()}
    songs = {r.song_id: r for r in tables["songs"].collect()}
    name = lambda i: i and artists[i].name
    song = lambda i: i and (songs[i].title, name(songs[i].artist_id), songs[i].year, songs[i].duration)
    plays = Counter(
        (r.session_id, r.songplay_id, r.start_time, name(r.artist_id), song(r.song_id), r.user_id, r.location)
        for r in tables["songplays"].collect()
    )
    return Counter(tuple(r)[1:] for r in artists.values()), Counter(song(i) for i in songs), plays


def test_corrected_catalog_equals_a_new_star(spark, source, scratch):
    events, catalog = log_and_catalog(spark, source)
    lot = F.pmod(F.xxhash64("song_id"), F.lit(5))
    # Songs that come, go, get another year, another place or a second copy.
    old = catalog.where(lot != 0).withColumn("year", F.when(lot == 1, 0).otherwise(F.col("year")))
    new = catalog.where(lot != 2).withColumn("artist_latitude", F.when(lot == 3, 1.5).otherwise(F.col("artist_latitude")))
    new = new.union(new.where(lot == 4))
    wh = Warehouse(spark, scratch)
    load(wh, events, old)
    before = wh.read_together(TABLES)
    _, songs_before, plays_before = meaning(before)
    report = corrections.update_catalog(wh, new).collect()

    after = wh.read_together(TABLES)
    fresh = Warehouse(spark, f"{scratch}/fresh")
    load(fresh, events, new)
    assert meaning(after) == meaning(fresh.read_together(TABLES))

    _, songs_after, plays_after = meaning(after)
    refers = [Counter(), Counter()]
    for count, plays in zip(refers, (plays_before, plays_after)):
        for play, n in plays.items():
            count[play[4]] += n
    changed = {s for s in songs_before | songs_after if songs_before[s] != songs_after[s]}
    assert changed and Counter(map(tuple, report)) == Counter(
        (*s, songs_before[s], songs_after[s], refers[0][s], refers[1][s]) for s in changed
    )
    # Songs without a changed version keep their ids.
    touched = {s[:2] for s in changed}
    named = {r.artist_id: r.name for r in before["artists"].collect()}
    old_ids, new_ids = (
        {tuple(r) for r in t["songs"].collect() if (r.title, named.get(r.artist_id)) not in touched} for t in (before, after)
    )
    assert old_ids == new_ids

    versions = wh.folders_in_use(["artists", "songs", "songplays", "staging_songs"])
    assert corrections.update_catalog(wh, new).count() == 0
    assert wh.folders_in_use(["artists", "songs", "songplays", "staging_songs"]) == versions


def test_cancelled_listeners_are_erased_for_good(spark, source):
    report = {r.table_name: (r.rows_before, r.rows_after) for r in erasure.run_erase_listeners(spark, source).collect()}
    lines = spark.read.parquet(f"{source}/log_files.parquet").count()
    assert report["log_files"][0] == lines
    assert set(report) == {"log_files", "staging_events", "users", "songplays"}
    assert all(after <= before for before, after in report.values())


def test_erasure_of_made_up_lines(spark, scratch):
    def line(user, page="NextSong", **other):
        event = {f.name: None for f in STAGING_EVENTS.schema.fields} | {
            "userId": user, "page": page, "auth": "Logged In", "length": 9.5, "ts": 1_608_000_000_000,
            "sessionId": 1, "itemInSession": 1, "song": "s", "artist": "a", "level": "free",
        }
        return json.dumps(event | other)

    # Made up for this test: listener 1 cancels, listener 2 only visits the page.
    texts = [line(1), line("1", "Cancellation Confirmation"), line(2), line(2, "Cancel"), line(None), "", "{broken", line(1)]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "path string, line_no int, line string")
    wh = Warehouse(spark, scratch)
    events = stage_log(wh, lines)
    load(wh, events, spark.createDataFrame([], STAGING_SONGS.schema))
    report = {r[0]: (r[1], r[2]) for r in erasure.erase_listeners(wh, lines).collect()}
    assert report == {"log_files": (8, 4), "staging_events": (6, 3), "users": (5, 2), "songplays": (6, 3)}
    left = wh.read_table("log_files")
    assert sorted(r.line_no for r in left.collect()) == [2, 3, 4, 5]
    assert wh.read_table("staging_events_quarantine").count() == 0
    assert {r.user_id for r in wh.read(USERS).collect()} == {2}

    staged = Counter(map(tuple, wh.read(STAGING_EVENTS).collect()))
    assert staged == Counter(map(tuple, stage_log(Warehouse(spark, f"{scratch}/again"), left).collect()))
    assert all(r.rows_before == r.rows_after for r in erasure.erase_listeners(wh, left).collect())


def test_erasure_parses_each_line_once(spark, scratch, capsys):
    class Watched(Warehouse):
        def write_aside(self, name, df, partition_by=None):
            df.explain()
            return super().write_aside(name, df, partition_by)

    # Made up for this test: one listener, who cancels.
    line = json.dumps({"userId": 1, "page": "Cancellation Confirmation"})
    lines = spark.createDataFrame([("f", 1, line)], "path string, line_no int, line string")
    wh = Watched(spark, scratch)
    capsys.readouterr()
    assert {tuple(r) for r in erasure.erase_listeners(wh, lines).collect()} >= {("log_files", 1, 0)}
    plans = capsys.readouterr().out
    # The parser appends this text to a line.
    assert plans.count('end-of-record\\u0001"]') == 1
