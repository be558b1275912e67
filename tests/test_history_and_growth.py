"""History, concurrency, matching, profiles and growth of the star against plain Python."""

import math
import os
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from encore.plans import growth, listening, profiles, star
from encore.tables import ARTISTS, SONGPLAYS, SONGS
from encore.warehouse import Warehouse
from tests.compare import assert_same
from tests.conftest import data_dir
from tests.fixtures import catalog_df, counted, events_df

EPOCH = datetime(1970, 1, 1)


@pytest.fixture(params=["sf0.001", "odd"])
def source(request):
    return os.path.join(data_dir(), request.param)


def plays(spark, source):
    events = spark.read.parquet(f"{source}/listen_events.parquet").collect()
    return [e for e in events if e.auth == "Logged In" and e.length is not None and e.length > 0]


def rows(df):
    return [tuple(r) for r in df.collect()]


def low(*values):
    """Sort key with NULL first and text in binary order."""
    return [(v is not None, v.encode() if isinstance(v, str) else v or 0) for v in values]


def test_users_history(spark, source):
    by_user = defaultdict(list)
    for e in plays(spark, source):
        if e.userId is not None:
            details = (e.firstName, e.lastName, e.gender, e.level)
            by_user[e.userId].append((low(e.ts, e.sessionId, e.itemInSession, *details), e.ts, details))
    want = []
    for user, log in by_user.items():
        log.sort(key=lambda r: r[0])
        runs = [r for i, r in enumerate(log) if i == 0 or r[2] != log[i - 1][2]]
        starts = [EPOCH + timedelta(seconds=int(r[1] / 1000)) for r in runs] + [None]
        want += [
            (user, i + 1, *r[2], starts[i], starts[i + 1], i + 1 == len(runs)) for i, r in enumerate(runs)
        ]
    assert_same(rows(star.run_dim_users_history(spark, source)), want, "users_history")


def test_peak_concurrent_plays(spark, source):
    changes, days = Counter(), set()
    for e in plays(spark, source):
        changes[e.ts] += 1
        changes[e.ts + math.ceil(e.length * 1000)] -= 1
        days.add(e.ts // 86_400_000)
    for d in days:
        changes[d * 86_400_000] += 0
    best, playing = {}, 0
    for at in sorted(changes):
        playing += changes[at]
        day = at // 86_400_000
        if day in days and (day not in best or playing > best[day][0]):
            best[day] = (playing, EPOCH + timedelta(milliseconds=at))
    want = [(date(1970, 1, 1) + timedelta(days=d), *v) for d, v in best.items()]
    assert_same(rows(listening.run_peak_concurrent_plays(spark, source)), want, "peak_concurrent_plays")


def test_only_seconds_that_may_hold_the_peak_are_looked_into(spark):
    # Ten plays of ten seconds start in one second, and one play in each of the next hundred minutes.
    starts = [5_000 + i for i in range(10)] + [60_000 * i for i in range(1, 101)]
    log = spark.createDataFrame([("Logged In", 10.0, ts) for ts in starts], "auth string, length double, ts long")
    changes = listening._changes(log.selectExpr("ts", "bigint(length * 1000) as ms"))
    assert rows(listening._busiest_seconds(changes)) == [(5_000, 0)]
    assert rows(listening.peak_concurrent_plays(log)) == [(date(1970, 1, 1), 10, EPOCH + timedelta(milliseconds=5_009))]


def test_profile_of_the_staging_tables(spark, source):
    got = {(r.table_name, r.column_name): r for r in profiles.run_profile_staging(spark, source).collect()}
    assert len(got) == 28
    for table, name in (("listen_events", "staging_events"), ("song_catalog", "staging_songs")):
        data = spark.read.parquet(f"{source}/{table}.parquet")
        held = data.collect()
        for field in data.schema:
            r = got[name, field.name]
            values = [v[field.name] for v in held if v[field.name] is not None]
            text = field.dataType.simpleString() == "string"
            assert (r.rows, r.nulls) == (len(held), len(held) - len(values))
            assert r.empty == values.count("")
            distinct = len(set(values))
            assert abs(r.distinct_values - distinct) <= max(1, 0.05 * distinct)
            assert r.max_bytes == (max((len(v.encode()) for v in values), default=None) if text else None)
            span = (None, None) if text or not values else (min(values), max(values))
            assert (r.min_value, r.max_value) == span


def test_missing_tables_are_created_once(spark, source):
    first = profiles.run_create_star_tables(spark, source).collect()
    assert sorted(rows(profiles.run_create_star_tables(spark, source))) == sorted(tuple(r) for r in first)
    by_name = {r.table_name: r for r in first}
    assert len(by_name) == 7 and by_name["users"].rows == 0
    assert by_name["staging_songs"].rows == spark.read.parquet(f"{source}/song_catalog.parquet").count()
    assert by_name["songs"].required == ["song_id", "title", "artist_id"]
    assert by_name["users"].widths == [None, 254, 254, 1, 4]
    assert by_name["time"].types[0] == "timestamp_ntz"


def test_a_batch_grows_the_star_without_renumbering(spark, source, scratch):
    events, songs = star.log_and_catalog(spark, source)
    wh = Warehouse(spark, scratch)
    cut = F.col("ts") < growth.BATCH_FROM_MS

    growth.append_plays(wh, events.filter(cut), songs, "old")
    old = {spec.name: Counter(rows(wh.read(spec))) for spec in (ARTISTS, SONGS, SONGPLAYS)}
    assert_same(old["artists"].elements(), rows(star.artists_dim(events.filter(cut), songs)), "artists")
    for _ in range(2):  # the second time adds nothing
        growth.append_plays(wh, events.filter(~cut), songs, "new")
        for spec in (ARTISTS, SONGS, SONGPLAYS):
            assert not old[spec.name] - Counter(rows(wh.read(spec)))

    def spelled_out(artists, titles, fact):
        artists = artists.select("artist_id", "name")
        titles = titles.select("song_id", "title", "year", "duration")
        return rows(fact.join(artists, "artist_id", "left").join(titles, "song_id", "left").drop("artist_id", "song_id"))

    whole = star.build_star(events, songs)
    assert_same(
        spelled_out(wh.read(ARTISTS), wh.read(SONGS), wh.read(SONGPLAYS)),
        spelled_out(whole.artists, whole.songs, whole.songplays),
        "songplays",
    )
    ids = [r.artist_id for r in wh.read(ARTISTS).collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_a_batch_is_read_for_its_names_and_for_its_plays(spark, scratch):
    plays = events_df(spark)
    nameless = plays.where("ts = 1541289600100").withColumns({"song": F.lit(None), "artist": F.lit(None)})
    events, reads = counted(plays.union(nameless).union(nameless))
    wh = Warehouse(spark, scratch)
    growth.append_plays(wh, events, catalog_df(spark), "first")
    assert reads.value == 2 * 10
    # The song by Alpha is in the catalog twice; a play without names has no ids, and its copy stays.
    ids = Counter((r.session_id, r.songplay_id, r.artist_id, r.song_id is None) for r in wh.read(SONGPLAYS).collect())
    assert ids == {
        (10, 0, 4, False): 2, (10, 0, None, True): 2, (20, 0, 3, False): 1, (11, 0, 2, False): 1,
        (21, 0, 3, False): 1, (21, 1, 3, False): 1,
    }


def test_listening_summary_holds_every_play_once(spark, capsys):
    play = ("Logged In", 1.5, 1_000, 7, 1, 0, "a song", "an artist", "free")
    schema = ("auth string, length double, ts long, userId int, sessionId int, itemInSession int, song string, "
              "artist string, level string")
    log = spark.createDataFrame([play, play, (*play[:4], None, 1, None, None, "paid")], schema)
    summary = listening.user_listening_summary(log)
    at = EPOCH + timedelta(seconds=1)
    assert rows(summary) == [(7, 3, 1, 2, 4.5, at, at, "free")]
    summary.explain()
    assert "Expand" not in capsys.readouterr().out
