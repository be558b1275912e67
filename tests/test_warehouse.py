"""Versions of tables: several switched at once, key ranges rewritten alone, small appends merged.

All rows are made up for the tests.
"""

import glob
import os
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from encore import warehouse
from encore.plans.loads import publish_star
from encore.plans.star import Star
from encore.tables import ARTISTS, SONGS, STAR, TIME, USERS
from encore.warehouse import Warehouse


def star_of(spark, number, first_name="ann"):
    """A star of one play whose ids all tell which build it comes from."""
    start = "TIMESTAMP_NTZ '2021-01-01 00:00:00' start_time"
    return Star(
        artists=spark.createDataFrame([(number, "x", None, None, None)], ARTISTS.schema),
        songs=spark.createDataFrame([(number, "x", number, None, None)], SONGS.schema),
        time=spark.sql(f"SELECT {start}, 2021 year, 1 month, 1 day, 0 hour, 53 week, 5 weekday"),
        users=spark.createDataFrame([(number, first_name, "lee", "F", "free")], USERS.schema),
        songplays=spark.sql(
            f"SELECT 1 session_id, 1 songplay_id, {start}, {number} artist_id, {number} song_id, "
            f"{number} user_id, 'free' level, 'x' location, 'x' user_agent"
        ),
    )


def ids(tables):
    """The builds that a reader's tables come from."""
    return {tables[name].first()[column] for name, column in
            (("artists", "artist_id"), ("songs", "song_id"), ("users", "user_id"), ("songplays", "artist_id"))}


def test_readers_never_see_tables_of_two_refreshes(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    publish_star(wh, star_of(spark, 1), "one")
    before = wh.read_together(STAR)
    assert ids(before) == {1}

    # A rejected table keeps all five.
    results = publish_star(wh, star_of(spark, 2, first_name=None), "two")
    assert results["users"].violations and not any(r.loaded for r in results.values())
    assert ids(wh.read_together(STAR)) == {1}

    # So does a refresh that dies at any of its writes.
    write = Warehouse.write_aside
    for survives in range(5):
        left = iter([True] * survives)

        def dies(self, *args, left=left):
            if not next(left, False):
                raise OSError("the folder can't be written")
            return write(self, *args)

        monkeypatch.setattr(Warehouse, "write_aside", dies)
        with pytest.raises(OSError):
            publish_star(wh, star_of(spark, 3), "three")
        assert ids(wh.read_together(STAR)) == {1}
    monkeypatch.setattr(Warehouse, "write_aside", write)

    assert all(r.loaded for r in publish_star(wh, star_of(spark, 4), "four").values())
    assert ids(wh.read_together(STAR)) == {4}
    assert ids(before) == {1}  # a reader that began earlier goes on with its own version
    assert set(wh.batches_of(STAR).values()) == {"four"}


def users(spark, numbers, name="ann"):
    return spark.range(1).select(F.explode(F.array(*map(F.lit, numbers))).alias("user_id")).select(
        "user_id", F.lit(name).alias("first_name"), F.lit("lee").alias("last_name"), F.lit("F").alias("gender"), F.lit("free").alias("level")
    )


def test_an_upsert_rewrites_only_the_key_ranges_it_touches(spark, scratch):
    wh, spec = Warehouse(spark, scratch), replace(USERS, bucket_width=10)
    wh.load(spec, users(spark, range(200)))
    old = set(wh._newest("users")["users"].folders)
    assert len(old) == 20
    batch = users(spark, [41, 42, 43, 205], "bo")
    wh.load(spec, batch, "upsert", batch_id="b")
    new = set(wh._newest("users")["users"].folders)
    assert len(old & new) == 19 and len(new) == 21
    names = {r.user_id: r.first_name for r in wh.read(spec).collect()}
    assert names == {n: "bo" if n in (41, 42, 43, 205) else "ann" for n in [*range(200), 205]}
    assert not wh.load(spec, batch, "upsert", batch_id="b").loaded  # replayed
    wh.load(spec, batch, "upsert")  # and sent again
    assert wh.read(spec).count() == 201
    # By another column every range may be concerned.
    wh.load(spec, users(spark, [7], "ann"), "upsert", key=["first_name"])
    assert sorted(r.user_id for r in wh.read(spec).collect()) == [7, 41, 42, 43, 205]


def test_many_small_appends_leave_few_sorted_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(warehouse, "RUNS", 3)
    wh, spec = Warehouse(spark, scratch), replace(TIME, sort_key=("start_time",), not_null=())
    rows = spark.range(60).select(
        (F.lit("2021-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("id").cast("int"))).alias("start_time"),
        *[F.lit(1).alias(c) for c in spec.columns[1:]], "id",
    )
    for at in range(7):
        wh.load(spec, rows.where(F.col("id") == at).drop("id"), "append")
    assert wh.read(spec).count() == 7 == wh.read(spec).distinct().count()
    newest = wh._newest("time")["time"]
    assert newest.sizes == [6, 1] and len(newest.folders) == 2


def test_a_thousand_appends_leave_few_files():
    rng = random.Random(17)
    for size in (lambda: 1, lambda: rng.choice([1, 1, 1, 50, 1000])):
        sizes, appended, rewritten = [], 0, 0
        for _ in range(1000):
            sizes.append(size())
            appended += sizes[-1]
            runs = warehouse.runs_to_merge(sizes)
            if runs:
                sizes[-runs:] = [sum(sizes[-runs:])]
                rewritten += sizes[-1]
            assert len(sizes) <= 25
        assert sum(sizes) == appended and rewritten < 10 * appended


def test_an_unreadable_version_stops_a_load(spark, scratch):
    """Otherwise the next append would publish its own rows alone."""
    wh = Warehouse(spark, scratch)
    wh.load(USERS, users(spark, [1]))
    for path in glob.glob(os.path.join(scratch, "_versions", "log", "*.parquet")):
        with open(path, "wb") as file:
            file.write(b"not a Parquet file")
        os.remove(os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc"))
    with pytest.raises(Exception) as error:
        wh.load(USERS, users(spark, [2]), "append")
    assert "PATH_NOT_FOUND" not in str(error.value)
