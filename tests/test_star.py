from datetime import datetime

from encore.plans import star
from tests.fixtures import catalog_df, events_df


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_artists(spark):
    got = rows(star.artists_dim(events_df(spark), catalog_df(spark)))
    assert got == [
        (1, "Gamma", None, None, None),
        (2, "Beta", "", None, None),
        (3, "Alpha", "Seattle", 47.0, -97.0),
    ]


def test_songs_all_versions(spark):
    ev, cat = events_df(spark), catalog_df(spark)
    got = rows(star.songs_dim(ev, cat, star.artists_dim(ev, cat)))
    assert got == [
        (1, "One", 2, None, None),
        (2, "One", 3, None, 210.0),
        (3, "One", 3, 2001, 200.0),
        (4, "Three", 1, None, None),
        (5, "Two", 2, 1999, 180.0),
    ]


def test_songs_longest(spark):
    ev, cat = events_df(spark), catalog_df(spark)
    got = rows(star.songs_dim(ev, cat, star.artists_dim(ev, cat), versions="longest"))
    assert got == [
        (1, "One", 2, None, None),
        (2, "One", 3, None, 210.0),
        (3, "Three", 1, None, None),
        (4, "Two", 2, 1999, 180.0),
    ]


def test_time(spark):
    got = rows(star.time_dim(events_df(spark)))
    assert got == [
        (datetime(2018, 11, 4, 0, 0, 0), 2018, 11, 4, 0, 44, 0),
        (datetime(2018, 11, 5, 12, 0, 0), 2018, 11, 5, 12, 45, 1),
        (datetime(2018, 12, 31, 23, 59, 59), 2018, 12, 31, 23, 1, 1),
    ]


def test_users_ties(spark):
    assert rows(star.users_dim(events_df(spark))) == [
        (1, "Ann", "Lee", "F", "paid"),
        (2, "Bo", "Kim", "M", "free"),
        (2, "Bo", "Kim", "M", "paid"),
    ]
    assert rows(star.users_dim(events_df(spark), ties="one")) == [
        (1, "Ann", "Lee", "F", "paid"),
        (2, "Bo", "Kim", "M", "paid"),
    ]


def test_songplays(spark):
    s = star.build_star(events_df(spark), catalog_df(spark))
    t0 = datetime(2018, 11, 4)
    t1 = datetime(2018, 11, 5, 12)
    t2 = datetime(2018, 12, 31, 23, 59, 59)
    assert rows(s.songplays) == sorted([
        (10, 0, t0, 3, 2, 1, "free", "Here", "UA"),
        (10, 0, t0, 3, 3, 1, "free", "Here", "UA"),
        (20, 0, t0, 2, 5, 2, "free", "Here", "UA"),
        (11, 0, t1, 1, 4, 1, "paid", "Here", "UA"),
        (21, 0, t2, 2, 5, 2, "free", "Here", "UA"),
        (21, 1, t2, 2, 1, 2, "paid", "Here", "UA"),
    ])


def test_songplays_longest(spark):
    s = star.build_star(events_df(spark), catalog_df(spark), versions="longest", ties="one")
    got = sorted((r.session_id, r.songplay_id, r.song_id) for r in s.songplays.collect())
    assert got == [(10, 0, 2), (11, 0, 3), (20, 0, 4), (21, 0, 4), (21, 1, 1)]


def test_longest_versions_give_one_fact_row_per_play(spark):
    import os

    from tests.conftest import data_dir

    for scale in ("sf0.01", "odd"):
        events = spark.read.parquet(os.path.join(data_dir(), scale, "listen_events.parquet"))
        catalog = spark.read.parquet(os.path.join(data_dir(), scale, "song_catalog.parquet"))
        s = star.build_star(events, catalog, versions="longest", ties="one")
        assert s.songplays.count() == star.play_events(events).count()
        users = s.users.groupBy("user_id").count()
        assert users.filter("count > 1").count() == 0


def test_star_has_no_orphans(spark):
    import os

    from encore.plans.checks import star_references
    from tests.conftest import data_dir

    events = spark.read.parquet(os.path.join(data_dir(), "sf0.01", "listen_events.parquet"))
    catalog = spark.read.parquet(os.path.join(data_dir(), "sf0.01", "song_catalog.parquet"))
    report = star_references(star.build_star(events, catalog)).collect()
    assert len(report) == 5
    assert all(r.orphan_rows == 0 for r in report)
