"""The hand-worked micro-fixture: eight log events and four catalog rows.

All rows are invented for the tests.
"""

from encore.tables import STAGING_EVENTS, STAGING_SONGS

_EVENT_COLS = ["auth", "length", "ts", "userId", "firstName", "lastName", "gender", "level",
               "sessionId", "itemInSession", "artist", "song"]
_EVENTS = [
    ("Logged In", 200.0, 1541289600100, 1, "Ann", "Lee", "F", "free", 10, 0, "Alpha", "One"),
    ("Logged In", 180.0, 1541289600999, 2, "Bo", "Kim", "M", "free", 20, 0, "Beta", "Two"),
    ("Logged In", 150.0, 1541419200000, 1, "Ann", "Lee", "F", "paid", 11, 0, "Gamma", "Three"),
    ("Logged In", 180.0, 1546300799001, 2, "Bo", "Kim", "M", "free", 21, 0, "Beta", "Two"),
    ("Logged In", 90.0, 1546300799900, 2, "Bo", "Kim", "M", "paid", 21, 1, "Beta", "One"),
    ("Logged Out", 100.0, 1541419200000, None, None, None, None, "free", 30, 0, "Delta", "Four"),
    ("Logged In", None, 1546300799000, 1, "Ann", "Lee", "F", "free", 12, 0, None, None),
    ("Logged In", 0.0, 1546300799000, 3, "Cy", "Roe", "M", "free", 40, 0, "Delta", "Four"),
]

_SONGS = [
    # song_id, artist_id, artist_name, title, year, duration, location, lat, lon
    ("s1", "a1", "Alpha", "One", 2001, 200.0, "Austin", 30.0, -97.0),
    ("s2", "a1", "Alpha", "One", 0, 210.0, "Seattle", 47.0, -122.0),
    ("s3", "a2", "Beta", "Two", 1999, 180.0, "", None, None),
    ("s4", "a3", "Omega", "Five", 2010, 120.0, "Oslo", 59.0, 10.0),
]


def events_df(spark):
    rows = []
    for r in _EVENTS:
        d = dict(zip(_EVENT_COLS, r))
        d.update(location="Here", userAgent="UA", method="PUT", page="Play", status=200,
                 registration=1540919166796.0)
        rows.append(tuple(d[c] for c in STAGING_EVENTS.columns))
    return spark.createDataFrame(rows, STAGING_EVENTS.schema)


def catalog_df(spark):
    rows = []
    for sid, aid, name, title, year, dur, loc, lat, lon in _SONGS:
        d = dict(song_id=sid, artist_id=aid, artist_name=name, title=title, year=year,
                 duration=dur, artist_location=loc, artist_latitude=lat,
                 artist_longitude=lon, num_songs=1)
        rows.append(tuple(d[c] for c in STAGING_SONGS.columns))
    return spark.createDataFrame(rows, STAGING_SONGS.schema)


def counted(rows):
    """``rows``, and an accumulator of how many of them have been read, all readings together."""
    reads = rows.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema), reads
