"""The listening star schema: four dimensions and the songplays fact.

Dimensions are driven by the event log and only enriched by the catalog: an artist or song
appears because someone played it. Log and catalog are matched on exact names and titles
(case, blanks and Unicode form matter); the star's ``artist_id`` and ``song_id`` are newly
generated gap-free integers.

The defaults keep the model's established semantics, surprises included:

* a song with *k* catalog rows gets *k* ``songs`` rows, and each of its plays *k* fact rows
  (``versions="longest"`` keeps one catalog row per song);
* a user with several plays in their last second gets one ``users`` row per play
  (``ties="one"`` keeps exactly one row per user).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import calendar_parts, epoch_ms_to_second, is_play
from encore.operators.keys import dense_keys
from encore.operators.latest import latest_one, latest_ties
from encore.operators.sequences import latest_before, previous_in_order
from encore.session import job_dir, read_table
from encore.tables import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from encore.warehouse import Warehouse

def play_rows(events: DataFrame) -> DataFrame:
    """Event-log rows that are plays, all columns kept."""
    return events.filter(is_play())


def play_events(events: DataFrame) -> DataFrame:
    """The shared play view: plays renamed, with their whole-second start time.

    Nothing is trimmed or deduplicated; repeated log rows stay repeated.
    """
    return play_rows(events).select(
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        epoch_ms_to_second("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "artist",
        "song",
        "length",
        "level",
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def played_songs(events: DataFrame) -> DataFrame:
    """The distinct (song, artist) names of the plays."""
    return play_rows(events).select("song", "artist").distinct()


def artist_rows(events: DataFrame, catalog: DataFrame, played: DataFrame | None = None) -> DataFrame:
    """One row per distinct artist name played, not numbered yet.

    Location, latitude and longitude are maxima taken separately over the catalog rows of the
    same name, so they may come from different rows; artists only in the catalog are absent.
    ``played``: the ``played_songs`` of the log, where they are at hand.
    """
    rows = play_rows(events) if played is None else played
    names = rows.select(F.col("artist").alias("name")).distinct()
    return with_artist_details(names, catalog)


def with_artist_details(names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct artist names (``name``) with the maxima that the catalog has for them."""
    details = catalog.groupBy("artist_name").agg(
        F.max("artist_location").alias("location"),
        F.max("artist_latitude").alias("latitude"),
        F.max("artist_longitude").alias("longitude"),
    )
    return names.join(details, names["name"] == details["artist_name"], "left").select(
        "name", "location", "latitude", "longitude"
    )


def artist_order() -> list:
    """Id order of the artists dimension: name descending in binary order, a NULL name first."""
    return [F.col("name").desc_nulls_first()]


def artists_dim(events: DataFrame, catalog: DataFrame, played: DataFrame | None = None) -> DataFrame:
    """``artist_rows`` with ``artist_id`` numbering them 1..n in ``artist_order``."""
    return dense_keys(artist_rows(events, catalog, played), artist_order(), "artist_id")


def _catalog_versions(catalog: DataFrame, versions: str) -> DataFrame:
    rows = catalog.select(
        F.col("title").alias("c_title"),
        F.col("artist_name").alias("c_artist"),
        F.nullif(F.col("year"), F.lit(0)).alias("year"),
        "duration",
    )
    if versions == "all":
        return rows
    if versions == "longest":
        # Greatest duration, then greatest year; NULL compares lowest inside a struct.
        return latest_one(rows, ["c_title", "c_artist"], order=["duration", "year"], carry=[])
    raise ValueError(f"versions must be 'all' or 'longest', not {versions!r}")


def song_order() -> list:
    """Id order of the songs dimension: title, artist_id, duration and year descending."""
    return [
        F.col("title").asc_nulls_last(),
        F.col("artist_id").asc_nulls_last(),
        F.col("duration").desc_nulls_last(),
        F.col("year").desc_nulls_last(),
    ]


def song_rows(
    events: DataFrame, catalog: DataFrame, artists: DataFrame, versions: str = "all",
    played: DataFrame | None = None,
) -> DataFrame:
    """One row per played (title, artist) and matching catalog row, not numbered yet.

    A pair without a catalog match gives one row with NULL year and duration; year 0 is read
    as unknown.
    """
    pairs = (played_songs(events) if played is None else played).withColumnRenamed("song", "title")
    ids = artists.select("name", "artist_id")
    pairs = pairs.join(ids, pairs["artist"] == ids["name"], "left").select(
        "title", "artist", "artist_id"
    )
    return with_song_versions(pairs, catalog, versions)


def with_song_versions(pairs: DataFrame, catalog: DataFrame, versions: str = "all") -> DataFrame:
    """Distinct (title, artist, artist_id) with the year and duration of each matching catalog row."""
    cat = _catalog_versions(catalog, versions)
    return pairs.join(
        cat, (pairs["title"] == cat["c_title"]) & (pairs["artist"] == cat["c_artist"]), "left"
    ).select("title", "artist_id", "year", "duration")


def songs_dim(
    events: DataFrame, catalog: DataFrame, artists: DataFrame, versions: str = "all",
    played: DataFrame | None = None,
) -> DataFrame:
    """``song_rows`` with ``song_id`` numbering them 1..n in ``song_order``, NULLs last."""
    return dense_keys(song_rows(events, catalog, artists, versions, played), song_order(), "song_id")


def time_dim(events: DataFrame) -> DataFrame:
    """One row per distinct second that has a play, with its calendar fields."""
    seconds = play_rows(events).select(epoch_ms_to_second("ts").alias("start_time")).distinct()
    return seconds.select("start_time", *calendar_parts("start_time"))


USER_DETAILS = ["first_name", "last_name", "gender", "level"]


def _user_plays(events: DataFrame) -> DataFrame:
    return play_rows(events).filter(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        "ts",
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        epoch_ms_to_second("ts").alias("start_time"),
    )


def users_dim(events: DataFrame, ties: str = "all") -> DataFrame:
    """Each listener's details as on their latest play.

    ``ties="all"``: one row per play in the user's last play *second* (milliseconds ignored),
    so a user can repeat. ``ties="one"``: exactly one row per user, from the play with the
    greatest (ts, sessionId, itemInSession).
    """
    plays = _user_plays(events)
    if ties == "all":
        return latest_ties(plays, ["user_id"], "start_time").select("user_id", *USER_DETAILS)
    if ties == "one":
        return latest_one(
            plays, ["user_id"], order=["ts", "session_id", "item_in_session"], carry=USER_DETAILS
        ).select("user_id", *USER_DETAILS)
    raise ValueError(f"ties must be 'all' or 'one', not {ties!r}")


def users_history(events: DataFrame) -> DataFrame:
    """Each listener's details with the time span in which they held.

    A version is a run of consecutive plays with equal details, in the order of ts, session,
    position and details. ``valid_to`` is the start of the next version, NULL for the current
    one. Runs are found per (listener, hour), so only the changes of a listener meet in one task.
    """
    order = ["ts", "session_id", "item_in_session", *USER_DETAILS]
    plays = _user_plays(events).withColumn("hour", F.floor(F.col("ts") / F.lit(3_600_000)))
    before = previous_in_order(plays, ["user_id"], order, "hour", ["ts", *USER_DETAILS])
    differs = F.col("prev_ts").isNull()
    for c in USER_DETAILS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    in_order = Window.partitionBy("user_id").orderBy(*order)
    next_start = F.lead("start_time").over(in_order)
    return before.filter(differs).select(
        "user_id",
        F.row_number().over(in_order).alias("version"),
        *USER_DETAILS,
        F.col("start_time").alias("valid_from"),
        next_start.alias("valid_to"),
        next_start.isNull().alias("is_current"),
    )


def songplays_with_history(events: DataFrame, history: DataFrame) -> DataFrame:
    """Every play with the version of its listener's details (see ``users_history``) that held at its
    start. A play without a listener has none."""
    plays = play_events(events).select(
        "session_id", F.col("item_in_session").alias("songplay_id"), "start_time", "user_id"
    )
    return latest_before(
        plays, history, "user_id", "start_time", "valid_from", ["version"], ["version", *USER_DETAILS],
        lambda time: F.date_trunc("hour", time),
    )


def songplays_fact(
    events: DataFrame, artists: DataFrame, songs: DataFrame, played: DataFrame | None = None
) -> DataFrame:
    """Every play with the generated artist and song ids.

    The lookups run on the distinct (song, artist) pairs first, which gives a small mapping
    pair -> (artist_id, song_id); the plays are then shuffled once, on both names, to join it. The
    mapping is hashed, so the plays needn't be sorted by their names.
    A play whose artist has no id gets NULL ids; a song with several ``songs`` rows gives
    several fact rows with the same (session_id, songplay_id).
    """
    plays = play_events(events)
    pairs = (played_songs(events) if played is None else played).select(
        F.col("song").alias("m_song"), F.col("artist").alias("m_artist")
    )
    ids = artists.select("name", "artist_id")
    keyed = pairs.join(ids, pairs["m_artist"] == ids["name"], "left")
    song_ids = songs.select(
        F.col("title").alias("s_title"), F.col("artist_id").alias("s_artist_id"), "song_id"
    )
    mapping = keyed.join(
        song_ids,
        (keyed["m_song"] == song_ids["s_title"]) & (keyed["artist_id"] == song_ids["s_artist_id"]),
        "left",
    ).select("m_song", "m_artist", "artist_id", "song_id")
    joined = plays.join(
        mapping.hint("shuffle_hash"),
        plays["song"].eqNullSafe(mapping["m_song"]) & plays["artist"].eqNullSafe(mapping["m_artist"]),
        "left",
    )
    return joined.select(
        "session_id",
        F.col("item_in_session").alias("songplay_id"),
        "start_time",
        "artist_id",
        "song_id",
        "user_id",
        "level",
        "location",
        "user_agent",
    )


@dataclass
class Star:
    artists: DataFrame
    songs: DataFrame
    time: DataFrame
    users: DataFrame
    songplays: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "artists": self.artists,
            "songs": self.songs,
            "time": self.time,
            "users": self.users,
            "songplays": self.songplays,
        }


def build_star(
    events: DataFrame, catalog: DataFrame, versions: str = "all", ties: str = "all"
) -> Star:
    """All five star tables from a staged log and catalog. Ids are fixed once (checkpointed)
    and shared by the dimensions and the fact, and so are the names of the played songs."""
    played = played_songs(events).checkpoint()
    artists = artists_dim(events, catalog, played)
    songs = songs_dim(events, catalog, artists, versions, played)
    return Star(
        artists=artists,
        songs=songs,
        time=time_dim(events),
        users=users_dim(events, ties),
        songplays=songplays_fact(events, artists, songs, played),
    )


def log_and_catalog(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The staged log (``listen_events``) and catalog (``song_catalog``) of a folder."""
    return read_table(spark, source_dir, "listen_events"), read_table(
        spark, source_dir, "song_catalog"
    )


# Runnable jobs over a folder of staged tables -------------------------------------------


def run_play_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return play_events(read_table(spark, source_dir, "listen_events"))


def load_and_return(spark: SparkSession, job: str, source_dir: str, spec, rows: DataFrame) -> DataFrame:
    """Replace the job's ``spec`` table with ``rows`` (validated first: NULLs in NOT NULL
    columns or over-wide text reject the load and keep the old rows) and return the rows as
    built, read back from the written batch."""
    wh = Warehouse(spark, job_dir(spark, job, source_dir))
    return wh.load(spec, rows, "replace").batch


def run_dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = time_dim(read_table(spark, source_dir, "listen_events"))
    return load_and_return(spark, "dim_time", source_dir, TIME, rows)


def run_dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = users_dim(read_table(spark, source_dir, "listen_events"), ties="all")
    return load_and_return(spark, "dim_users", source_dir, USERS, rows)


def run_dim_users_one(spark: SparkSession, source_dir: str) -> DataFrame:
    return users_dim(read_table(spark, source_dir, "listen_events"), ties="one")


def run_dim_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    events, catalog = log_and_catalog(spark, source_dir)
    return load_and_return(spark, "dim_artists", source_dir, ARTISTS, artists_dim(events, catalog))


def run_dim_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    events, catalog = log_and_catalog(spark, source_dir)
    rows = songs_dim(events, catalog, artists_dim(events, catalog), "all")
    return load_and_return(spark, "dim_songs", source_dir, SONGS, rows)


def run_dim_songs_longest(spark: SparkSession, source_dir: str) -> DataFrame:
    events, catalog = log_and_catalog(spark, source_dir)
    return songs_dim(events, catalog, artists_dim(events, catalog), "longest")


def run_dim_users_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the users dimension with history as ``users_history``."""
    wh = Warehouse(spark, job_dir(spark, "dim_users_history", source_dir))
    return wh.write_table("users_history", users_history(read_table(spark, source_dir, "listen_events")))


def run_songplays_with_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the users dimension with history, and link every play to the details valid at its time."""
    events = read_table(spark, source_dir, "listen_events")
    return songplays_with_history(events, run_dim_users_history(spark, source_dir))


def run_fact_songplays(spark: SparkSession, source_dir: str) -> DataFrame:
    events, catalog = log_and_catalog(spark, source_dir)
    rows = build_star(events, catalog).songplays
    return load_and_return(spark, "fact_songplays", source_dir, SONGPLAYS, rows)


def run_fact_songplays_longest(spark: SparkSession, source_dir: str) -> DataFrame:
    events, catalog = log_and_catalog(spark, source_dir)
    return build_star(events, catalog, versions="longest").songplays


def star_artist_daily(artists: DataFrame, time: DataFrame, songplays: DataFrame) -> DataFrame:
    """Plays per artist name and calendar date, from the fact joined to artists and time."""
    fact = songplays.filter(F.col("artist_id").isNotNull())
    joined = fact.join(artists, "artist_id").join(time, "start_time")
    return joined.groupBy(
        F.col("name").alias("artist_name"),
        F.make_date("year", "month", "day").alias("day"),
    ).agg(F.count(F.lit(1)).alias("plays"))


def run_star_artist_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    events, catalog = log_and_catalog(spark, source_dir)
    artists = artists_dim(events, catalog)
    songs = songs_dim(events, catalog, artists, "longest")
    return star_artist_daily(artists, time_dim(events), songplays_fact(events, artists, songs))
