"""Table specifications of the listening warehouse.

A ``TableSpec`` carries what a warehouse DDL would declare: column types, NOT NULL columns,
string widths in UTF-8 bytes, the declared key, foreign keys and the sort key used when the
table is written. Spark's Parquet tables enforce none of these, so ``encore.plans.quality``
checks them before every load.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Width of a plain text column, in UTF-8 bytes.
DEFAULT_WIDTH = 254


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True, eq=False)
class TableSpec:
    name: str
    schema: T.StructType
    not_null: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    references: tuple[ForeignKey, ...] = ()
    sort_key: tuple[str, ...] = ()
    # Whether loads check string widths (staging tables take text as delivered).
    check_widths: bool = True
    # Keys in one stored range of a table that is upserted by an integer key: a few hundred MB.
    bucket_width: int | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def width(self, column: str) -> int | None:
        """Byte limit of a string column, None for other types."""
        if not isinstance(self.schema[column].dataType, T.StringType):
            return None
        return self.widths.get(column, DEFAULT_WIDTH)

    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()

STAGING_EVENTS = TableSpec(
    name="staging_events",
    schema=_schema(
        ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I),
        ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S),
        ("page", S), ("registration", D), ("sessionId", I), ("song", S), ("status", I),
        ("ts", L), ("userAgent", S), ("userId", I),
    ),
    widths={"gender": 1, "level": 4},
    check_widths=False,
)

STAGING_SONGS = TableSpec(
    name="staging_songs",
    schema=_schema(
        ("artist_id", S), ("artist_latitude", D), ("artist_location", S),
        ("artist_longitude", D), ("artist_name", S), ("duration", D), ("num_songs", I),
        ("song_id", S), ("title", S), ("year", I),
    ),
    check_widths=False,
)

SONGPLAYS = TableSpec(
    name="songplays",
    schema=_schema(
        ("session_id", I), ("songplay_id", I), ("start_time", TS), ("artist_id", I),
        ("song_id", I), ("user_id", I), ("level", S), ("location", S), ("user_agent", S),
    ),
    not_null=("session_id", "songplay_id", "start_time", "artist_id", "song_id", "user_id",
              "level", "location", "user_agent"),
    widths={"level": 4},
    key=("session_id", "songplay_id"),
    references=(
        ForeignKey("start_time", "time", "start_time"),
        ForeignKey("user_id", "users", "user_id"),
        ForeignKey("artist_id", "artists", "artist_id"),
        ForeignKey("song_id", "songs", "song_id"),
    ),
    sort_key=("start_time",),
)

ARTISTS = TableSpec(
    name="artists",
    schema=_schema(("artist_id", I), ("name", S), ("location", S), ("latitude", D),
                   ("longitude", D)),
    not_null=("artist_id", "name"),
    key=("artist_id",),
    sort_key=("name",),
)

SONGS = TableSpec(
    name="songs",
    schema=_schema(("song_id", I), ("title", S), ("artist_id", I), ("year", I),
                   ("duration", D)),
    not_null=("song_id", "title", "artist_id"),
    key=("song_id",),
    references=(ForeignKey("artist_id", "artists", "artist_id"),),
    sort_key=("title", "year"),
)

TIME = TableSpec(
    name="time",
    schema=_schema(("start_time", TS), ("year", I), ("month", I), ("day", I), ("hour", I),
                   ("week", I), ("weekday", I)),
    not_null=("start_time", "year", "month", "day", "hour", "week", "weekday"),
    key=("start_time",),
    sort_key=("start_time",),
)

USERS = TableSpec(
    name="users",
    schema=_schema(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S),
                   ("level", S)),
    not_null=("user_id", "first_name", "last_name", "gender", "level"),
    widths={"gender": 1, "level": 4},
    key=("user_id",),
    sort_key=("last_name", "first_name", "gender", "level"),
    bucket_width=1_000_000,
)

# The five star tables in load order (dimensions before the fact that references them).
STAR = (ARTISTS, SONGS, TIME, USERS, SONGPLAYS)
STAGING = (STAGING_EVENTS, STAGING_SONGS)
ALL_TABLES = STAGING + STAR
SPECS = {spec.name: spec for spec in ALL_TABLES}

# Raw deliveries: one row per line of a JSON-lines log file, one row per catalog file.
LOG_LINES_SCHEMA = _schema(("path", S), ("line_no", I), ("line", S))
SONG_FILES_SCHEMA = _schema(("path", S), ("body", S))
