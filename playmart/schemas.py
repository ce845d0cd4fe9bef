"""Table specifications of the warehouse.

One declarative spec per table drives the DDL, the typed loads, the
not-null checks, the key audit and the physical layout.  Column order is
the storage order; ``required`` lists the columns declared NOT NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    key: str | None = None
    identity: str | None = None
    sort_key: str | None = None
    bucket_key: str | None = None
    small: bool = False
    layer: str = "star"
    extra: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl_columns(self) -> str:
        parts = []
        for f in self.schema.fields:
            parts.append(f"`{f.name}` {f.dataType.simpleString()}")
        return ", ".join(parts)


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


STRING = T.StringType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
SHORT = T.ShortType()
TS_NTZ = T.TimestampNTZType()

# Columns of a loaded log record, in the order the JSON path mapping feeds them.
LOG_FIELDS: list[tuple[str, T.DataType]] = [
    ("artist", STRING),
    ("auth", STRING),
    ("firstName", STRING),
    ("gender", STRING),
    ("itemInSession", LONG),
    ("lastName", STRING),
    ("length", DOUBLE),
    ("level", STRING),
    ("location", STRING),
    ("method", STRING),
    ("page", STRING),
    ("registration", LONG),
    ("sessionId", LONG),
    ("song", STRING),
    ("status", SHORT),
    ("ts", LONG),
    ("userAgent", STRING),
    ("userId", STRING),
]

# Columns of a loaded catalog record; JSON keys carry the same names.
SONG_FIELDS: list[tuple[str, T.DataType]] = [
    ("num_songs", LONG),
    ("artist_id", STRING),
    ("artist_latitude", DOUBLE),
    ("artist_longitude", DOUBLE),
    ("artist_location", STRING),
    ("artist_name", STRING),
    ("song_id", STRING),
    ("title", STRING),
    ("duration", DOUBLE),
    ("year", SHORT),
]

STAGING_EVENTS = TableSpec(
    name="staging_events",
    schema=_struct([("event_id", LONG)] + LOG_FIELDS),
    required=("event_id", "sessionId", "userId"),
    key="event_id",
    identity="event_id",
    layer="staging",
)

STAGING_SONGS = TableSpec(
    name="staging_songs",
    schema=_struct(SONG_FIELDS),
    required=("artist_id", "song_id"),
    layer="staging",
)

SONGPLAY = TableSpec(
    name="songplay",
    schema=_struct(
        [
            ("songplay_id", LONG),
            ("start_time", TS_NTZ),
            ("user_id", STRING),
            ("level", STRING),
            ("song_id", STRING),
            ("artist_id", STRING),
            ("session_id", STRING),
            ("location", STRING),
            ("user_agent", STRING),
        ]
    ),
    required=("songplay_id", "start_time", "user_id", "song_id", "artist_id", "session_id"),
    key="songplay_id",
    identity="songplay_id",
    sort_key="songplay_id",
    bucket_key="song_id",
)

USERS = TableSpec(
    name="users",
    schema=_struct(
        [
            ("user_id", STRING),
            ("first_name", STRING),
            ("last_name", STRING),
            ("gender", STRING),
            ("level", STRING),
        ]
    ),
    required=("user_id",),
    key="user_id",
    sort_key="user_id",
    small=True,
)

SONGS = TableSpec(
    name="songs",
    schema=_struct(
        [
            ("song_id", STRING),
            ("title", STRING),
            ("artist_id", STRING),
            ("year", SHORT),
            ("duration", DOUBLE),
        ]
    ),
    required=("song_id", "artist_id"),
    key="song_id",
    sort_key="song_id",
    bucket_key="song_id",
)

ARTISTS = TableSpec(
    name="artists",
    schema=_struct(
        [
            ("artist_id", STRING),
            ("name", STRING),
            ("location", STRING),
            ("latitude", DOUBLE),
            ("longitude", DOUBLE),
        ]
    ),
    required=("artist_id",),
    key="artist_id",
    sort_key="artist_id",
    small=True,
)

TIMES = TableSpec(
    name="times",
    schema=_struct(
        [
            ("start_time", TS_NTZ),
            ("hour", SHORT),
            ("day", SHORT),
            ("week", SHORT),
            ("month", SHORT),
            ("year", SHORT),
            ("weekday", SHORT),
        ]
    ),
    required=("start_time", "hour", "day", "week", "month", "year", "weekday"),
    key="start_time",
    sort_key="start_time",
    small=True,
)

# Lines that a tolerant load set aside, with where they came from and why.
QUARANTINE = TableSpec(
    name="quarantine",
    schema=_struct(
        [
            ("table", STRING),
            ("file", STRING),
            ("line_no", LONG),
            ("raw_record", STRING),
            ("reason", STRING),
        ]
    ),
    required=("table", "file", "line_no"),
    layer="audit",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAY, USERS, SONGS, ARTISTS, TIMES)
WAREHOUSE_TABLES = STAGING_TABLES + STAR_TABLES
SPECS = {s.name: s for s in WAREHOUSE_TABLES + (QUARANTINE,)}


def spec(name: str) -> TableSpec:
    return SPECS[name]
