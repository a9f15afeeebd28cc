"""Declarative specs of the warehouse tables: schema, declared key, required columns, layout.

Seven tables are rebuilt by every full refresh. Others are filled by jobs of their own: damaged log lines
set aside, the record of nightly loads, the archive of events by day, and the flat mart of plays.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Bare SQL ``numeric`` columns are stored as whole numbers.
WHOLE = T.DecimalType(18, 0)


@dataclass(frozen=True)
class TableSpec:
    """One warehouse table.

    ``key`` is the declared primary key (audited, not enforced); ``required`` are the columns that
    must never be NULL on write. Layout fields say how the stored files are arranged:
    ``bucket_by`` co-locates equal keys, ``sort_by`` orders rows (within buckets when bucketed,
    else across all files), ``partition_by`` splits folders, and ``replicated`` marks a small
    dimension that is broadcast whole when joined.
    """

    name: str
    schema: T.StructType
    key: str | None = None
    required: tuple[str, ...] = ()
    bucket_by: str | None = None
    sort_by: str | None = None
    partition_by: tuple[str, ...] = ()
    replicated: bool = False
    if_not_exists: bool = False
    layout_notes: str = field(default="", compare=False)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl_columns(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, I, L = T.StringType(), T.IntegerType(), T.LongType()
TS = T.TimestampNTZType()

STAGING_EVENTS = _schema(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I),
    ("lastName", S), ("length", WHOLE), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", WHOLE), ("sessionid", I), ("song", S), ("status", I),
    ("ts", L), ("userAgent", S), ("userid", I),
)

STAGING_SONGS = _schema(
    ("song_id", S), ("title", S), ("num_songs", I), ("artist_id", S),
    ("artist_latitude", WHOLE), ("artist_longitude", WHOLE), ("artist_location", S),
    ("artist_name", S), ("duration", WHOLE), ("year", I),
)

SONGPLAYS = _schema(
    ("songplay_id", L), ("start_time", TS), ("user_id", S), ("level", S), ("song_id", S),
    ("artist_id", S), ("session_id", I), ("location", S), ("user_agent", S),
)

USERS = _schema(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S))

SONGS = _schema(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", WHOLE))

ARTISTS = _schema(
    ("artist_id", S), ("name", S), ("location", S), ("latitude", WHOLE), ("longitude", WHOLE),
)

TIME = _schema(
    ("start_time", TS), ("hour", I), ("day", I), ("week", I), ("month", I), ("year", I),
    ("weekday", I),
)

QUARANTINED_LINES = _schema(
    ("file_path", S), ("line_no", I), ("line", S), ("reason", S), ("column_name", S),
)

PLAYS_MART = T.StructType([
    *SONGPLAYS.fields,
    *_schema(
        ("first_name", S), ("last_name", S), ("gender", S), ("title", S), ("song_year", I),
        ("artist_name", S), ("artist_location", S), ("year", I), ("month", I), ("weekday", I),
    ).fields,
])

EVENT_ARCHIVE = T.StructType([
    *STAGING_EVENTS.fields, *_schema(("delivered_on", T.DateType()), ("event_day", T.DateType())).fields,
])

DELIVERY_LOADS = _schema(
    ("load_id", S), ("delivery_day", T.DateType()), ("staged_before", L), ("events", L), ("state", S),
)

SPECS: dict[str, TableSpec] = {
    "staging_events": TableSpec("staging_events", STAGING_EVENTS, if_not_exists=True),
    "staging_songs": TableSpec("staging_songs", STAGING_SONGS, if_not_exists=True),
    "songplays": TableSpec(
        "songplays", SONGPLAYS, key="songplay_id",
        required=("songplay_id", "start_time", "user_id"), bucket_by="user_id",
    ),
    "users": TableSpec(
        "users", USERS, key="user_id", required=("user_id",), sort_by="user_id", replicated=True,
    ),
    "songs": TableSpec(
        "songs", SONGS, key="song_id", required=("song_id",), bucket_by="artist_id",
        sort_by="song_id",
    ),
    "artists": TableSpec(
        "artists", ARTISTS, key="artist_id", required=("artist_id",), sort_by="artist_id",
        replicated=True,
    ),
    "time": TableSpec("time", TIME, key="start_time", required=("start_time",), partition_by=("year",)),
    "quarantined_lines": TableSpec(
        "quarantined_lines", QUARANTINED_LINES, required=("file_path", "reason"), if_not_exists=True,
    ),
    "delivery_loads": TableSpec("delivery_loads", DELIVERY_LOADS, required=("load_id", "state"), if_not_exists=True),
    "event_archive": TableSpec("event_archive", EVENT_ARCHIVE, partition_by=("event_day",)),
    "plays_mart": TableSpec(
        "plays_mart", PLAYS_MART, key="songplay_id", required=("songplay_id", "start_time", "user_id"),
        partition_by=("year", "month"),
    ),
}

STAGING_TABLES = ("staging_events", "staging_songs")
# Star tables in the order they are populated.
STAR_TABLES = ("songplays", "users", "songs", "artists", "time")
ALL_TABLES = STAGING_TABLES + STAR_TABLES
