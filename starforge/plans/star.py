"""The five star-table builders: pure ``DataFrame -> DataFrame`` functions over staging rows.

Each dimension is a projection followed by a whole-row ``distinct()`` (NULLs compare equal, strings
exactly). The fact matches song-play events to catalogue songs on three keys. Nothing is cleaned or
preferred: a user seen at two levels, or an artist under two names, keeps both rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.timeparts import calendar_fields, epoch_ms_to_timestamp
from starforge.operators.keys import surrogate_key

SONG_PLAY_PAGE = "NextSong"
CANCELLED_PAGE = "Cancellation Confirmation"

# Event column -> catalogue column; all three must be equal and non-NULL.
MATCH_KEYS = [("song", "title"), ("artist", "artist_name"), ("length", "duration")]

FACT_COLUMNS = [
    "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location",
    "user_agent",
]


def song_plays(events: DataFrame) -> DataFrame:
    """Events whose page is exactly 'NextSong' (a NULL page is dropped)."""
    return events.where(F.col("page") == F.lit(SONG_PLAY_PAGE))


def with_user(events: DataFrame) -> DataFrame:
    """Events that carry a user id, on any page."""
    return events.where(F.col("userid").isNotNull())


def cancelled_users(events: DataFrame) -> DataFrame:
    """Ids of the users who confirmed their cancellation, each once."""
    return with_user(events).where(F.col("page") == CANCELLED_PAGE).select("userid").distinct()


def user_id_text(userid: str | Column = "userid") -> Column:
    """Integer user id as the decimal text the fact stores ('105', '-3')."""
    c = F.col(userid) if isinstance(userid, str) else userid
    return c.cast("string")


def match_catalogue(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Inner equi-join on song = title, artist = artist_name, length = duration.

    Plain ``==`` keys: NULL never matches, unmatched events drop out, and an event matching
    several catalogue rows fans out. The planner picks broadcast or sort-merge by size; AQE splits
    skewed keys (a few songs take a large share of plays).
    """
    cond = [events[e] == songs[s] for e, s in MATCH_KEYS]
    return events.join(songs, cond, "inner")


def distinct_fact_rows(events: DataFrame, songs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The distinct fact tuples before ids: one row per distinct matched play.

    Here and below, event columns named in ``keep`` become part of the rows.
    """
    ev = song_plays(events).select(
        "song", "artist", "length", "ts", "userid", "level", "sessionid", "location", "userAgent", *keep,
    )
    cat = songs.select("title", "artist_name", "duration", "song_id", "artist_id")
    joined = match_catalogue(ev, cat)
    return joined.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        user_id_text("userid").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionid").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *keep,
    ).distinct()


def build_songplays(events: DataFrame, songs: DataFrame, seed: int | Column = 0) -> DataFrame:
    """songplays: distinct matched plays, numbered ``seed .. seed+n-1`` after de-duplication."""
    return surrogate_key(distinct_fact_rows(events, songs), "songplay_id", seed)


def build_users(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """users: distinct (user_id, first_name, last_name, gender, level) over events with a user."""
    return with_user(events).select(
        F.col("userid").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        *keep,
    ).distinct()


def build_songs(songs: DataFrame) -> DataFrame:
    """songs: distinct song tuples from the catalogue, played or not; nothing is cleaned."""
    return songs.select("song_id", "title", "artist_id", "year", "duration").distinct()


def artist_columns(songs: DataFrame) -> DataFrame:
    """The catalogue's artist columns renamed, one row per staged song (no de-duplication)."""
    return songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def build_artists(songs: DataFrame) -> DataFrame:
    """artists: distinct artist tuples; an artist under several names keeps several rows."""
    return artist_columns(songs).distinct()


def event_seconds(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct event seconds over all events (any page, with or without a user)."""
    return events.select(epoch_ms_to_timestamp("ts").alias("start_time"), *keep).distinct()


def build_time(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """time: one row per distinct event second with its calendar fields."""
    return event_seconds(events, keep).select("start_time", *calendar_fields("start_time"), *keep)


def build_star(events: DataFrame, songs: DataFrame) -> dict[str, DataFrame]:
    """All five star tables as DataFrames, in population order."""
    return {
        "songplays": build_songplays(events, songs),
        "users": build_users(events),
        "songs": build_songs(songs),
        "artists": build_artists(songs),
        "time": build_time(events),
    }
