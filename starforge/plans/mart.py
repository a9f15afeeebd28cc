"""The plays mart: every play with its listener, song and artist details in one flat table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.timeparts import extract_month, extract_weekday, extract_year
from starforge.plans.star import user_id_text


def one_row_per_key(dimension: DataFrame, key: str) -> DataFrame:
    """For each value of ``key`` its first row by all columns in order, ascending, NULLs last.

    A minimum over whole rows: rows are combined in each task before the shuffle, and nothing is sorted.
    """
    ranked = [part for c in dimension.columns for part in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))]
    first = dimension.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.min(F.struct(*ranked)).alias("_first"))
    return first.select(*[F.col(f"_first.{c}").alias(c) for c in dimension.columns])


def plays_mart(songplays: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per play: the fact's columns, then the details found by its keys (NULL without a match).

    The dimensions have one row per key (``one_row_per_key``), so no play is doubled. Year, month and
    weekday are those of the time dimension, which derives them from start_time in the same way.
    """
    users = users.select(user_id_text("user_id").alias("user_id"), "first_name", "last_name", "gender")
    songs = songs.select("song_id", "title", F.col("year").alias("song_year"))
    artists = artists.select("artist_id", F.col("name").alias("artist_name"), F.col("location").alias("artist_location"))
    joined = songplays.join(users, "user_id", "left").join(songs, "song_id", "left").join(artists, "artist_id", "left")
    return joined.select(
        *songplays.columns, "first_name", "last_name", "gender", "title", "song_year", "artist_name", "artist_location",
        extract_year("start_time").alias("year"), extract_month("start_time").alias("month"),
        extract_weekday("start_time").alias("weekday"),
    )
