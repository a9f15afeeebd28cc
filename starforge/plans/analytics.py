"""Analytical queries over the star and the staged events.

Grouping keys follow SQL ``GROUP BY`` semantics: values compare exactly and NULL forms its own
group. Aggregations run partial-then-final, so a hot key (one user with a tenth of all plays)
is combined on the map side before any shuffle. Top-k reports use ``orderBy().limit()``, which
Spark plans as a per-partition top-k followed by a single small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.timeparts import epoch_ms_to_timestamp, extract_hour, extract_weekday

TOP_K = 10


def _n() -> F.Column:
    return F.count(F.lit(1)).cast("long")


def session_play_counts(songplays: DataFrame) -> DataFrame:
    """Per (user_id, session_id): plays and first/last play time."""
    return songplays.groupBy("user_id", "session_id").agg(
        _n().alias("plays"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )


def user_play_counts(songplays: DataFrame) -> DataFrame:
    """Per user: plays and distinct songs."""
    return songplays.groupBy("user_id").agg(
        _n().alias("plays"), F.count_distinct("song_id").cast("long").alias("songs")
    )


def plays_by_location(songplays: DataFrame) -> DataFrame:
    """Per listener location: plays and distinct listeners."""
    return songplays.groupBy("location").agg(
        _n().alias("plays"), F.count_distinct("user_id").cast("long").alias("listeners")
    )


def plays_by_level(songplays: DataFrame) -> DataFrame:
    """Per level: plays and distinct listeners (a user who changed level counts under both)."""
    return songplays.groupBy("level").agg(
        _n().alias("plays"), F.count_distinct("user_id").cast("long").alias("listeners")
    )


def weekly_plays(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Plays per (calendar year, ISO week) through the time dimension.

    time has one row per second, so the join never fans out; it is a shuffle join on start_time
    (the dimension grows with the span of the log, so it is not broadcast blindly).
    """
    joined = songplays.select("start_time").join(time.select("start_time", "year", "week"), "start_time")
    return joined.groupBy("year", "week").agg(_n().alias("plays"))


def plays_per_hour(songplays: DataFrame) -> DataFrame:
    return songplays.groupBy(extract_hour("start_time").alias("hour")).agg(_n().alias("plays"))


def plays_per_weekday(songplays: DataFrame) -> DataFrame:
    return songplays.groupBy(extract_weekday("start_time").alias("weekday")).agg(_n().alias("plays"))


def daily_active_users(songplays: DataFrame) -> DataFrame:
    """Per calendar date of start_time: distinct listeners and plays."""
    return songplays.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count_distinct("user_id").cast("long").alias("users"), _n().alias("plays")
    )


def _top(songplays: DataFrame, key: str, k: int) -> DataFrame:
    counts = songplays.groupBy(key).agg(_n().alias("plays"))
    return counts.orderBy(F.desc("plays"), F.col(key).asc_nulls_first()).limit(k)


def top_songs(songplays: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most played song ids, ties by song_id ascending."""
    return _top(songplays, "song_id", k)


def top_artists(songplays: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most played artist ids, ties by artist_id ascending."""
    return _top(songplays, "artist_id", k)


def users_with_level_change(users: DataFrame) -> DataFrame:
    """Users with at least one 'free' row and at least one 'paid' row."""
    return users.groupBy("user_id").agg(
        F.count_if(F.col("level") == "free").alias("_free"),
        F.count_if(F.col("level") == "paid").alias("_paid"),
    ).where((F.col("_free") > 0) & (F.col("_paid") > 0)).select("user_id")


def songs_never_played(songs: DataFrame, songplays: DataFrame) -> DataFrame:
    """Distinct catalogue song ids that no fact row refers to (anti join)."""
    played = songplays.select("song_id").where(F.col("song_id").isNotNull()).distinct()
    return songs.select("song_id").distinct().join(played, "song_id", "left_anti")


def songs_per_artist(songs: DataFrame) -> DataFrame:
    return songs.groupBy("artist_id").agg(F.count_distinct("song_id").cast("long").alias("n_songs"))


def song_year_distribution(songs: DataFrame) -> DataFrame:
    return songs.groupBy("year").agg(F.count_distinct("song_id").cast("long").alias("n_songs"))


def page_activity_per_day(events: DataFrame) -> DataFrame:
    """Per (UTC day, page): events (repeats counted) and distinct non-NULL users."""
    day = F.to_date(epoch_ms_to_timestamp("ts")).alias("day")
    return events.groupBy(day, "page").agg(
        _n().alias("events"), F.count_distinct("userid").cast("long").alias("users")
    )


def group_count(df: DataFrame, key: str) -> DataFrame:
    """(key, cnt) over all rows; NULL forms one group."""
    return df.groupBy(key).agg(_n().alias("cnt"))


def count_rows(df: DataFrame) -> DataFrame:
    """One row: n, the number of rows (0 for none)."""
    return df.agg(_n().alias("n"))


def session_lengths(events: DataFrame) -> DataFrame:
    """(userid, sessionid, start_time, duration_ms, events) per session, NULL ids as groups of their own.

    Events delivered again, equal in all columns, count once. Sessions whose events all lack a time
    have NULL start and duration.
    """
    first, last = F.min("ts"), F.max("ts")
    return events.distinct().groupBy("userid", "sessionid").agg(
        epoch_ms_to_timestamp(first).alias("start_time"),
        (last - first).alias("duration_ms"),
        F.count(F.lit(1)).alias("events"),
    )


def listener_retention(songplays: DataFrame) -> DataFrame:
    """Weekly cohorts of new listeners: how many of each play in the weeks after their first play.

    Weeks begin on Monday. A listener's plays shrink to the weeks with a play, combined in each task
    before the only large shuffle; everything after it counts listeners, not plays.
    """
    week = F.to_date(F.date_trunc("week", "start_time"))
    weeks = songplays.groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    since = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = active.groupBy("cohort_week", since.alias("weeks_since")).agg(F.count(F.lit(1)).alias("listeners"))
    # Every listener plays in the cohort's first week. One row per pair of weeks: small.
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("listeners"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_week", "weeks_since", "cohort_size", "listeners", (F.col("listeners") / F.col("cohort_size")).alias("retained"),
    )
