"""Validation reports: row counts, duplicate keys, not-null rules, NULL profiles, match diagnostics.

All reports are small DataFrames produced by partial and final aggregation on the executors; only
their few result rows ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import not_null_violations
from starforge.plans.star import MATCH_KEYS, song_plays
from starforge.tables import SPECS, STAR_TABLES

# Rows kept per table by the duplicate-key report.
DUPLICATE_REPORT_LIMIT = 5


def key_text(df: DataFrame, key: str) -> F.Column:
    """A key value as text: integers in decimal, timestamps as 'yyyy-MM-dd HH:mm:ss'."""
    dtype = df.schema[key].dataType.typeName()
    if dtype.startswith("timestamp"):
        return F.date_format(F.col(key), "yyyy-MM-dd HH:mm:ss")
    return F.col(key).cast("string")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """(key, cnt) for each key value held by more than one row; NULL forms one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)


def top_repeated_keys(df: DataFrame, key: str, k: int = DUPLICATE_REPORT_LIMIT) -> DataFrame:
    """The k most repeated keys, ties broken by the key ascending in its own type, NULL first."""
    return repeated_keys(df, key).orderBy(F.desc("cnt"), F.col(key).asc_nulls_first()).limit(k)


def duplicate_key_report(star: Mapping[str, DataFrame]) -> DataFrame:
    """Per star table, up to five most repeated values of its declared key."""
    parts = []
    for name in STAR_TABLES:
        key = SPECS[name].key
        top = top_repeated_keys(star[name], key)
        parts.append(
            top.select(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("key_column"),
                key_text(top, key).alias("key_value"),
                F.col("cnt").cast("long").alias("cnt"),
            )
        )
    return _union(parts)


def tables_with_duplicates(star: Mapping[str, DataFrame]) -> DataFrame:
    """One row: how many star tables have at least one repeated key (tables, not keys)."""
    flags = [
        repeated_keys(star[name], SPECS[name].key).limit(1)
        .select(F.lit(name).alias("table_name"))
        for name in STAR_TABLES
    ]
    return _union(flags).agg(F.count_distinct("table_name").cast("long").alias("n_tables"))


def not_null_report(built: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, violations) for every not-null rule of the star tables."""
    parts = []
    for name in STAR_TABLES:
        # songplay_id is generated, never NULL; the rules concern the built columns.
        cols = [c for c in SPECS[name].required if c != "songplay_id"]
        parts.append(not_null_violations(built[name], cols, name))
    return _union(parts)


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: (column_name, null_count, total_rows), in one pass."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    totals = df.agg(F.count(F.lit(1)).alias("_total"), *aggs)
    return totals.unpivot("_total", df.columns, "column_name", "null_count").select(
        "column_name",
        F.col("null_count").cast("long"),
        F.col("_total").cast("long").alias("total_rows"),
    )


def _song_key_counts(songs: DataFrame) -> DataFrame:
    keys = [s for _, s in MATCH_KEYS]
    return songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull()) \
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("_n_rows"), F.count_distinct("song_id").alias("_n_ids"))


def match_statistics(events: DataFrame, songs: DataFrame, songplays: DataFrame) -> DataFrame:
    """One row of load diagnostics: how many song plays found a catalogue match.

    The catalogue is first reduced to one row per match key with its row count, so joining the song
    plays to it yields matched events and joined pairs without fanning out. Other pages and plays
    without a song are only counted and never shuffled.
    """
    keyed = _song_key_counts(songs)
    cond = [events[e] == keyed[s] for e, s in MATCH_KEYS]
    joined = song_plays(events).select(*[e for e, _ in MATCH_KEYS]).join(keyed, cond)
    matched = joined.agg(F.struct(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("_n_rows"), F.lit(0)).cast("long").alias("rows")
    )).scalar()
    stats = events.agg(
        F.count_if(F.col("page") == "NextSong").cast("long").alias("nextsong_events"),
        F.count_if(F.col("userid").isNull()).cast("long").alias("null_user_events"),
    )
    return stats.select(
        "nextsong_events", matched["events"].alias("matched_events"), matched["rows"].alias("joined_rows"),
        songplays.select(F.count(F.lit(1))).scalar().cast("long").alias("songplays_rows"),
        "null_user_events",
    )


def multi_match_events(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct song-play tuples whose (song, artist, length) matches two or more song ids."""
    multi = _song_key_counts(songs).where(F.col("_n_ids") >= 2)
    plays = song_plays(events).select("userid", "sessionid", "ts", "song", "artist", "length").distinct()
    cond = [plays[e] == multi[s] for e, s in MATCH_KEYS]
    return plays.join(multi, cond, "inner").select(
        "userid", "sessionid", "ts", "song", "artist", "length",
        F.col("_n_ids").cast("long").alias("n_songs"),
    )


def star_integrity_check(
    songplays: DataFrame, time: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Four rows (check_name, orphans): fact rows whose reference finds no dimension row.

    Each check is an anti join against the dimension's distinct keys; a NULL never matches.
    """
    checks = [
        ("time", "start_time", time.select("start_time")),
        ("users", "user_id", users.select(F.col("user_id").cast("string").alias("user_id"))),
        ("songs", "song_id", songs.select("song_id")),
        ("artists", "artist_id", artists.select("artist_id")),
    ]
    parts = []
    for name, col, dim in checks:
        keys = dim.where(F.col(col).isNotNull()).distinct()
        orphans = songplays.select(col).join(keys, col, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).cast("long").alias("orphans"))
                     .select(F.lit(name).alias("check_name"), "orphans"))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
