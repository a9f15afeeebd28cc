"""Likely catalogue songs for plays that the exact match leaves out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.plans.star import MATCH_KEYS, song_plays

# Seconds by which a candidate's duration may differ from the length that the play names.
TOLERANCE = 3


def loose_name(name: str) -> Column:
    """A title or artist name without white space around it, in lower case."""
    return F.lower(F.regexp_replace(F.col(name), r"(?U)^\s+|\s+$", ""))


def recover_unmatched_plays(events: DataFrame, songs: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    """Every distinct (song, artist, length) that was played but is not in the catalogue, and its plays.

    ``song_id`` is the song of that name and artist, spelled loosely, whose duration is nearest, at most
    ``tolerance`` seconds off (``seconds_off``); equally near ones go by song_id. Plays are counted and
    the catalogue reduced to one song per name and duration first. Each length is then looked up at
    every duration within the tolerance, so that the search is a join on equal keys of unique rows.
    """
    keys = [e for e, _ in MATCH_KEYS]
    counted = song_plays(events).where(" and ".join(f"{k} is not null" for k in keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("plays"))
    known = songs.select(*[F.col(s).alias(e) for e, s in MATCH_KEYS]).distinct()
    unmatched = counted.join(known, keys, "left_anti")

    named = songs.where("song_id is not null").select(loose_name("title").alias("_title"), loose_name("artist_name").alias("_artist"), F.col("duration").cast("long").alias("_at"), "song_id")
    candidates = named.groupBy("_title", "_artist", "_at").agg(F.min("song_id").alias("song_id"))
    off = F.explode(F.array(*[F.lit(i) for i in range(-tolerance, tolerance + 1)])).alias("_off")
    sought = unmatched.select("*", loose_name("song").alias("_title"), loose_name("artist").alias("_artist"), off)
    sought = sought.withColumn("_at", F.col("length").cast("long") + F.col("_off"))
    near = F.when(F.col("song_id").isNotNull(), F.struct(F.abs("_off").cast("long").alias("seconds_off"), "song_id"))
    best = sought.join(candidates, ["_title", "_artist", "_at"], "left").groupBy(*keys, "plays").agg(F.min(near).alias("_best"))
    return best.select(*keys, "plays", "_best.song_id", "_best.seconds_off")
