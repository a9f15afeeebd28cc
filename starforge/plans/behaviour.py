"""Patterns in what listeners do: trouble that leads to a logout, and songs played in the same order.

Both read typed events: event_id, userid, sessionid, ts (epoch milliseconds), page, level, song_id.
Events that are equal in everything but their event_id are one event delivered again.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.plans.star import song_plays, with_user

TROUBLE = ("Roll Advert", "Thumbs Down", "Help", "Error")
# Pages after which earlier trouble no longer counts.
RELIEF = ("Logout", "Thumbs Up", "Add to Playlist")


def distinct_events(events: DataFrame) -> DataFrame:
    """Events of known users without those delivered again; event_id is left out."""
    return with_user(events).drop("event_id").distinct()


def trouble_before_logout(events: DataFrame) -> DataFrame:
    """Logouts with trouble since the session's last relief: one row each, with the first trouble's time.

    A session is cut after every page of relief. A logout can then only be the last event of its part, so
    one aggregation per part decides it. Sessions are spread over tasks; each is sorted once.
    """
    page = F.col("page")
    in_order = Window.partitionBy("userid", "sessionid").orderBy("ts", "page")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    relevant = distinct_events(events).where(page.isin(*TROUBLE, *RELIEF))
    parts = relevant.withColumn("_part", F.count_if(page.isin(*RELIEF)).over(earlier))
    trouble = page.isin(*TROUBLE)
    found = parts.groupBy("userid", "sessionid", "_part").agg(
        F.max(F.when(page == "Logout", F.col("ts"))).alias("logout_ts"),
        F.min(F.when(trouble, F.col("ts"))).alias("trouble_ts"),
        F.count_if(trouble).alias("troubles"),
    )
    return found.where("logout_ts is not null and troubles > 0").drop("_part")


def frequent_song_sequences(events: DataFrame, percent: int = 2) -> DataFrame:
    """Sequences of two or more songs that ``percent`` of the listeners with plays played in that order.

    Other plays may lie in between. Songs that too few listeners played cannot be in a frequent sequence
    and are dropped first, which keeps each listener's list short. The lists are mined by PrefixSpan,
    which spreads the search over the sequences' beginnings.
    """
    plays = distinct_events(song_plays(events).where("song_id is not null")).select("userid", "ts", "song_id")
    listeners = plays.agg(F.count_distinct("userid")).first()[0]
    least = max(-(-listeners * percent // 100), 1)
    known = plays.groupBy("song_id").agg(F.count_distinct("userid").alias("_n")).where(F.col("_n") >= least)
    ordered = F.array_sort(F.collect_list(F.struct("ts", "song_id")))
    lists = plays.join(known, "song_id", "left_semi").groupBy("userid").agg(ordered.alias("_plays"))
    sequences = lists.select(F.transform("_plays", lambda p: F.array(p["song_id"])).alias("sequence"))
    # The share is of the lists mined; half a listener less keeps rounding from raising the limit.
    share = min((least - 0.5) / max(sequences.count(), 1), 1.0)
    found = PrefixSpan(minSupport=share, maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(sequences)
    return found.where(F.size("sequence") > 1).select(
        F.array_join(F.flatten("sequence"), " ").alias("songs"), F.size("sequence").alias("length"), F.col("freq").alias("listeners"),
    )
