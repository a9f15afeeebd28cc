"""Listening sessions reported as soon as they have ended, from a stream of typed events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAP_MINUTES = 30


def session_ends(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Streaming (userid, start_ts, end_ts, events): each session once, when it can no longer grow.

    A session is a longest run of one user's events in which each comes less than ``gap_minutes`` after
    the one before. It has ended once any event, also one without a user, is that much later than its
    last one. Events arrive in order of ``ts``. An event delivered again, equal in all but ``event_id``,
    counts once. State is kept for open sessions and for events of the last moment only.
    """
    # Times are doubled to have a step between two milliseconds: the watermark stays one step behind the
    # latest event, so that others of its millisecond still count, and sessions end one step early.
    timed = events.withColumn("_time", F.timestamp_millis(2 * F.col("ts"))).withWatermark("_time", "1 millisecond")
    # The condition names the time, as the planner would otherwise drop events without a user before
    # they move the watermark.
    known = timed.where(F.when(F.col("userid").isNotNull(), F.col("_time")).isNotNull())
    once = known.dropDuplicates([c for c in known.columns if c != "event_id"])
    gap = f"{2 * gap_minutes * 60_000 - 1} milliseconds"
    return once.groupBy("userid", F.session_window("_time", gap)).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("events")
    ).select("userid", "start_ts", "end_ts", "events")
