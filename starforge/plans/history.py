"""Versions of users' attributes over time, and the version that held at the time of each play.

A version is a longest run of a user's consecutive events with the same name, gender and level. It
begins with the run's first event and ends where the next version begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.timeparts import epoch_ms_to_timestamp
from starforge.plans.star import user_id_text, with_user

ATTRIBUTES = ["first_name", "last_name", "gender", "level"]
_HOUR_MS = 3_600_000


def _run_starts(events: DataFrame, group: list[str]) -> DataFrame:
    """The events whose attributes differ from those of the event before, within each group."""
    now = F.struct(*ATTRIBUTES)
    before = F.lag(now).over(_in_order(group))
    return events.withColumn("_before", before).where(~now.eqNullSafe(F.col("_before"))).drop("_before")


def _in_order(group: list[str]):
    return Window.partitionBy(*group).orderBy("ts", *[F.col(c).asc_nulls_first() for c in ATTRIBUTES])


def users_history(events: DataFrame) -> DataFrame:
    """users_history: one row per user and version, with the period in which the version held.

    Events of one millisecond are ordered by their attributes, so neither repeated lines nor the order
    of files change the result. Runs are first found within each hour, so a user with very many events
    is spread over tasks; only the first event of each such run is then compared over the hours.
    """
    rows = with_user(events).where(F.col("ts").isNotNull()).select(
        F.col("userid").alias("user_id"), "ts",
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level",
        F.floor(F.col("ts") / _HOUR_MS).alias("_hour"),
    )
    versions = _run_starts(_run_starts(rows, ["user_id", "_hour"]), ["user_id"])
    order = _in_order(["user_id"])
    start = epoch_ms_to_timestamp("ts")
    return versions.select(
        "user_id", F.row_number().over(order).alias("version"), *ATTRIBUTES,
        start.alias("valid_from"), F.lead(start).over(order).alias("valid_to"),
    )


def plays_with_version(songplays: DataFrame, history: DataFrame) -> DataFrame:
    """Each play with the details of its listener that held at its start; one row per play.

    Periods of one user's versions never overlap, so a play meets exactly one of them. The join is on
    the user, with the period as a condition; adaptive execution splits a hot user's plays over tasks.
    """
    versions = history.select(
        user_id_text("user_id").alias("_user"), "version", "first_name", "last_name", "gender",
        F.col("level").alias("level_then"), "valid_from", "valid_to",
    )
    start = F.col("start_time")
    held = (F.col("valid_from") <= start) & (F.col("valid_to").isNull() | (start < F.col("valid_to")))
    plays = songplays.drop("songplay_id")
    return plays.join(versions, (plays["user_id"] == versions["_user"]) & held, "left").select(
        *plays.columns, "version", "first_name", "last_name", "gender", "level_then"
    )
