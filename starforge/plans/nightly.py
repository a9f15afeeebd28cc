"""Nightly loads: the log's new delivery days added to a warehouse, without a rebuild.

A load parses only the days that are not loaded yet, however many they are, and appends their events to
staging_events. Of the plays, users and seconds that follow from them it appends those that the star
lacks. Stored plays and seconds are compared only within the time that the new events span, so a night
reads a few files of a long history.

``delivery_loads`` says which days are loaded. A load is entered there before it touches staging_events and
again afterwards, and the next load settles one that was cut off in between.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.timeparts import epoch_ms_to_timestamp
from starforge.operators.keys import surrogate_key
from starforge.plans import star
from starforge.plans.warehouse import Warehouse
from starforge.session import shared_dir
from starforge.sources.delivery import Delivery
from starforge.sources.json_load import delivery_day, load_json_auto, load_json_paths

DAY = "delivery_day"


def load_catalogue(wh: Warehouse, song_docs: DataFrame) -> None:
    """Append the catalogue to staging_songs, and its songs and artists to the star."""
    wh.insert("staging_songs", load_json_auto(song_docs))
    for name in ("songs", "artists"):
        wh.insert(name, wh.build(name))


def loaded_days(wh: Warehouse) -> DataFrame:
    """The delivery days already loaded, each once."""
    return wh.table("delivery_loads").where("state = 'finished'").select(DAY).distinct()


def settle_interrupted(wh: Warehouse) -> None:
    """Mark a load that never ended as finished if its events were staged, else as dropped."""
    loads = wh.table("delivery_loads")
    ended = loads.where("state <> 'started'").select("load_id")
    cut_off = loads.join(ended, "load_id", "left_anti")
    load = cut_off.select("load_id", "staged_before", "events").first()
    if load is None:
        return
    staged = wh.count("staging_events") - load["staged_before"]
    if staged not in (0, load["events"]):
        raise RuntimeError(f"load {load['load_id']} staged {staged} of {load['events']} events: run a full refresh")
    state = "finished" if staged == load["events"] else "dropped"
    wh.insert("delivery_loads", cut_off.withColumn("state", F.lit(state)).checkpoint())


def _missing(wh: Warehouse, name: str, rows: DataFrame, span: tuple[str, str]) -> DataFrame:
    """Those of ``rows`` that table ``name`` lacks, each once, with the first day that brings it."""
    columns = [c for c in rows.columns if c != DAY]
    first = rows.groupBy(*columns).agg(F.min(DAY).alias(DAY))
    # A bucketed read would give all plays of a user to one task.
    present = wh.unbucketed(name) if name == "songplays" and wh.next_songplay_id() else wh.table(name)
    if "start_time" in columns:
        present = present.where(F.col("start_time").between(*(F.lit(t).cast("timestamp_ntz") for t in span)))
    same = reduce(lambda a, b: a & b, (F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in columns))
    return first.alias("new").join(present.alias("old"), same, "left_anti").checkpoint()


def incremental_refresh(wh: Warehouse, delivery: Delivery) -> DataFrame:
    """Load the delivery days of the log that are not loaded yet; report what each day of the log added.

    The tables must exist, with the catalogue loaded. Columns: delivery_day (from the folders of the
    file's path), events, new_plays, new_users and new_seconds; a row that several days bring counts for
    the first. Days loaded before add nothing. Afterwards the tables hold what a full refresh from all
    days would give, but for the plays' ids. Lines without a day in their path count as one last day.
    """
    shared_dir(wh.spark)
    wh.create_table("delivery_loads", if_not_exists=True)
    settle_interrupted(wh)
    loaded = loaded_days(wh)
    if loaded.isEmpty() and not wh.table("staging_events").isEmpty():
        raise ValueError("staging_events holds events of unknown delivery days: reset the warehouse first")

    lines = delivery.log_lines.withColumn(DAY, delivery_day("file_path"))
    # One row per calendar day.
    fresh = lines.join(F.broadcast(loaded), lines[DAY].eqNullSafe(loaded[DAY]), "left_anti")
    days = fresh.select(DAY).distinct().checkpoint()
    events = load_json_paths(fresh, delivery.log_jsonpaths, keep=("file_path",))
    events = events.withColumn(DAY, delivery_day("file_path")).drop("file_path").checkpoint()

    time = epoch_ms_to_timestamp("ts")
    n, *span = events.agg(F.count(F.lit(1)), F.min(time).cast("string"), F.max(time).cast("string")).first()
    new = {
        "songplays": star.distinct_fact_rows(events, wh.table("staging_songs"), keep=(DAY,)),
        "users": star.build_users(events, keep=(DAY,)),
        "time": star.build_time(events, keep=(DAY,)),
    }
    added = {"events": events}
    for (name, rows), count in zip(new.items(), ("new_plays", "new_users", "new_seconds"), strict=True):
        added[count] = _missing(wh, name, rows, span)
        rows = added[count].drop(DAY)
        wh.insert(name, surrogate_key(rows, seed=wh.next_songplay_id()) if name == "songplays" else rows)

    load = days.select(
        F.lit(uuid.uuid4().hex).alias("load_id"), DAY, F.lit(wh.count("staging_events")).alias("staged_before"), F.lit(n).alias("events"),
    )
    wh.insert("delivery_loads", load.withColumn("state", F.lit("started")))
    wh.insert("staging_events", events)
    wh.insert("delivery_loads", load.withColumn("state", F.lit("finished")))

    parts = [rows.select(DAY, F.lit(count).alias("part")) for count, rows in added.items()]
    every = reduce(DataFrame.union, parts, lines.select(DAY, F.lit("lines").alias("part")))
    return every.groupBy(DAY).agg(*[F.count_if(F.col("part") == count).alias(count) for count in added])
