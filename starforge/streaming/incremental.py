"""Continuous loads from an event log whose files land over time, in any order.

* ``log_file_stream`` reads every new file under a folder (nested folders included) as lines; the
  file source records which files each micro-batch took in the checkpoint, so after a stop and
  restart every file is processed exactly once.
* ``stream_staging_events`` parses lines with the batch load's rules and appends them through the
  file sink, whose commit log makes each batch visible exactly once. That log also hides all other
  files in its folder, so streamed rows have a table of their own, which the warehouse reads as
  part of staging_events. Repeated lines stay repeated (staging keeps every delivery).
* ``stream_new_rows`` maintains a star table (songplays, users or time) with ``foreachBatch``:
  each batch's rows are de-duplicated and anti-joined (NULL-safe, all columns) against what the
  table holds, so replaying a batch after a failure never adds a row twice. songplays ids
  continue above the largest stored id (distinct, gaps allowed). The anti join reads only the
  stored rows in the batch's start_time range, which Parquet statistics prune.
* ``hourly_play_counts`` counts matched plays per event-time hour with a watermark: an hour is
  emitted once, when no event later than the lateness bound can still change it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.functions.timeparts import epoch_ms_to_timestamp
from starforge.operators.keys import surrogate_key
from starforge.plans import star
from starforge.plans.warehouse import Warehouse
from starforge.sources.json_load import load_json_paths
from starforge.tables import SPECS

# Default size of a micro-batch, in bytes of its files. A count of files would cut a backlog of many small
# ones into many batches, each of which reads the star table again.
BYTES_PER_TRIGGER = 4 * 1024**3
DEFAULT_LATENESS = "3 days"


def log_file_stream(spark: SparkSession, log_root: str, files_per_trigger: int | None = None) -> DataFrame:
    """New log files under ``log_root`` as a stream of (file_path, line).

    A micro-batch takes ``files_per_trigger`` files, or ``BYTES_PER_TRIGGER`` of them if that is not given.
    """
    limit = ("maxBytesPerTrigger", BYTES_PER_TRIGGER) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    raw = spark.readStream.format("text").option("recursiveFileLookup", "true").option(*limit).load(log_root)
    return raw.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def stream_staging_events(
    wh: Warehouse, log_root: str, jsonpaths: list[str], checkpoint: str, available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every arriving log line to staging_events, exactly once per file."""
    if not wh.exists("staging_events"):
        wh.create_table("staging_events")
    target = wh.streamed_part("staging_events")
    staged = load_json_paths(log_file_stream(wh.spark, log_root, files_per_trigger), jsonpaths)
    writer = staged.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.toTable(wh.qualified(target))


def _null_safe_anti(new: DataFrame, existing: DataFrame, cols: list[str]) -> DataFrame:
    cond = [new[c].eqNullSafe(existing[c]) for c in cols]
    return new.join(existing, cond, "left_anti")


def _in_time_range(existing: DataFrame, batch: DataFrame) -> DataFrame:
    # As text: zone-less times that pass through Python would come back in the session's zone.
    bounds = batch.agg(F.min("start_time").cast("string").alias("lo"), F.max("start_time").cast("string").alias("hi")).first()
    if bounds["lo"] is None:
        return existing.where(F.col("start_time").isNull())
    return existing.where(
        F.col("start_time").between(F.lit(bounds["lo"]).cast("timestamp_ntz"), F.lit(bounds["hi"]).cast("timestamp_ntz")) | F.col("start_time").isNull()
    )


def new_rows_writer(wh: Warehouse, table: str, songs: DataFrame | None = None) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that adds a batch's not-yet-present rows to ``table``."""
    builders = {
        "songplays": lambda ev: star.distinct_fact_rows(ev, songs),
        "users": star.build_users,
        "time": star.build_time,
    }
    build = builders[table]

    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch runs in its own session; read and write through it, with a fresh file listing.
        bw = wh.using(batch.sparkSession)
        bw.refresh(table)
        # The rows are read for their times, then to be laid out and written; the log is parsed once.
        rows = build(batch).persist()
        columns = [c for c in SPECS[table].columns if c != "songplay_id"]
        existing = bw.table(table).select(*columns)
        if "start_time" in columns:
            existing = _in_time_range(existing, rows)
        fresh = _null_safe_anti(rows.select(*columns), existing, columns)
        if table == "songplays":
            fresh = surrogate_key(fresh, "songplay_id", seed=bw.next_songplay_id())
        bw.insert(table, fresh)
        rows.unpersist()

    return write


def stream_new_rows(
    wh: Warehouse, table: str, log_root: str, jsonpaths: list[str], checkpoint: str,
    songs: DataFrame | None = None, available_now: bool = True, files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain ``table`` (songplays, users or time) from arriving events; no row is added twice."""
    if not wh.exists(table):
        wh.create_table(table)
    events = load_json_paths(log_file_stream(wh.spark, log_root, files_per_trigger), jsonpaths)
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        new_rows_writer(wh, table, songs)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_play_counts(events: DataFrame, songs: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Streaming (hour_start, plays): distinct matched plays per event-time hour, closed after
    ``lateness``. Duplicates (same fact tuple) are dropped within the watermark, so the state of
    both operators is bounded by the lateness, not by the length of the stream."""
    plays = star.song_plays(events).select(
        "song", "artist", "length", "ts", "userid", "level", "sessionid", "location", "userAgent"
    )
    matched = star.match_catalogue(plays, songs.select("title", "artist_name", "duration", "song_id", "artist_id"))
    rows = matched.select(
        F.timestamp_millis(F.col("ts") - F.pmod(F.col("ts"), F.lit(1000))).alias("event_time"),
        star.user_id_text("userid").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionid").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
    )
    deduped = rows.withWatermark("event_time", lateness).dropDuplicates(
        ["event_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]
    )
    hourly = deduped.groupBy(F.window("event_time", "1 hour")).agg(F.count(F.lit(1)).alias("plays"))
    return hourly.select(
        epoch_ms_to_timestamp(F.unix_millis(F.col("window.start"))).alias("hour_start"),
        F.col("plays").cast("long"),
    )
